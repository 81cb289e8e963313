"""Jobs over landed city lines: scanning, validation, profiles, deduplication.

Each job takes the session and the folder of landed tables and returns a
DataFrame; the ``write_*``/``run_*`` companions perform the job's output step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import CITY_HEADER, without_final_cr
from citysift.operators import dedup_max, last_per_key, profile_counters
from citysift.plans.sql_common import CITY_RECORDS_CTE
from citysift.sinks import refuse_existing, write_keyed_text, write_split_tables
from citysift.sources import city_lines, city_records, valid_cities

DEDUP_KEYS = ("city", "latitude", "longitude")


# scan -----------------------------------------------------------------------


def scan_city_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-header city line as seven positional text fields.

    Header lines (byte offset 0 of each delivery) are dropped; fields are null
    when a line is short; ``population`` is the strict 32-bit parse.
    """
    return city_records(city_lines(spark, tables)).select(
        "line_id",
        "file_name",
        "n_tokens",
        "country",
        "city",
        "accent_city",
        "region",
        "population_raw",
        "latitude",
        "longitude",
        "population",
    )


SCAN_CITY_LINES_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT line_id, file_name, n_tokens, country, city, accent_city, region, population_raw, latitude, longitude, population
FROM city_records WHERE byte_offset <> 0
"""


# quarantine -----------------------------------------------------------------


def classify_city_lines(records: DataFrame) -> DataFrame:
    """Adds ``status``: short, missing, unparsable or valid."""
    status = (
        F.when(F.col("n_tokens") < 7, F.lit("short"))
        .when(F.col("population_raw") == "", F.lit("missing"))
        .when(F.col("population").isNull(), F.lit("unparsable"))
        .otherwise(F.lit("valid"))
    )
    return records.withColumn("status", status)


def quarantine_bad_city_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-header city line with its status and, when valid, its population."""
    classified = classify_city_lines(city_records(city_lines(spark, tables)))
    return classified.select(
        "line_id", "status", F.when(F.col("status") == "valid", F.col("population")).alias("population")
    )


def write_quarantine(classified: DataFrame, root: str) -> dict[str, str]:
    """Writes valid lines to the clean table and all others, with status, to the quarantine table.

    Both tables are written under ``root`` (``table=clean`` and
    ``table=quarantine``) by one job: the lines are read and parsed once,
    every line lands in exactly one table, and both appear together when the
    job commits.  An existing root is refused.
    """
    table = F.when(F.col("status") == "valid", F.lit("clean")).otherwise(F.lit("quarantine"))
    return write_split_tables(classified, table, root)


QUARANTINE_BAD_CITY_LINES_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT line_id,
       CASE WHEN n_tokens < 7 THEN 'short'
            WHEN population_raw = '' THEN 'missing'
            WHEN population IS NULL THEN 'unparsable'
            ELSE 'valid' END AS status,
       CASE WHEN n_tokens >= 7 THEN population END AS population
FROM city_records WHERE byte_offset <> 0
"""


# profiles -------------------------------------------------------------------


def city_population_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row of data-quality counters: n_lines, n_given, sum_values."""
    return profile_counters(city_records(city_lines(spark, tables)))


CITY_POPULATION_PROFILE_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE n_tokens >= 7 AND population_raw <> '') AS BIGINT) AS n_given,
       CAST(coalesce(sum(population) FILTER (WHERE n_tokens >= 7 AND population_raw <> ''), 0) AS BIGINT) AS sum_values
FROM city_records WHERE byte_offset <> 0
"""


def city_profile_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """The quality counters per delivery (file_name, arrived_at), with whether it has a header.

    One partial aggregate over all lines, so a large delivery costs one row
    per task in the shuffle; the line at byte offset 0 is inspected for the
    header text but never counted.
    """
    records = city_records(city_lines(spark, tables), header=False)
    body = F.col("byte_offset") != 0
    given = body & (F.col("n_tokens") >= 7) & (F.col("population_raw") != "")
    parsed = given & F.col("population").isNotNull()
    header_line = (F.col("byte_offset") == 0) & (without_final_cr("value") == F.lit(CITY_HEADER))
    return records.groupBy("file_name", "arrived_at").agg(
        F.bool_or(header_line).alias("has_header"),
        F.count_if(body).alias("n_lines"),
        F.count_if(given).alias("n_given"),
        F.count_if(parsed).alias("n_valid"),
        F.coalesce(F.sum(F.when(parsed, F.col("population").cast("long"))), F.lit(0)).cast("long").alias("sum_values"),
    )


CITY_PROFILE_PER_FILE_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT file_name, arrived_at,
       coalesce(bool_or(byte_offset = 0 AND regexp_replace(value, '\r$', '') = '{CITY_HEADER}'), false) AS has_header,
       CAST(count(*) FILTER (WHERE byte_offset <> 0) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE byte_offset <> 0 AND n_tokens >= 7 AND population_raw <> '') AS BIGINT) AS n_given,
       CAST(count(*) FILTER (WHERE byte_offset <> 0 AND n_tokens >= 7 AND population IS NOT NULL) AS BIGINT) AS n_valid,
       CAST(coalesce(sum(population) FILTER (WHERE byte_offset <> 0 AND n_tokens >= 7), 0) AS BIGINT) AS sum_values
FROM city_records GROUP BY file_name, arrived_at
"""


# clean and deduplicate ------------------------------------------------------


def clean_city_population(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct (city, latitude, longitude) of valid lines, largest population floored at 0."""
    return clean_population_of(city_lines(spark, tables))


def clean_population_of(lines: DataFrame) -> DataFrame:
    """The clean table of any set of landed city lines."""
    return dedup_max(valid_cities(lines), DEDUP_KEYS, "population", floor=0)


def run_clean_city_population(spark: SparkSession, tables: str, target: str) -> dict:
    """Writes the clean table as ``city,latitude,longitude<TAB>population`` lines.

    Refuses an existing target and returns the data-quality counters of the
    input (computed by a separate one-row aggregate, so task retries never
    count a row twice).
    """
    refuse_existing(spark, target)
    clean = clean_city_population(spark, tables)
    key = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in DEDUP_KEYS])
    write_keyed_text(clean, key, "population", target)
    return city_population_profile(spark, tables).first().asDict()


CLEAN_CITY_POPULATION_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT city, latitude, longitude, CAST(greatest(max(population), 0) AS INTEGER) AS population
FROM valid_cities GROUP BY city, latitude, longitude
"""


def dedup_city_true_max(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct (city, latitude, longitude): true largest population and line count."""
    return dedup_max(valid_cities(city_lines(spark, tables)), DEDUP_KEYS, "population", floor=None, count_as="n_rows")


DEDUP_CITY_TRUE_MAX_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT city, latitude, longitude, max(population) AS population, CAST(count(*) AS BIGINT) AS n_rows
FROM valid_cities GROUP BY city, latitude, longitude
"""


def last_accent_name_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per (city, latitude, longitude) of complete lines, the accent name of the highest line_id."""
    complete = city_records(city_lines(spark, tables)).filter(F.col("n_tokens") >= 7)
    return last_per_key(complete, DEDUP_KEYS, "accent_city", "line_id")


LAST_ACCENT_NAME_PER_CITY_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT city, latitude, longitude, arg_max(accent_city, line_id) AS accent_city
FROM city_records WHERE byte_offset <> 0 AND n_tokens >= 7
GROUP BY city, latitude, longitude
"""
