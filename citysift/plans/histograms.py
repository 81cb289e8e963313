"""Log-scale population histograms and per-group population summaries.

A histogram is a partial aggregate per map task, one shuffle of at most
(bins x tasks) rows, and a final aggregate, so its cost is one scan of the
``value`` column whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import bin_lower_bound, check_steps, log_bin
from citysift.operators import latest_deliveries, log_histogram, sort_bins, summary_stats
from citysift.plans.cities import clean_population_of
from citysift.plans.sql_common import CITY_RECORDS_CTE, bin_sql, lower_bound_sql
from citysift.sinks import publish_next_version, write_lines
from citysift.sources import city_lines, valid_cities


def histogram_of_lines(lines: DataFrame, steps: int = 10) -> DataFrame:
    """Histogram of valid populations of any set of landed city lines.

    No header is skipped: a header line fails the population parse and falls
    out as invalid, and the first line of a headerless file counts.
    """
    check_steps(steps)
    return log_histogram(valid_cities(lines, header=False), "population", steps)


def population_log_histogram(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Histogram of all valid city lines, ``steps`` bins per decade, in bin order.

    Columns: bin, lower_bound, count, min, max, mean.  Repeated lines and
    deliveries all count.
    """
    check_steps(steps)
    return sort_bins(histogram_of_lines(city_lines(spark, tables), steps))


def write_population_histogram(histogram: DataFrame, target: str) -> None:
    """Writes ``lower_bound<TAB>count,min,max,mean`` lines in ascending bin order to a new folder, as one part."""
    stats = F.concat_ws(",", *[F.col(c).cast("string") for c in ("count", "min", "max", "mean")])
    text = F.concat_ws("\t", F.col("lower_bound").cast("string"), stats)
    write_lines(histogram.repartition(1).sortWithinPartitions("bin"), text, target)


POPULATION_LOG_HISTOGRAM_SQL = f"""
WITH {CITY_RECORDS_CTE}, binned AS (
  SELECT CAST(population AS BIGINT) AS v, {bin_sql('population')} AS bin
  FROM city_records WHERE n_tokens >= 7 AND population IS NOT NULL
)
SELECT bin, {lower_bound_sql('bin')} AS lower_bound, CAST(count(*) AS BIGINT) AS "count",
       min(v) AS "min", max(v) AS "max", CAST(sum(v) AS DOUBLE) / count(*) AS mean
FROM binned GROUP BY bin ORDER BY bin
"""


def deduped_population_histogram(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Histogram over the clean table: each (city, latitude, longitude) counts once."""
    check_steps(steps)
    clean = clean_population_of(city_lines(spark, tables))
    return sort_bins(log_histogram(clean, "population", steps))


DEDUPED_POPULATION_HISTOGRAM_SQL = f"""
WITH {CITY_RECORDS_CTE}, clean AS (
  SELECT CAST(greatest(max(population), 0) AS BIGINT) AS v
  FROM valid_cities GROUP BY city, latitude, longitude
), binned AS (SELECT v, {bin_sql('v')} AS bin FROM clean)
SELECT bin, {lower_bound_sql('bin')} AS lower_bound, CAST(count(*) AS BIGINT) AS "count",
       min(v) AS "min", max(v) AS "max", CAST(sum(v) AS DOUBLE) / count(*) AS mean
FROM binned GROUP BY bin ORDER BY bin
"""


def histogram_by_country(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Histogram per lower-cased country, header lines dropped, with sums."""
    check_steps(steps)
    cities = valid_cities(city_lines(spark, tables)).select(F.col("country_key").alias("country"), "population")
    return log_histogram(cities, "population", steps, keys=["country"], with_sum=True)


HISTOGRAM_BY_COUNTRY_SQL = f"""
WITH {CITY_RECORDS_CTE}, binned AS (
  SELECT country_key AS country, CAST(population AS BIGINT) AS v, {bin_sql('population')} AS bin FROM valid_cities
)
SELECT country, bin, {lower_bound_sql('bin')} AS lower_bound, CAST(count(*) AS BIGINT) AS "count",
       min(v) AS "min", max(v) AS "max", CAST(sum(v) AS BIGINT) AS "sum", CAST(sum(v) AS DOUBLE) / count(*) AS mean
FROM binned GROUP BY country, bin
"""


def assign_population_bins(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Each valid city line with its population, bin and the bin's lower bound (no shuffle)."""
    check_steps(steps)
    cities = valid_cities(city_lines(spark, tables))
    return cities.select(
        "line_id",
        "population",
        log_bin("population", steps).alias("bin"),
    ).withColumn("lower_bound", bin_lower_bound("bin", steps))


ASSIGN_POPULATION_BINS_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT line_id, population, {bin_sql('population')} AS bin,
       {lower_bound_sql(bin_sql('population'))} AS lower_bound
FROM valid_cities
"""


def population_summary_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """count, min, max, sum and mean of valid populations per lower-cased country."""
    cities = valid_cities(city_lines(spark, tables)).select(F.col("country_key").alias("country"), "population")
    return summary_stats(cities, ["country"], "population")


POPULATION_SUMMARY_BY_COUNTRY_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT country_key AS country, CAST(count(*) AS BIGINT) AS "count", CAST(min(population) AS BIGINT) AS "min",
       CAST(max(population) AS BIGINT) AS "max", CAST(sum(population) AS BIGINT) AS "sum",
       CAST(sum(population) AS DOUBLE) / count(*) AS mean
FROM valid_cities GROUP BY country_key
"""


# latest deliveries only -----------------------------------------------------


def latest_file_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of the latest delivery of each city file name, unchanged."""
    return latest_deliveries(city_lines(spark, tables))


LATEST_FILE_DELIVERIES_SQL = """
SELECT l.line_id, l.file_name, l.byte_offset, l.value, CAST(l.arrived_at AS TIMESTAMP) AS arrived_at
FROM city_file_lines l
JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM city_file_lines GROUP BY file_name) m
  ON l.file_name = m.file_name AND l.arrived_at = m.arrived_at
"""


def clean_city_population_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The clean table over the latest delivery of each file only."""
    return clean_population_of(latest_deliveries(city_lines(spark, tables)))


def publish_clean_city_population_latest(spark: SparkSession, tables: str, root: str) -> str:
    """Replaces the clean table at ``root`` with a new complete version built from the latest deliveries.

    Readers (:func:`citysift.sinks.read_current`) keep seeing the previous
    version until the new one is completely written.
    """
    return publish_next_version(clean_city_population_latest(spark, tables), root)


CLEAN_CITY_POPULATION_LATEST_SQL = f"""
WITH latest AS (
  SELECT l.* FROM city_file_lines l
  JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM city_file_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.arrived_at = m.arrived_at
), {CITY_RECORDS_CTE.replace('FROM city_file_lines', 'FROM latest')}
SELECT city, latitude, longitude, CAST(greatest(max(population), 0) AS INTEGER) AS population
FROM valid_cities GROUP BY city, latitude, longitude
"""


def population_histogram_latest(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """The log-scale histogram over the latest delivery of each file only."""
    check_steps(steps)
    return sort_bins(histogram_of_lines(latest_deliveries(city_lines(spark, tables)), steps))


POPULATION_HISTOGRAM_LATEST_SQL = f"""
WITH latest AS (
  SELECT l.* FROM city_file_lines l
  JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM city_file_lines GROUP BY file_name) m
    ON l.file_name = m.file_name AND l.arrived_at = m.arrived_at
), {CITY_RECORDS_CTE.replace('FROM city_file_lines', 'FROM latest')}, binned AS (
  SELECT CAST(population AS BIGINT) AS v, {bin_sql('population')} AS bin
  FROM city_records WHERE n_tokens >= 7 AND population IS NOT NULL
)
SELECT bin, {lower_bound_sql('bin')} AS lower_bound, CAST(count(*) AS BIGINT) AS "count",
       min(v) AS "min", max(v) AS "max", CAST(sum(v) AS DOUBLE) / count(*) AS mean
FROM binned GROUP BY bin ORDER BY bin
"""
