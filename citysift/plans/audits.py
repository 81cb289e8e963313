"""Audit reports over landed deliveries and the region lookup.

* delivery lag: how long after the date in its path each delivery landed;
* re-delivery corrections: populations a later delivery of a file changed;
* region name changes: lookup keys given more than one name over time;
* late deliveries: how many lines of each population bin they brought;
* missing region codes: codes of cities that the lookup lacks;
* delivery overlap: how many cities each two deliveries share.

All of them reduce the lines with partial aggregates and only window or join
the much smaller per-delivery or per-key tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysift.functions import bin_lower_bound, check_steps, log_bin
from citysift.operators import broadcast_if_bounded, sort_bins
from citysift.plans.sql_common import CITY_RECORDS_CTE, REGION_RECORDS_CTE, bin_sql, lower_bound_sql
from citysift.session import stored
from citysift.sources import city_lines, city_records, is_complete, region_lines, usable_regions, valid_cities

# Date folder of a landed file path: incoming/<yyyy-mm-dd>/<name>.
PATH_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"
# The same where the date is the whole name of the folder above the file.
DATE_FOLDER_PATTERN = r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$"


def delivery_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row per delivery: the date in its path, its arrival, the lag in days and its line count.

    ``path_date`` is null when the path holds no date folder, or one that is no date.
    """
    lines = city_lines(spark, tables)
    per_delivery = lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n_lines"))
    path_date = F.regexp_extract("file_name", PATH_DATE_PATTERN, 1).try_cast("date")
    return per_delivery.select(
        "file_name",
        "arrived_at",
        path_date.alias("path_date"),
        F.date_diff(F.to_date("arrived_at"), path_date).alias("lag_days"),
        "n_lines",
    )


DELIVERY_LAG_REPORT_SQL = f"""
WITH d AS (
  SELECT file_name, arrived_at, CAST(count(*) AS BIGINT) AS n_lines,
         TRY_CAST(nullif(regexp_extract(file_name, '{PATH_DATE_PATTERN}', 1), '') AS DATE) AS path_date
  FROM city_file_lines GROUP BY file_name, arrived_at
)
SELECT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at, path_date,
       CAST(CAST(arrived_at AS DATE) - path_date AS INTEGER) AS lag_days, n_lines
FROM d
"""


def redelivery_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose largest valid population changed between a file's previous and latest delivery.

    Deliveries are numbered per file on the small per-delivery table (newest
    first) and the two newest of each file that came more than once are broadcast after a size check.
    Valid lines of those two deliveries then go through one partial aggregate
    per (file, city, latitude, longitude) that keeps the largest population
    of each delivery side by side, so the lines are read once and never
    joined to themselves.  A key missing from one of the two deliveries, or
    without a valid population there, is not a correction.
    """
    lines = city_lines(spark, tables)
    order = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc())
    ranked = (
        lines.select("file_name", "arrived_at")
        .distinct()
        .withColumn("recency", F.row_number().over(order))
        .withColumn("n_deliveries", F.count("*").over(Window.partitionBy("file_name")))
        .filter((F.col("recency") <= 2) & (F.col("n_deliveries") > 1))
        .drop("n_deliveries")
    )
    valid = city_records(lines).filter((F.col("n_tokens") >= 7) & F.col("population").isNotNull())
    tagged = valid.join(broadcast_if_bounded(ranked), ["file_name", "arrived_at"], "inner")

    def side(recency: int, column: str) -> F.Column:
        return F.max(F.when(F.col("recency") == recency, F.col(column)))

    keys = ["file_name", "city", "latitude", "longitude"]
    per_key = tagged.groupBy(*keys).agg(
        side(2, "arrived_at").alias("previous_arrived_at"),
        side(2, "population").alias("previous_population"),
        side(1, "arrived_at").alias("latest_arrived_at"),
        side(1, "population").alias("latest_population"),
    )
    return per_key.filter(
        F.col("previous_population").isNotNull()
        & F.col("latest_population").isNotNull()
        & (F.col("previous_population") != F.col("latest_population"))
    )


REDELIVERY_CORRECTIONS_SQL = f"""
WITH {CITY_RECORDS_CTE}, per_key AS (
  SELECT file_name, arrived_at, city, latitude, longitude, max(population) AS population
  FROM city_records WHERE n_tokens >= 7 AND population IS NOT NULL
  GROUP BY file_name, arrived_at, city, latitude, longitude
), ranked AS (
  SELECT file_name, arrived_at, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC) AS recency
  FROM (SELECT DISTINCT file_name, CAST(arrived_at AS TIMESTAMP) AS arrived_at FROM city_file_lines)
), tagged AS (
  SELECT p.*, r.recency FROM per_key p JOIN ranked r USING (file_name, arrived_at) WHERE r.recency <= 2
)
SELECT l.file_name, l.city, l.latitude, l.longitude,
       p.arrived_at AS previous_arrived_at, p.population AS previous_population,
       l.arrived_at AS latest_arrived_at, l.population AS latest_population
FROM tagged l JOIN tagged p
  ON l.file_name = p.file_name AND l.city = p.city AND l.latitude = p.latitude AND l.longitude = p.longitude
WHERE l.recency = 1 AND p.recency = 2 AND l.population <> p.population
"""


def region_name_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup keys given more than one distinct name: first and latest name, line and name counts."""
    regions = usable_regions(region_lines(spark, tables))
    per_key = regions.groupBy("country_key", "region").agg(
        F.min_by("region_name", "line_id").alias("first_name"),
        F.max_by("region_name", "line_id").alias("latest_name"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("region_name").alias("n_names"),
    )
    return per_key.filter(F.col("n_names") > 1).select(
        F.col("country_key").alias("country"), "region", "first_name", "latest_name", "n_lines", "n_names"
    )


REGION_NAME_CHANGES_SQL = f"""
WITH {REGION_RECORDS_CTE}
SELECT country_key AS country, region, arg_min(region_name, line_id) AS first_name,
       arg_max(region_name, line_id) AS latest_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT region_name) AS BIGINT) AS n_names
FROM usable_regions GROUP BY country_key, region HAVING count(DISTINCT region_name) > 1
"""


def late_delivery_impact(spark: SparkSession, tables: str, steps: int = 10, max_lag_days: int = 7) -> DataFrame:
    """Per population bin: valid lines, those of late deliveries, and those without a date in their path.

    A delivery is late when it landed more than ``max_lag_days`` days (UTC)
    after the date its folder is named for.  Bins and counts are those of the
    population histogram, which skips no header.
    """
    lines = valid_cities(city_lines(spark, tables), header=False)
    path_date = F.regexp_extract("file_name", DATE_FOLDER_PATTERN, 1).try_cast("date")
    arrived = F.floor(F.unix_seconds("arrived_at") / 86400)
    counts = (
        lines.select(log_bin("population", check_steps(steps)).alias("bin"), (arrived - F.unix_date(path_date)).alias("lag"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if(F.col("lag") > max_lag_days).alias("n_late"),
            F.count_if(F.col("lag").isNull()).alias("n_undated"),
        )
    )
    return sort_bins(counts.select("bin", bin_lower_bound("bin", steps).alias("lower_bound"), "count", "n_late", "n_undated"))


LATE_DELIVERY_IMPACT_SQL = f"""
WITH {CITY_RECORDS_CTE}, binned AS (
  SELECT {bin_sql('population')} AS bin,
         CAST(arrived_at AS DATE)
           - TRY_CAST(nullif(regexp_extract(file_name, '{DATE_FOLDER_PATTERN}', 1), '') AS DATE) AS lag
  FROM city_records WHERE n_tokens >= 7 AND population IS NOT NULL
)
SELECT bin, {lower_bound_sql('bin')} AS lower_bound, count(*) AS count,
       count(*) FILTER (lag > 7) AS n_late, count(*) FILTER (lag IS NULL) AS n_undated
FROM binned GROUP BY bin
"""


def missing_region_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Region codes of city lines that the lookup lacks, with their line count and the code probably meant.

    ``likely_region`` is the one lookup code of the country that differs in
    leading zeros only.  City lines are counted per code before any join.
    """
    used = (
        city_records(city_lines(spark, tables))
        .filter(is_complete())
        .groupBy(F.col("country_key").alias("country"), "region")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    codes = usable_regions(region_lines(spark, tables)).select(F.col("country_key").alias("country"), "region").distinct()
    number = F.regexp_replace("region", "^0+", "").alias("number")
    similar = codes.groupBy("country", number).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("region")).alias("likely_region")
    )
    missing = used.join(broadcast_if_bounded(codes), ["country", "region"], "left_anti")
    return (
        missing.select("*", number)
        .join(broadcast_if_bounded(similar), ["country", "number"], "left")
        .select("country", "region", "n_lines", "likely_region")
    )


MISSING_REGION_CODES_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}, used AS (
  SELECT country_key AS country, region, count(*) AS n_lines
  FROM city_records WHERE byte_offset <> 0 AND n_tokens >= 7 GROUP BY ALL
)
SELECT country, region, n_lines,
       (SELECT CASE WHEN count(*) = 1 THEN max(r.region) END FROM region_lookup r
        WHERE r.country_key = used.country AND ltrim(r.region, '0') = ltrim(used.region, '0')) AS likely_region
FROM used
WHERE NOT EXISTS (SELECT 1 FROM region_lookup r WHERE r.country_key = used.country AND r.region = used.region)
"""


def delivery_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many cities each two deliveries share, to spot files whose content landed before under another name.

    A delivery's cities are the distinct (city, latitude, longitude) of its valid
    lines.  Columns: first_file, first_arrived_at, second_file, second_arrived_at,
    n_first, n_second (the cities of each) and n_shared; pairs without a common
    city have no row.

    Cities that occur in the same deliveries are counted together before any pairs
    are made, so what costs is the number of different sets of deliveries.
    """
    lines = valid_cities(city_lines(spark, tables))
    delivery = F.struct("arrived_at", "file_name")  # in the order in which pairs are named
    sets = lines.groupBy("city", "latitude", "longitude").agg(F.sort_array(F.collect_set(delivery)).alias("deliveries"))
    sets = stored(sets.groupBy("deliveries").agg(F.count("*").alias("n")), "delivery-sets")
    sizes = sets.select("n", F.explode("deliveries").alias("d")).groupBy("d").agg(F.sum("n").alias("size"))
    first = sets.where("size(deliveries) > 1").select("n", "deliveries", F.posexplode("deliveries").alias("at", "first"))
    later = F.explode(F.slice("deliveries", F.col("at") + 2, F.size("deliveries")))
    shared = first.select("n", "first", later.alias("second")).groupBy("first", "second").agg(F.sum("n").alias("n_shared"))
    sizes = broadcast_if_bounded(sizes)
    named = shared.join(sizes.select(F.col("d").alias("first"), F.col("size").alias("n_first")), "first")
    named = named.join(sizes.select(F.col("d").alias("second"), F.col("size").alias("n_second")), "second")
    return named.select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{n}") for side in ("first", "second") for c, n in (("file_name", "file"), ("arrived_at", "arrived_at"))],
        "n_first", "n_second", "n_shared",
    )


DELIVERY_OVERLAP_SQL = f"""
WITH {CITY_RECORDS_CTE}, c AS (SELECT DISTINCT file_name, arrived_at, city, latitude, longitude FROM valid_cities),
n AS (SELECT file_name, arrived_at, count(*) AS n FROM c GROUP BY ALL)
SELECT a.file_name AS first_file, a.arrived_at AS first_arrived_at, b.file_name AS second_file, b.arrived_at AS second_arrived_at,
       any_value(x.n) AS n_first, any_value(y.n) AS n_second, count(*) AS n_shared
FROM c a JOIN c b USING (city, latitude, longitude)
JOIN n x ON x.file_name = a.file_name AND x.arrived_at = a.arrived_at
JOIN n y ON y.file_name = b.file_name AND y.arrived_at = b.arrived_at
WHERE (a.arrived_at, a.file_name) < (b.arrived_at, b.file_name) GROUP BY 1, 2, 3, 4
"""
