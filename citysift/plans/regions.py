"""Jobs over the region lookup and joins of city lines to it.

The lookup is small and does not grow with the city data, but it is still
reduced to one row per key and counted before it is broadcast (see
:mod:`citysift.operators.sizing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.operators import (
    join_asof_prior,
    join_lookup,
    join_one_per_key,
    latest_lookup,
    sort_within_groups,
    summary_stats,
    union_tagged,
)
from citysift.operators.filters import names_differ
from citysift.operators.sizing import broadcast_if_bounded
from citysift.plans.sql_common import CITY_RECORDS_CTE, REGION_RECORDS_CTE
from citysift.session import fresh_work_dir
from citysift.sinks import read_table, write_keyed_text, write_lines, write_split_tables, write_table
from citysift.sources import city_lines, city_records, region_lines, region_records, usable_regions, valid_cities


def scan_region_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Region lines with at least three tokens: line_id, country as written, region, region_name."""
    return usable_regions(region_lines(spark, tables)).select("line_id", "country", "region", "region_name")


def count_short_region_lines(spark: SparkSession, tables: str) -> int:
    """Number of region lines dropped by :func:`scan_region_lines` as too short."""
    return region_records(region_lines(spark, tables)).filter(F.col("n_tokens") < 3).count()


SCAN_REGION_LINES_SQL = f"""
WITH {REGION_RECORDS_CTE}
SELECT line_id, country, region, region_name FROM usable_regions
"""


def region_names_latest(spark: SparkSession, tables: str) -> DataFrame:
    """One name per (lower-cased country, region): the latest line's, with the key's line count."""
    lookup = latest_lookup(usable_regions(region_lines(spark, tables)), with_count=True)
    return lookup.select(F.col("country_key").alias("country"), "region", "region_name", "n_lines")


REGION_NAMES_LATEST_SQL = f"""
WITH {REGION_RECORDS_CTE}
SELECT country_key AS country, region, region_name, CAST(n_lines AS BIGINT) AS n_lines FROM region_lookup
"""


def quarantine_bad_region_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every region line with status ok or short; ok lines carry their key, its size and the winner flag.

    Key statistics come from a partial aggregate (one row per key) joined
    back to the lines, not from a window over the lines.
    """
    records = region_records(region_lines(spark, tables))
    ok = F.col("n_tokens") >= 3
    stats = (
        records.filter(ok)
        .groupBy("country_key", "region")
        .agg(F.count(F.lit(1)).alias("n_key_lines"), F.max("line_id").alias("last_line_id"))
    )
    joined = records.join(broadcast_if_bounded(stats), ["country_key", "region"], "left")
    return joined.select(
        "line_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("short")).alias("status"),
        F.when(ok, F.col("country_key")).alias("country"),
        F.when(ok, F.col("region")).alias("region"),
        F.when(ok, F.col("n_key_lines")).otherwise(F.lit(0)).cast("long").alias("n_key_lines"),
        (ok & (F.col("line_id") == F.col("last_line_id"))).alias("winner"),
    )


def write_region_quarantine(checked: DataFrame, root: str) -> dict[str, str]:
    """Writes ok lines to the lookup table and short lines to the quarantine table, in one job.

    The tables are ``root/table=lookup`` and ``root/table=quarantine``.
    """
    table = F.when(F.col("status") == "ok", F.lit("lookup")).otherwise(F.lit("quarantine"))
    return write_split_tables(checked, table, root)


QUARANTINE_BAD_REGION_LINES_SQL = f"""
WITH region_tokens AS (
  SELECT line_id, string_split(rtrim(value, ','), ',') AS t FROM region_file_lines
), ok AS (
  SELECT line_id, lower(t[1]) AS country, t[2] AS region FROM region_tokens WHERE len(t) >= 3
), keyed AS (
  SELECT line_id, country, region,
         count(*) OVER (PARTITION BY country, region) AS n,
         max(line_id) OVER (PARTITION BY country, region) AS last_id
  FROM ok
)
SELECT r.line_id,
       CASE WHEN k.line_id IS NULL THEN 'short' ELSE 'ok' END AS status,
       k.country, k.region,
       CAST(coalesce(k.n, 0) AS BIGINT) AS n_key_lines,
       coalesce(k.line_id = k.last_id, false) AS winner
FROM region_tokens r LEFT JOIN keyed k ON r.line_id = k.line_id
"""


# joins ----------------------------------------------------------------------


def region_city_pairs_one_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per (country, region) present on both sides: the latest region name and the latest city.

    City lines need only four tokens here; pairs with an empty name are dropped.
    """
    cities = city_records(city_lines(spark, tables)).filter(F.col("n_tokens") >= 4)
    regions = usable_regions(region_lines(spark, tables))
    pairs = join_one_per_key(cities, regions)
    return pairs.select(F.col("country_key").alias("country"), "region", "region_name", "accent_city")


def write_region_city_pairs(pairs: DataFrame, target: str) -> None:
    """Writes ``region_name, accent_city`` lines."""
    write_lines(pairs, F.concat_ws(", ", "region_name", "accent_city"), target)


REGION_CITY_PAIRS_ONE_PER_KEY_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}, city_side AS (
  SELECT country_key, region, arg_max(accent_city, line_id) AS accent_city
  FROM city_records WHERE byte_offset <> 0 AND n_tokens >= 4 GROUP BY country_key, region
)
SELECT c.country_key AS country, c.region, r.region_name, c.accent_city
FROM city_side c JOIN region_lookup r ON c.country_key = r.country_key AND c.region = r.region
WHERE c.accent_city <> '' AND r.region_name <> ''
"""


def _complete_cities(spark: SparkSession, tables: str) -> DataFrame:
    return city_records(city_lines(spark, tables)).filter(F.col("n_tokens") >= 7)


def cities_with_region(spark: SparkSession, tables: str) -> DataFrame:
    """Every complete city line whose (country, region) has a lookup name: line_id, region_name, city."""
    lookup = latest_lookup(usable_regions(region_lines(spark, tables)))
    labelled = join_lookup(_complete_cities(spark, tables), lookup)
    return labelled.select("line_id", "region_name", "city")


def write_cities_with_region(labelled: DataFrame, target: str) -> None:
    """Writes ``region_name<TAB>city`` lines."""
    write_keyed_text(labelled, "region_name", "city", target)


CITIES_WITH_REGION_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}
SELECT c.line_id, r.region_name, c.city
FROM city_records c JOIN region_lookup r ON c.country_key = r.country_key AND c.region = r.region
WHERE c.byte_offset <> 0 AND c.n_tokens >= 7
"""


def cities_with_prior_region(spark: SparkSession, tables: str) -> DataFrame:
    """Each complete city line labelled with the lookup name at the greatest key strictly below its own.

    Cities with no key below, an empty name, or a name equal to the city are dropped.
    """
    cities = _complete_cities(spark, tables)
    labelled = join_asof_prior(cities, usable_regions(region_lines(spark, tables)))
    kept = labelled.filter(names_differ("region_name", "city"))
    return kept.select("line_id", "region_name", "city")


CITIES_WITH_PRIOR_REGION_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}, cities AS (
  SELECT line_id, city, country_key || ',' AS k1, region AS k2 FROM city_records
  WHERE byte_offset <> 0 AND n_tokens >= 7
), lookup AS (
  SELECT country_key || ',' AS k1, region AS k2, region_name FROM region_lookup
), prior AS (
  SELECT c.line_id, c.city,
         (SELECT arg_max(l.region_name, [l.k1, l.k2])
            FROM lookup l
           WHERE l.k1 < c.k1 OR (l.k1 = c.k1 AND l.k2 < c.k2)) AS region_name
  FROM cities c
)
SELECT line_id, region_name, city FROM prior
WHERE region_name IS NOT NULL AND region_name <> '' AND region_name <> city
"""


def tagged_city_region_union(spark: SparkSession, tables: str) -> DataFrame:
    """City and region rows under one (country, region) key, tagged by origin, laid out key by key.

    Rows come sorted by country, region, then cities before regions, through
    a range-partitioned sort, so a hot key is split over several partitions
    rather than concentrated in one.
    """
    cities = _complete_cities(spark, tables)
    regions = usable_regions(region_lines(spark, tables))
    union = union_tagged(cities, regions)
    return sort_within_groups(union, ["country", "region"], [F.col("is_city").desc(), F.col("line_id")])


def write_tagged_union(union: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Writes the union partitioned by (country, region), one folder per key.

    Rows reach the writer range-partitioned and sorted by country, region,
    cities first, so every output file holds its key's cities before its
    regions; a key with many rows is written by several tasks, as several
    sorted files in its folder, rather than by one.
    """
    write_table(union, target, fmt, partition_by=["country", "region"])


TAGGED_CITY_REGION_UNION_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}
SELECT country_key AS country, region, true AS is_city, city AS name, line_id
FROM city_records WHERE byte_offset <> 0 AND n_tokens >= 7
UNION ALL
SELECT country_key AS country, region, false AS is_city, region_name AS name, line_id FROM usable_regions
"""


def region_population_summary(spark: SparkSession, tables: str) -> DataFrame:
    """count, min, max, sum and mean of valid populations per region that has a lookup name.

    Cities are summarised per key first (partial aggregation), and only the
    small per-key summary is joined to the lookup.
    """
    cities = valid_cities(city_lines(spark, tables))
    per_key = summary_stats(cities, ["country_key", "region"], "population")
    lookup = latest_lookup(usable_regions(region_lines(spark, tables)))
    joined = per_key.join(broadcast_if_bounded(lookup), ["country_key", "region"], "inner")
    return joined.select(
        F.col("country_key").alias("country"), "region", "region_name", "count", "min", "max", "sum", "mean"
    )


REGION_POPULATION_SUMMARY_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}
SELECT c.country_key AS country, c.region, r.region_name, CAST(count(*) AS BIGINT) AS "count",
       CAST(min(c.population) AS BIGINT) AS "min", CAST(max(c.population) AS BIGINT) AS "max",
       CAST(sum(c.population) AS BIGINT) AS "sum", CAST(sum(c.population) AS DOUBLE) / count(*) AS mean
FROM valid_cities c JOIN region_lookup r ON c.country_key = r.country_key AND c.region = r.region
GROUP BY c.country_key, c.region, r.region_name
"""


def city_gazetteer(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Publishes one row per clean city: population, country, display name, region code and region name.

    A city is described by its line with the greatest population, the latest of
    them on a tie.  ``region_name`` is null where the lookup lacks the code.  The
    table is written to the new folder ``target`` (by default one under the
    checkpoint folder) and read back from there.
    """
    described = F.max(F.struct("population", "line_id", "country_key", "accent_city", "region")).alias("line")
    best = valid_cities(city_lines(spark, tables)).groupBy("city", "latitude", "longitude").agg(described)
    lookup = latest_lookup(usable_regions(region_lines(spark, tables)))
    gazetteer = join_lookup(best.select("city", "latitude", "longitude", "line.*"), lookup, how="left").select(
        "city",
        "latitude",
        "longitude",
        F.col("country_key").alias("country"),
        "accent_city",
        "region",
        "region_name",
        F.greatest("population", F.lit(0)).alias("population"),
    )
    target = target or fresh_work_dir(spark, "city-gazetteer")
    write_table(gazetteer, target)
    return read_table(spark, target, schema=gazetteer.schema)


CITY_GAZETTEER_SQL = f"""
WITH {CITY_RECORDS_CTE}, {REGION_RECORDS_CTE}, best AS (
  SELECT * FROM valid_cities
  QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY population DESC, line_id DESC) = 1
)
SELECT b.city, b.latitude, b.longitude, b.country_key AS country, b.accent_city, b.region, r.region_name,
       greatest(b.population, 0) AS population
FROM best b LEFT JOIN region_lookup r ON b.country_key = r.country_key AND b.region = r.region
"""
