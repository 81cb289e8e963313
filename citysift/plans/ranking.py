"""Top-k, per-country ranking and first-k jobs over valid city lines.

Orders are total: population descending, then line_id descending, so ties
are broken the same way on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.operators import check_k, dedup_max, first_k, last_per_key, rank_within_groups, top_k, top_k_per_group
from citysift.plans.sql_common import CITY_RECORDS_CTE
from citysift.sinks import write_keyed_text
from citysift.sources import city_lines, valid_cities

# Default number of rows kept by the top-k and first-k jobs.
DEFAULT_K = 10



def by_population() -> list:
    """Population descending, then line_id descending (a total order)."""
    return [F.col("population").desc(), F.col("line_id").desc()]


def top_cities(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """The k most populous valid city lines, ranked from 1; tied lines stay separate rows."""
    k = check_k(k)
    cities = valid_cities(city_lines(spark, tables)).select("line_id", "accent_city", "population")
    return top_k(cities, k, by_population()).select("rank", "accent_city", "population")


def write_ranked_names(ranked: DataFrame, target: str) -> None:
    """Writes ``rank<TAB>accent_city`` lines."""
    write_keyed_text(ranked, "rank", "accent_city", target)


TOP_CITIES_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY population DESC, line_id DESC) AS INTEGER) AS rank, accent_city, population
FROM valid_cities ORDER BY population DESC, line_id DESC LIMIT {DEFAULT_K}
"""


def top_cities_distinct(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """The k largest distinct populations, each with the accent name of its latest valid line.

    Distinct values are formed by a partial aggregate (one row per value and
    task), so a value shared by many lines costs nothing extra in the shuffle.
    """
    k = check_k(k)
    cities = valid_cities(city_lines(spark, tables))
    per_value = last_per_key(cities, ["population"], "accent_city", "line_id")
    return top_k(per_value, k, [F.col("population").desc()]).select("rank", "accent_city", "population")


TOP_CITIES_DISTINCT_SQL = f"""
WITH {CITY_RECORDS_CTE}, per_value AS (
  SELECT population, arg_max(accent_city, line_id) AS accent_city FROM valid_cities GROUP BY population
)
SELECT CAST(row_number() OVER (ORDER BY population DESC) AS INTEGER) AS rank, accent_city, population
FROM per_value ORDER BY population DESC LIMIT {DEFAULT_K}
"""


def top_cities_per_country(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """The k most populous valid lines of each lower-cased country, ranked from 1.

    Plans as a window with a group limit: each map task keeps at most k rows
    per country before the shuffle, however many lines a country has.
    """
    k = check_k(k)
    cities = valid_cities(city_lines(spark, tables)).select(
        F.col("country_key").alias("country"), "line_id", "accent_city", "population"
    )
    best = top_k_per_group(cities, ["country"], k, by_population())
    return best.select("country", "rank", "line_id", "accent_city", "population")


TOP_CITIES_PER_COUNTRY_SQL = f"""
WITH {CITY_RECORDS_CTE}, ranked AS (
  SELECT country_key AS country,
         CAST(row_number() OVER (PARTITION BY country_key ORDER BY population DESC, line_id DESC) AS INTEGER) AS rank,
         line_id, accent_city, population
  FROM valid_cities
)
SELECT * FROM ranked WHERE rank <= {DEFAULT_K}
"""


def rank_cities_within_country(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid line numbered within its lower-cased country by descending population.

    Uses the range-partitioned ranking of
    :func:`citysift.operators.rank_within_groups`, so a country holding a
    large share of all lines is spread over many tasks.
    """
    cities = valid_cities(city_lines(spark, tables)).select(
        "line_id", F.col("country_key").alias("country"), "population"
    )
    ranked = rank_within_groups(cities, ["country"], by_population())
    return ranked.select("line_id", "country", "population", F.col("rank").cast("long").alias("rank"))


RANK_CITIES_WITHIN_COUNTRY_SQL = f"""
WITH {CITY_RECORDS_CTE}
SELECT line_id, country_key AS country, population,
       CAST(row_number() OVER (PARTITION BY country_key ORDER BY population DESC, line_id DESC) AS BIGINT) AS rank
FROM valid_cities
"""



def arrival_order() -> list:
    """arrived_at, file_name, byte_offset, then line_id, all ascending."""
    return [F.col(c) for c in ("arrived_at", "file_name", "byte_offset", "line_id")]


def first_k_city_lines(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """The first k city lines in arrival order (headers and repeats included), with positions from 1."""
    k = check_k(k)
    lines = city_lines(spark, tables).select("line_id", "file_name", "byte_offset", "value", "arrived_at")
    return first_k(lines, k, arrival_order()).select(F.col("position").cast("int"), "line_id", "value")


FIRST_K_CITY_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_name, byte_offset, line_id) AS INTEGER) AS position,
       line_id, value
FROM city_file_lines ORDER BY arrived_at, file_name, byte_offset, line_id LIMIT {DEFAULT_K}
"""


def rank_size_fit_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line of log10(rank) on log10(population) per country, over its distinct cities.

    Only populations above 0 count, and a city has its greatest one.  Slope,
    intercept and r_squared are null for a country with fewer than two distinct
    populations.  Ranks come from the range-partitioned ranking, so a country
    with most of the cities is spread over many tasks.
    """
    place = ["country", "city", "latitude", "longitude"]
    lines = valid_cities(city_lines(spark, tables)).filter("population > 0").withColumn("country", F.col("country_key"))
    cities = dedup_max(lines, place, "population")
    ranked = rank_within_groups(cities, ["country"], [F.col("population").desc(), *place[1:]])
    y, x = F.log10("rank"), F.log10("population")
    fitted = F.min("population") < F.max("population")
    return ranked.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.when(fitted, F.regr_slope(y, x)).alias("slope"),
        F.when(fitted, F.regr_intercept(y, x)).alias("intercept"),
        F.when(fitted, F.regr_r2(y, x)).alias("r_squared"),
    )


RANK_SIZE_FIT_BY_COUNTRY_SQL = f"""
WITH {CITY_RECORDS_CTE}, cities AS (
  SELECT country_key AS country, max(population) AS population
  FROM valid_cities WHERE population > 0 GROUP BY country_key, city, latitude, longitude
), ranked AS (
  SELECT country, population, log10(population) AS x,
         log10(row_number() OVER (PARTITION BY country ORDER BY population DESC)) AS y
  FROM cities
)
SELECT country, count(*) AS n_cities,
       CASE WHEN min(population) < max(population) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(population) < max(population) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(population) < max(population) THEN regr_r2(y, x) END AS r_squared
FROM ranked GROUP BY country
"""
