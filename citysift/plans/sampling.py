"""A reproducible sample of cities with chances in proportion to their population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysift.operators.ordering import top_k
from citysift.session import stored
from citysift.sources import city_lines, valid_cities

CITY = ("city", "latitude", "longitude")
#: Cities are summed up side by side in this many parts at least, and in parts of about PART_ROWS.
PARTS, PART_ROWS = 64, 1_000_000


def weighted_city_sample(spark: SparkSession, tables: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draws exactly ``n`` cities, or all if there are no more, the larger ones more often.

    Columns: city, latitude, longitude (as written), population and
    inclusion_probability, the lesser of 1 and a constant times the population.
    The sum of population / inclusion_probability estimates any total.

    The cities are laid end to end in an order that the seed decides, each as long
    as its chance, and those under marks of distance 1 are drawn.  All sums are
    of whole numbers, so the partitioning of the data has no influence.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer of at least 1, got {n!r}")
    cities = valid_cities(city_lines(spark, tables)).groupBy(*CITY).agg(F.max("population").alias("population"))
    place = F.xxhash64(F.lit(int(seed)), *CITY)
    cities = stored(cities.where("population > 0").withColumn("_place", place), "sampled-cities")
    people = F.col("population").cast("decimal(20,0)")
    whole = F.sum(people)
    size, total = cities.agg(F.count("*"), whole).first()
    if size <= n:
        return cities.select(*CITY, "population", F.lit(1.0).alias("inclusion_probability"))

    # The largest cities are certain while their share of what is left, times the draws left, is 1 or more.
    largest = top_k(cities.select(*CITY, "population"), n, [F.desc("population"), *map(F.col, CITY)])
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)  # over n rows
    left = F.lit(total) - F.coalesce(whole.over(before), F.lit(0))
    certain = largest.withColumn("_left", left).where(people * (n - F.col("rank") + 1) >= F.col("_left"))
    taken, taken_total = certain.agg(F.count("*"), whole).first()
    draws, rest = n - taken, total - (taken_total or 0)
    sure = certain.select(*CITY, "population", F.lit(1.0).alias("inclusion_probability"))
    if not draws:
        return sure

    others = cities if not taken else cities.join(certain.select(*CITY), list(CITY), "left_anti")
    parts = max(PARTS, size // PART_ROWS)
    others = others.withColumn("_part", F.pmod("_place", F.lit(parts)))
    sums = others.groupBy("_part").agg(whole.alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    sums = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast("decimal(30,0)").alias("_before"))
    up_to = Window.partitionBy("_part").orderBy("_place", *CITY).rowsBetween(Window.unboundedPreceding, 0)
    laid = others.join(F.broadcast(sums), "_part").withColumn("_end", F.col("_before") + F.sum(people).over(up_to))
    start = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("start")).cast("decimal(20,0)"), F.lit(rest).cast("decimal(30,0)"))

    def marks_before(end: Column) -> Column:
        along = (end.cast("decimal(27,0)") * F.lit(draws).cast("decimal(10,0)") + start).cast("decimal(38,0)")
        return F.call_function("div", along, F.lit(rest).cast("decimal(30,0)"))

    chance = F.col("population") * F.lit(float(draws)) / F.lit(float(rest))
    return sure.unionByName(
        laid.where(marks_before(F.col("_end")) > marks_before(F.col("_end") - people)).select(*CITY, "population", chance.alias("inclusion_probability"))
    )
