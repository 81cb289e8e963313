"""Joins of city records to the region lookup, and the tagged union of both.

The lookup is first reduced to one row per key (the latest line wins), then
broadcast when its counted size is within the bound, so the large city side is
never shuffled for the join.  Beyond the bound the join falls back to a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysift.operators.aggregates import last_per_key, latest_of
from citysift.operators.filters import non_empty
from citysift.operators.ordering import forward_fill
from citysift.operators.sizing import broadcast_if_bounded
from citysift.session import checkpoint_root

JOIN_KEYS = ("country_key", "region")


def latest_lookup(regions: DataFrame, keys=JOIN_KEYS, with_count: bool = False) -> DataFrame:
    """One row per lookup key: the name of the line with the highest line_id.

    ``regions`` are parsed region records (see ``sources.lines.usable_regions``).
    """
    aggs = [latest_of("region_name", "line_id").alias("region_name")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return regions.groupBy(*keys).agg(*aggs)


def join_lookup(cities: DataFrame, lookup: DataFrame, keys=JOIN_KEYS, how: str = "inner") -> DataFrame:
    """Equi-joins city records to a one-row-per-key lookup on ``keys``."""
    return cities.join(broadcast_if_bounded(lookup), list(keys), how)


def join_one_per_key(cities: DataFrame, regions: DataFrame, keys=JOIN_KEYS) -> DataFrame:
    """One row per key present on both sides: the latest city and the latest region name.

    Both sides are reduced per key with partial aggregation before the join,
    so each side ships at most one row per key and task.  Rows where either
    name is empty are dropped.
    """
    city_side = last_per_key(cities, keys, "accent_city", "line_id")
    region_side = latest_lookup(regions, keys)
    joined = city_side.join(broadcast_if_bounded(region_side), list(keys), "inner")
    return joined.filter(non_empty("accent_city", "region_name"))


def join_asof_prior(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Labels each city with the region name at the greatest lookup key strictly below its own.

    Keys compare as (lower-cased country followed by a comma, region) in
    binary order, across countries.  Only keys are windowed, never city rows:

    1. the distinct city keys and the lookup keys (one row per key, latest
       name) are combined;
    2. within each country, a window carries the last lookup name seen before
       each city key (cities sort before a lookup row of the same key, so an
       equal key is not "below");
    3. a one-row-per-country table carries the last name of all earlier
       countries into countries whose first city key precedes every lookup key
       of that country;
    4. the key table is joined back to the city rows.

    Only the city lines are large; they are read once for their distinct keys
    and once for the final join, which broadcasts the key table when its
    counted size allows.

    Returns city records with ``region_name`` (null when no key is below).
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.withColumn("k1", F.concat(F.col("country_key"), F.lit(",")))

    lookup = ordered(latest_lookup(regions)).select(
        "country_key", "region", "k1", F.lit(1).alias("tag"), "region_name"
    )
    city_keys = (
        ordered(cities.select(*JOIN_KEYS).distinct())
        .select("country_key", "region", "k1", F.lit(0).alias("tag"), F.lit(None).cast("string").alias("region_name"))
    )
    checkpoint_root(cities.sparkSession)
    # The key table (one row per distinct key) feeds two branches below;
    # checkpointing it computes it once and keeps the city lines from being
    # scanned for each branch.
    keys = forward_fill(
        city_keys.unionByName(lookup),
        "region_name",
        [F.col("region"), F.col("tag")],
        groups=["k1"],
        include_current=False,
        alias="prev_name",
    ).checkpoint(eager=True)
    # Last lookup name of each country, then the name carried in from all earlier countries.
    per_country = keys.groupBy("k1").agg(
        F.max_by("region_name", F.when(F.col("tag") == 1, F.col("region"))).alias("last_name")
    )
    earlier = Window.orderBy("k1").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_country.select("k1", F.last("last_name", ignorenulls=True).over(earlier).alias("carry_in"))
    labelled = (
        keys.filter(F.col("tag") == 0)
        .join(carry, "k1", "left")
        .select("country_key", "region", F.coalesce("prev_name", "carry_in").alias("region_name"))
    )
    return cities.join(broadcast_if_bounded(labelled), list(JOIN_KEYS), "left")


def union_tagged(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Bag union of city and region rows under one key, tagged by origin.

    Columns: country (lower-cased), region, is_city, name, line_id.  City rows
    take the city name, region rows the region name.
    """
    c = cities.select(
        F.col("country_key").alias("country"), "region", F.lit(True).alias("is_city"), F.col("city").alias("name"), "line_id"
    )
    r = regions.select(
        F.col("country_key").alias("country"), "region", F.lit(False).alias("is_city"), F.col("region_name").alias("name"), "line_id"
    )
    return c.unionByName(r)
