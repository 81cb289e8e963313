"""Percentiles of city populations per country, kept current as deliveries land.

The store holds one mergeable quantile sketch (KLL) per country.  A run sketches
the lines of new deliveries only and merges the sketches, so earlier lines are
not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.plans.incremental import DELIVERY_SCHEMA, take_new_deliveries
from citysift.session import fresh_work_dir
from citysift.sinks import complete_version, complete_versions, delete_made_path, new_version_folder, read_table, write_table
from citysift.sources import city_lines, valid_cities

PERCENTS = (10, 25, 50, 75, 90, 99)
#: Size of the sketches.  The rank of a reported value is wrong by about 0.1 percent of a country's lines.
SKETCH_SIZE = 4000


def fold_into_quantile_store(lines: DataFrame, store: str) -> str | None:
    """Adds the valid lines of deliveries that the store does not have yet; None if there are none.

    The new sketches and the list of deliveries become visible together, so a
    repeated or restarted run counts nothing twice.
    """
    spark = lines.sparkSession
    versions = complete_versions(spark, store)
    merged = spark.read.schema(DELIVERY_SCHEMA).parquet(*[f"{path}/deliveries" for _, path in versions]) if versions else None
    folder = new_version_folder(store, versions[-1][0] + 1 if versions else 1)
    rows = take_new_deliveries(lines, merged, f"{folder}/deliveries")
    if rows is None:
        delete_made_path(spark, folder)
        return None
    value = F.col("population").cast("bigint")
    found = valid_cities(rows).groupBy(F.col("country_key").alias("country")).agg(
        F.count("*").alias("count"), F.kll_sketch_agg_bigint(value, SKETCH_SIZE).alias("sketch")
    )
    if versions:
        found = read_table(spark, f"{versions[-1][1]}/sketches").unionByName(found)
        found = found.groupBy("country").agg(F.sum("count").alias("count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    write_table(found, f"{folder}/sketches")
    return complete_version(spark, folder)


def read_quantile_store(spark: SparkSession, store: str, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """country, percent, count (valid lines) and population: one of the country's values, near that percentile."""
    if len(set(percents)) < len(percents) or not all(type(p) is int and 1 <= p <= 99 for p in percents):
        raise ValueError(f"percents must be distinct integers from 1 to 99, got {percents!r}")
    versions = complete_versions(spark, store)
    if not versions:
        raise RuntimeError(f"no stored quantiles in {store}")
    found = read_table(spark, f"{versions[-1][1]}/sketches")
    each = [
        F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).cast("int").alias("population"))
        for p in percents
    ]
    return found.select("country", "count", F.explode(F.array(*each)).alias("q")).select("country", "q.percent", "count", "q.population")


def population_quantiles_by_country(
    spark: SparkSession, tables: str, percents: Sequence[int] = PERCENTS, store: str | None = None
) -> DataFrame:
    """Percentiles over all landed lines; with a ``store`` of earlier runs, only new deliveries are read."""
    store = store or fresh_work_dir(spark, "population-quantiles")
    fold_into_quantile_store(city_lines(spark, tables), store)
    return read_quantile_store(spark, store, percents)
