"""Jobs over stored partial population summaries (no city line is rescanned).

Stored rows can be exact repeats (a batch row written twice).  A row is
identified by (batch_id, country, bin, steps), so repeats are removed on that
key before summaries are merged; batches that used another number of bins per
decade are left out, never mixed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import bin_lower_bound, check_steps
from citysift.operators import merge_summaries, sort_bins
from citysift.plans.sql_common import lower_bound_sql
from citysift.sources import population_summaries

SUMMARY_KEY = ("batch_id", "country", "bin", "steps")


def distinct_summaries(summaries: DataFrame, steps: int) -> DataFrame:
    """Rows of one ``steps`` value with exact repeats counted once.

    Repeats share their key, so one aggregate per key (taking the value of the
    identical rows) removes them; the steps filter is pushed into the scan.
    """
    check_steps(steps)
    one_steps = summaries.filter(F.col("steps") == F.lit(steps))
    return one_steps.groupBy(*SUMMARY_KEY).agg(
        F.max("count").alias("count"),
        F.max("min").alias("min"),
        F.max("max").alias("max"),
        F.max("sum").alias("sum"),
    )


def merge_population_summaries(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Totals per (country, bin) of stored summaries with the given steps; a null country is a group."""
    merged = merge_summaries(distinct_summaries(population_summaries(spark, tables), steps), ["country", "bin"])
    return merged.select(
        "country", "bin", bin_lower_bound("bin", steps).alias("lower_bound"), "count", "min", "max", "sum", "mean"
    )


MERGE_POPULATION_SUMMARIES_SQL = f"""
WITH d AS (SELECT DISTINCT batch_id, country, bin, steps, "count", "min", "max", "sum"
           FROM population_summaries WHERE steps = 10)
SELECT country, bin, {lower_bound_sql('bin')} AS lower_bound,
       CAST(sum("count") AS BIGINT) AS "count", min("min") AS "min", max("max") AS "max",
       CAST(sum("sum") AS BIGINT) AS "sum", CAST(sum("sum") AS DOUBLE) / sum("count") AS mean
FROM d GROUP BY country, bin
"""


def population_histogram_from_summaries(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """One histogram over all countries and batches from stored summaries with the given steps."""
    merged = merge_summaries(distinct_summaries(population_summaries(spark, tables), steps), ["bin"])
    return sort_bins(
        merged.select("bin", bin_lower_bound("bin", steps).alias("lower_bound"), "count", "min", "max", "mean")
    )


POPULATION_HISTOGRAM_FROM_SUMMARIES_SQL = f"""
WITH d AS (SELECT DISTINCT batch_id, country, bin, steps, "count", "min", "max", "sum"
           FROM population_summaries WHERE steps = 10)
SELECT bin, {lower_bound_sql('bin')} AS lower_bound,
       CAST(sum("count") AS BIGINT) AS "count", min("min") AS "min", max("max") AS "max",
       CAST(sum("sum") AS DOUBLE) / sum("count") AS mean
FROM d GROUP BY bin ORDER BY bin
"""
