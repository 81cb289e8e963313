"""Grouped aggregates: summaries, histograms, deduplication and counters.

Every aggregate here is algebraic (count, sum, min, max, max_by), so Spark
runs it as a partial aggregate in each map task followed by a final one after
the shuffle.  A hot key therefore sends one partial row per task through the
shuffle, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysift.functions import bin_lower_bound, check_steps, log_bin, ratio


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def summary_stats(df: DataFrame, keys: Sequence[str], value: str, with_sum: bool = True) -> DataFrame:
    """count, min, max, sum and mean of ``value`` per group (a global row when no keys)."""
    v = F.col(value).cast("long")
    grouped = df.groupBy(*_cols(keys)).agg(
        F.count(v).alias("count"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.sum(v).alias("sum"),
    )
    out = grouped.withColumn("mean", ratio("sum", "count"))
    return out if with_sum else out.drop("sum")


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combines stored partial summaries (count, min, max, sum) per group.

    Counts and sums add, min and max combine, and the mean is recomputed, so
    merging any split of the partial summaries gives the same result.
    """
    merged = summaries.groupBy(*_cols(keys)).agg(
        F.sum("count").cast("long").alias("count"),
        F.min("min").cast("long").alias("min"),
        F.max("max").cast("long").alias("max"),
        F.sum("sum").cast("long").alias("sum"),
    )
    return merged.withColumn("mean", ratio("sum", "count"))


def bin_summaries(df: DataFrame, value: str, steps: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """Partial histogram: (keys, bin, count, min, max, sum) with ``steps`` bins per decade."""
    check_steps(steps)
    binned = df.select(*_cols(keys), log_bin(value, steps).alias("bin"), F.col(value).cast("long").alias("v"))
    return binned.groupBy(*_cols(keys), "bin").agg(
        F.count("v").alias("count"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.sum("v").alias("sum"),
    )


def finish_histogram(summaries: DataFrame, steps: int, keys: Sequence[str] = (), with_sum: bool = False) -> DataFrame:
    """Adds each bin's lower bound and mean to (keys, bin, count, min, max, sum) rows."""
    out = summaries.select(
        *_cols(keys),
        "bin",
        bin_lower_bound("bin", steps).alias("lower_bound"),
        "count",
        "min",
        "max",
        "sum",
        ratio("sum", "count").alias("mean"),
    )
    return out if with_sum else out.drop("sum")


def log_histogram(
    df: DataFrame, value: str, steps: int = 10, keys: Sequence[str] = (), with_sum: bool = False
) -> DataFrame:
    """Log-scale histogram: one row per non-empty (keys, bin).

    Columns: keys, ``bin``, ``lower_bound`` (floor(10^(bin/steps)); 0 for the
    zero bin), ``count``, ``min``, ``max``, [``sum``], ``mean``.  Bins 0 and 3
    can share a lower bound, so rows are keyed by ``bin``, never by the label.
    """
    return finish_histogram(bin_summaries(df, value, steps, keys), steps, keys, with_sum)


def sort_bins(histogram: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders a histogram by (keys, bin) inside one partition.

    Bins are bounded (at most 10 x steps + 2 for 32-bit values), so a
    histogram without keys is small by construction; sorting it in one task
    avoids the sampling job of a global range sort.  The finished rows are
    moved into that partition by a shuffle of their own, so the final
    aggregation before it still runs in parallel (a coalesce would pull it
    into the single task).
    """
    return histogram.repartition(1).sortWithinPartitions(*_cols(keys), "bin")


def dedup_max(df: DataFrame, keys: Sequence[str], value: str, floor: int | None = 0, count_as: str | None = None) -> DataFrame:
    """One row per distinct key with the greatest ``value``.

    ``floor`` raises a smaller maximum to that value (the clean job floors at
    0); ``floor=None`` keeps the true maximum.  ``count_as`` also counts the
    rows of each key.
    """
    best = F.max(value)
    if floor is not None:
        best = F.greatest(best, F.lit(floor))
    aggs = [best.cast("int").alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def latest_of(value: str, order: str) -> Column:
    """Aggregate: ``value`` of the row with the greatest non-null ``order``.

    Same result as ``max_by`` for a unique ``order``, computed as the maximum
    of (order, value) pairs, which Spark aggregates faster.
    """
    pair = F.when(F.col(order).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return F.max(pair)["v"]


def last_per_key(df: DataFrame, keys: Sequence[str], value: str, order: str, alias: str | None = None) -> DataFrame:
    """Per key, ``value`` of the row with the greatest ``order`` (the latest row)."""
    return df.groupBy(*_cols(keys)).agg(latest_of(value, order).alias(alias or value))


def profile_counters(records: DataFrame, keys: Sequence[str] = (), with_valid: bool = False) -> DataFrame:
    """Data-quality counters over parsed city records.

    ``n_lines`` counts rows; ``n_given`` those with at least seven tokens and a
    non-empty population token (parsable or not); ``sum_values`` sums the
    parsable populations of given rows, 0 when none; ``n_valid`` (optional)
    counts them.
    """
    given = (F.col("n_tokens") >= 7) & (F.col("population_raw") != "")
    parsed = given & F.col("population").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(given).alias("n_given"),
    ]
    if with_valid:
        aggs.append(F.count_if(parsed).alias("n_valid"))
    aggs.append(F.coalesce(F.sum(F.when(parsed, F.col("population").cast("long"))), F.lit(0)).cast("long").alias("sum_values"))
    return records.groupBy(*_cols(keys)).agg(*aggs)


def count_by_predicate(df: DataFrame, predicate: Column, counted: Column | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Counts rows inside (``n_in``) and outside (``n_out``) a predicate in one pass.

    Rows where ``counted`` is false are in neither count.
    """
    base = counted if counted is not None else F.lit(True)
    return df.groupBy(*_cols(keys)).agg(
        F.count_if(base & predicate).alias("n_in"),
        F.count_if(base & ~predicate).alias("n_out"),
    )


def in_unit_circle(x: str = "x", y: str = "y") -> Column:
    """x^2 + y^2 < 1; the circle itself is outside."""
    return F.col(x) * F.col(x) + F.col(y) * F.col(y) < F.lit(1.0)


def estimate_pi(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Inside and outside counts of the unit circle and 4 x inside share.

    Points with a null coordinate are not counted; the estimate is null when
    no point is counted.
    """
    present = F.col("x").isNotNull() & F.col("y").isNotNull()
    counts = count_by_predicate(points, in_unit_circle(), present, keys)
    return counts.withColumn("estimate", ratio(F.col("n_in") * F.lit(4), F.col("n_in") + F.col("n_out")))


def group_concat(df: DataFrame, keys: Sequence[str], value: Column, order: str, sep: str = "\n", count_as: str | None = None) -> DataFrame:
    """Joins the values of each group in ascending ``order`` with ``sep``.

    Each group becomes one output row, so a group must fit in one task; use it
    where groups are bounded (one point per split for a point index).
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("v"))))
    aggs = [F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias("text")]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*_cols(keys)).agg(*aggs)
