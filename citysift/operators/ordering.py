"""Ranking, top-k, first-k, secondary sort and forward fill.

* Global top-k and first-k plan as ``TakeOrderedAndProject``: each task keeps
  its own k best rows and only those reach the final merge.
* Per-group top-k plans as a window with ``WindowGroupLimit``, which trims
  every group to k rows inside each map task before the shuffle, so a hot
  group ships at most k rows per task.
* Full ranking within groups (every row numbered) cannot be trimmed.  A plain
  window would put a whole group in one task, so :func:`rank_within_groups`
  range-partitions on the sort key instead (a hot group spreads over many
  tasks) and adds to each row the number of rows of its group in earlier
  partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysift.operators.sizing import broadcast_if_bounded
from citysift.session import checkpoint_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def check_k(k: int) -> int:
    """Validates k before any data is read; k <= 0 means an empty result."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"k must be an integer, got {k!r}")
    return max(k, 0)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in ``rank_col``.

    ``order`` must be a total order (end it with a unique column) so that ties
    are broken the same way on every run.
    """
    k = check_k(k)
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str | Column], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    k = check_k(k)
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= F.lit(k))


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Numbers every row from 1 within its group, following ``order``.

    ``order`` must make rows unique within a group.  Steps:

    1. Range-partition on (groups, order) and sort each partition, so a group
       may span several consecutive partitions and no task holds more than
       its share of rows, however large the group.
    2. Tag each row with its partition and its position in the partition, and
       checkpoint, so both uses below see identical tags.
    3. Count each group's rows per partition (one small row per
       partition-group run) and turn the counts into the number of the group's
       rows in earlier partitions.
    4. rank = rows before the partition + position within the run + 1.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [*_cols(groups), *order]
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = tagged.groupBy("_part", *groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*groups) if groups else Window
    earlier = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_rpart"),
        *[F.col(g).alias(f"_r_{g}") for g in groups],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    runs = broadcast_if_bounded(runs)
    cond = [tagged["_part"] == runs["_rpart"]] + [tagged[g].eqNullSafe(runs[f"_r_{g}"]) for g in groups]
    joined = tagged.join(runs, cond, "inner")
    ranked = joined.withColumn(rank_col, F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1))
    return ranked.drop("_part", "_pos", "_rpart", "_first", "_before", *[f"_r_{g}" for g in groups])


def first_k(df: DataFrame, k: int, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """The first ``k`` rows to arrive in ``order``, with their position from 1."""
    return top_k(df, k, order, position_col)


def sort_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Lays rows out sorted by (groups, order), each group's rows contiguous.

    Range partitioning keeps each output partition sorted and splits a hot
    group over several partitions instead of one.
    """
    key = [*_cols(groups), *order]
    if partitions:
        return df.repartitionByRange(partitions, *key).sortWithinPartitions(*key)
    return df.orderBy(*key)


def forward_fill(
    df: DataFrame, value: str, order: Sequence[Column], groups: Sequence[str] = (), include_current: bool = True, alias: str | None = None
) -> DataFrame:
    """Carries the latest non-null ``value`` forward over rows sorted by ``order``.

    With ``include_current=False`` a row only sees values of earlier rows.
    Meant for small keyed tables: every group is one window partition.
    """
    end = 0 if include_current else -1
    w = Window.partitionBy(*_cols(groups)).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return df.withColumn(alias or f"{value}_filled", F.last(value, ignorenulls=True).over(w))
