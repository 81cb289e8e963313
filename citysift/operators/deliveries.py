"""File deliveries: a delivery is one (file_name, arrived_at) pair of a line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysift.operators.sizing import broadcast_if_bounded

DELIVERY_KEYS = ("file_name", "arrived_at")


def deliveries(lines: DataFrame) -> DataFrame:
    """Distinct deliveries of a line table (partial aggregation, one row per delivery)."""
    return lines.select(*DELIVERY_KEYS).distinct()


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keeps every row of the latest delivery of each file name, and nothing else.

    The latest arrival per file is computed with a partial aggregate (one row
    per file), then the lines are semi-joined to it.  The per-file table is
    broadcast when its counted size is within bounds, so the lines themselves
    are not shuffled, even when one file holds a large share of them.
    """
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    kept = lines.join(broadcast_if_bounded(latest), list(DELIVERY_KEYS), "left_semi")
    return kept.select(*lines.columns)


def _match_deliveries(lines: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the delivery; an unknown file name or arrival time is a value like any other."""
    keys = broadcast_if_bounded(listed.select(*[F.col(k).alias(f"_{k}") for k in DELIVERY_KEYS]).distinct())
    same = F.col("file_name").eqNullSafe(F.col("_file_name")) & F.col("arrived_at").eqNullSafe(F.col("_arrived_at"))
    return lines.join(keys, same, how)


def exclude_deliveries(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Lines whose delivery is not in ``loaded`` (a table of file_name, arrived_at)."""
    return _match_deliveries(lines, loaded, "left_anti")


def only_deliveries(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Lines whose delivery is in ``wanted`` (a table of file_name, arrived_at)."""
    return _match_deliveries(lines, wanted, "left_semi")
