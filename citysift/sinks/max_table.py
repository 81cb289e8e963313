"""A table of per-key maxima kept as a base plus change sets.

Layout at ``root``:

* ``changes/v=<version>-<attempt>/``: rows (keys, value) whose value may have grown;
* ``base/v=<version>-<attempt>/``: an optional compacted table covering every
  change set up to ``<version>``.

A key's value is the maximum over the base and the later change sets.  Since
maxima only grow, writing a change set never needs the stored table: an
upsert costs the size of its changes, a repeated change set changes nothing,
and an interrupted write leaves an incomplete folder that readers skip.
Compaction folds the change sets into a new base so reads stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.sinks.files import complete_versions, current_version, has_version, publish_version, read_table


def has_change_set(spark: SparkSession, root: str, version: int) -> bool:
    return has_version(spark, f"{root}/changes", version)


def next_change_set(spark: SparkSession, root: str) -> int:
    """The number after every stored or compacted change set, which readers therefore never skip."""
    latest = [current_version(spark, f"{root}/{part}") for part in ("base", "changes")]
    return max((found[0] + 1 for found in latest if found), default=0)


def write_change_set(changes: DataFrame, root: str, version: int) -> str | None:
    """Stores ``changes`` as change set ``version`` unless that set is already complete."""
    if has_change_set(changes.sparkSession, root, version):
        return None
    return publish_version(changes, f"{root}/changes", version)


def _pending(spark: SparkSession, root: str) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
    base = current_version(spark, f"{root}/base")
    covered = base[0] if base else None
    changes = [(v, p) for v, p in complete_versions(spark, f"{root}/changes") if covered is None or v > covered]
    return base, changes


def read_max_table(
    spark: SparkSession, root: str, keys: Sequence[str], value: str, floor: int | None = None
) -> DataFrame | None:
    """Per key, the largest ``value`` over the base and the later change sets (None when empty)."""
    base, changes = _pending(spark, root)
    parts = [read_table(spark, base[1])] if base else []
    if changes:
        parts.append(spark.read.parquet(*[p for _, p in changes]))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    best = F.max(value)
    if floor is not None:
        best = F.greatest(best, F.lit(floor))
    return rows.groupBy(*keys).agg(best.cast("int").alias(value))


def pending_change_sets(spark: SparkSession, root: str) -> int:
    return len(_pending(spark, root)[1])


def compact_max_table(spark: SparkSession, root: str, keys: Sequence[str], value: str) -> str | None:
    """Folds the change sets into a new base; None when there is nothing to fold."""
    base, changes = _pending(spark, root)
    if not changes:
        return None
    table = read_max_table(spark, root, keys, value)
    return publish_version(table, f"{root}/base", changes[-1][0])
