"""Broadcasting only what is proven small.

A lookup side is broadcast only after counting it against a row bound; beyond
the bound the join stays a shuffle join, which adaptive execution can still
re-plan or split when a key is skewed.  The count stops early once the bound
is passed, so checking a large side costs no more than reading it once.

The checked side is computed again for the join rather than cached: Spark's
cache matches plans by table path, so a cached lookup could be reused after
new files land in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor; override per session with
# spark.conf.set("citysift.broadcast.maxRows", ...).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_ROWS_CONF = "citysift.broadcast.maxRows"


def max_broadcast_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its row count is within the bound, else ``df`` as is."""
    bound = max_broadcast_rows(df) if max_rows is None else max_rows
    return F.broadcast(df) if is_bounded(df, bound) else df
