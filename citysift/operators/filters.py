"""Row predicates shared by the jobs, as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(*cols: str) -> Column:
    """Every named field present and not the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return cond


def names_differ(left: str, right: str) -> Column:
    """``left`` is a non-empty name different from ``right`` (exact text)."""
    return non_empty(left) & (F.col(left) != F.col(right))
