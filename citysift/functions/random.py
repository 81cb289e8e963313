"""Reproducible uniform random numbers as column expressions.

``rand(seed)`` depends on how rows fall into partitions, so a re-run on another
cluster gives other values.  Here each draw is a pure function of
``(seed, stream, row key)``: a 64-bit xxhash of those values whose top 53 bits
become a double in [0, 1).  The same parameters give the same numbers whatever
the partitioning, and recomputing a lost task gives the same values again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, stream: int | Column, *keys: Column | str) -> Column:
    """A double uniform in [0, 1), fixed by the seed, a stream number and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    s = stream if isinstance(stream, Column) else F.lit(int(stream))
    h = F.xxhash64(F.lit(int(seed)).cast("long"), s.cast("long"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
