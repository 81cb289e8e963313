"""Numeric column expressions: strict 32-bit parsing and log-scale bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin of a zero population: floor(log10(0) * steps) is -infinity, which a
# 32-bit integer conversion turns into its least value.
ZERO_BIN = -2147483648

# An optional sign followed by ASCII digits only, matched on the whole token.
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(token: Column | str) -> Column:
    """Signed 32-bit integer of a token, or null.

    Accepts an optional ``+`` or ``-`` and ASCII digits (leading zeros allowed);
    rejects spaces, decimals, exponents, non-ASCII digits and values outside the
    32-bit range.
    """
    t = _col(token)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def check_steps(steps: int) -> int:
    """Validates the number of bins per decade before any data is read."""
    if isinstance(steps, bool) or not isinstance(steps, int) or steps < 1:
        raise ValueError(f"steps must be an integer of at least 1, got {steps!r}")
    return steps


def log_bin(value: Column | str, steps: int) -> Column:
    """floor(log10(v) * steps) for v > 0; ZERO_BIN for 0; 0 for negatives."""
    v = _col(value)
    return (
        F.when(v > 0, F.floor(F.log10(v.cast("double")) * F.lit(float(steps))))
        .when(v == 0, F.lit(ZERO_BIN))
        .when(v < 0, F.lit(0))
        .cast("int")
    )


def bin_lower_bound(bin_: Column | str, steps: int) -> Column:
    """floor(10^(bin / steps)) as an integer; 0 for the zero bin."""
    b = _col(bin_)
    return (
        F.when(b == ZERO_BIN, F.lit(0))
        .otherwise(F.floor(F.pow(F.lit(10.0), b.cast("double") / F.lit(float(steps)))))
        .cast("int")
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
