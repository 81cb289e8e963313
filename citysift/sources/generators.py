"""Reproducible synthetic tables built with ``spark.range``.

Rows are numbered by ``spark.range`` and every random value is a hash of the
seed and the row's own key (see :mod:`citysift.functions.random`), so the
tables are identical whatever the partitioning, and a recomputed task gives
back the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import uniform

# Syllables of generated words; "la" is listed twice, so it is drawn with
# weight 2/19.
DEFAULT_SYLLABLES = (
    "ca", "co", "ce", "la", "le", "lu", "la", "il", "el", "be",
    "par", "pir", "por", "ou", "da", "de", "di", "do", "du",
)

# Rows generated per partition; keeps each task's output a few hundred MB.
ROWS_PER_PARTITION = 4_000_000


def _check_positive(name: str, value: int, minimum: int = 1) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(f"{name} must be an integer of at least {minimum}, got {value!r}")
    return value


def _partitions(n: int) -> int:
    return max(1, -(-n // ROWS_PER_PARTITION))


def generate_points(spark: SparkSession, splits: int, per_split: int, seed: int = 42) -> DataFrame:
    """``splits x per_split`` points uniform in [0, 1)^2.

    ``point_id`` restarts at 0 in each split.  x and y are independent draws
    keyed by ``(split_id, point_id)``.
    """
    _check_positive("splits", splits)
    _check_positive("per_split", per_split)
    n = splits * per_split
    ids = spark.range(0, n, 1, _partitions(n))
    return ids.select(
        F.expr(f"id div {per_split}").alias("split_id"),
        (F.col("id") % F.lit(per_split)).alias("point_id"),
    ).select(
        "split_id",
        "point_id",
        uniform(seed, 0, "split_id", "point_id").alias("x"),
        uniform(seed, 1, "split_id", "point_id").alias("y"),
    )


def generate_words(
    spark: SparkSession,
    n: int,
    syllables_per_word: int,
    seed: int = 42,
    syllables: tuple[str, ...] | list[str] = DEFAULT_SYLLABLES,
) -> DataFrame:
    """``n`` words of exactly ``syllables_per_word`` syllables each.

    Each syllable is drawn with replacement from ``syllables``; a syllable
    listed several times is drawn proportionally more often.
    """
    _check_positive("n", n, minimum=0)
    _check_positive("syllables_per_word", syllables_per_word)
    if not syllables or any(not isinstance(s, str) or not s for s in syllables):
        raise ValueError("syllables must be a non-empty list of non-empty strings")
    table = F.array(*[F.lit(s) for s in syllables])
    size = len(syllables)

    def draw(j):
        pick = F.floor(uniform(seed, j, F.col("id")) * F.lit(size)).cast("int") + 1
        return F.element_at(table, pick)

    words = spark.range(0, n, 1, _partitions(n)).select(
        F.col("id").alias("word_id"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(syllables_per_word)), draw), "").alias("word"),
    )
    return words
