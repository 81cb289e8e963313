"""Point jobs: area estimates of the unit circle, point grouping and point generation.

The estimates are global aggregates: each task emits one partial row, so the
only shuffle carries one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.functions import format_point
from citysift.operators import estimate_pi as estimate_pi_of
from citysift.operators import group_concat
from citysift.sinks import write_single_text_file
from citysift.sources import generate_points as generate_point_table
from citysift.sources import point_samples

DEFAULT_SEED = 42


def estimate_pi_from_points(spark: SparkSession, tables: str) -> DataFrame:
    """n_in, n_out and 4 x n_in / (n_in + n_out) over stored points with both coordinates."""
    return estimate_pi_of(point_samples(spark, tables))


ESTIMATE_PI_FROM_POINTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE x * x + y * y < 1) AS BIGINT) AS n_in,
       CAST(count(*) FILTER (WHERE x * x + y * y >= 1) AS BIGINT) AS n_out,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) END AS estimate
FROM point_samples WHERE x IS NOT NULL AND y IS NOT NULL
"""


def points_in_circle_per_split(spark: SparkSession, tables: str) -> DataFrame:
    """The same counts and estimate per split_id."""
    return estimate_pi_of(point_samples(spark, tables), keys=["split_id"])


POINTS_IN_CIRCLE_PER_SPLIT_SQL = """
SELECT split_id,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND x * x + y * y < 1) AS BIGINT) AS n_in,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND x * x + y * y >= 1) AS BIGINT) AS n_out,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) = 0 THEN NULL
            ELSE 4.0 * count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND x * x + y * y < 1)
                 / count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS estimate
FROM point_samples GROUP BY split_id
"""


def group_points(points: DataFrame) -> DataFrame:
    """One row per point_id: the number of points and their ``(x,y)`` texts in split order.

    A group holds one point per split, so its size is bounded by the number
    of splits.
    """
    present = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return group_concat(present, ["point_id"], format_point("x", "y"), "split_id", "\n", count_as="n_points")


def group_points_by_index(spark: SparkSession, tables: str) -> DataFrame:
    """Stored points grouped by index: point_id, n_points, text."""
    return group_points(point_samples(spark, tables))


def point_shape(spark: SparkSession, tables: str) -> tuple[int, int]:
    """(splits, per_split) of the stored point table: distinct splits and the largest split size."""
    sizes = point_samples(spark, tables).groupBy("split_id").count()
    row = sizes.agg(F.count(F.lit(1)).alias("splits"), F.max("count").alias("per_split")).first()
    return int(row["splits"]), int(row["per_split"] or 0)


def _sizes(spark: SparkSession, tables: str, splits: int | None, per_split: int | None) -> tuple[int, int]:
    for name, v in (("splits", splits), ("per_split", per_split)):
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or v < 1):
            raise ValueError(f"{name} must be an integer of at least 1, got {v!r}")
    if splits is None or per_split is None:
        default_splits, default_per_split = point_shape(spark, tables)
        splits = splits if splits is not None else default_splits
        per_split = per_split if per_split is not None else default_per_split
    if splits < 1 or per_split < 1:
        raise ValueError(f"point table shape must be positive, got splits={splits}, per_split={per_split}")
    return splits, per_split


def generate_points(
    spark: SparkSession, tables: str, splits: int | None = None, per_split: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """splits x per_split reproducible uniform points; sizes default to the stored table's shape."""
    splits, per_split = _sizes(spark, tables, splits, per_split)
    return generate_point_table(spark, splits, per_split, seed)


def generate_point_file(
    spark: SparkSession, tables: str, splits: int | None = None, per_split: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generated points grouped by index: point_id and the text of its points in split order."""
    return group_points(generate_points(spark, tables, splits, per_split, seed)).select("point_id", "text")


def write_point_file(grouped: DataFrame, target: str) -> None:
    """Writes the grouped points, in point_id order, as one text file."""
    write_single_text_file(grouped, "text", target, order=[F.col("point_id")])


def estimate_pi(
    spark: SparkSession, tables: str, splits: int | None = None, per_split: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Monte Carlo estimate of pi over generated points: n_in, n_out, estimate.

    Sizes are validated before any job runs; a failing job raises instead of
    returning a value.
    """
    points = generate_points(spark, tables, splits, per_split, seed)
    return estimate_pi_of(points)
