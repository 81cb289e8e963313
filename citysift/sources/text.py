"""Raw delivered text files turned into a landed line table.

``read_landed_text`` reads text files and returns one row per line with the
file it came from, the line's byte offset in that file, its text and the
file's modification time as its arrival time: the shape every job of this
library reads.  Lines are separated by ``\\n`` only, so a carriage return at
the end of a line stays in its text.

Byte offsets need the bytes of every earlier line of the file.  Spark reads a
large file as several splits, each starting at the first line that begins
inside it, so the offset of a line is the bytes before it within its split
plus the bytes of all earlier splits of the file.  The first part is a
running sum within one split, a bounded group; the second comes from a small
table with one row per split.  No file is ever gathered into one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysift.operators.sizing import broadcast_if_bounded


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files with their file, split start, arrival time and read position."""
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
        F.monotonically_increasing_id().alias("read_position"),
    )


def read_landed_text(spark: SparkSession, paths: str | list[str], last_id: int = -1) -> DataFrame:
    """One row per line: line_id, file_name, byte_offset, value, arrived_at.

    ``line_id`` follows the read order and is greater than ``last_id``.  When the
    lines join a table that earlier calls filled, pass its largest ``line_id``, so
    that ids stay unique and later lines win over earlier ones; the
    byte offset of the first line of each file is 0, which the header rules of
    the jobs rely on.
    """
    lines = read_text_lines(spark, paths).withColumn("size", F.octet_length("value") + F.lit(1))
    within = Window.partitionBy("file_name", "split_start").orderBy("read_position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lines = lines.withColumn("before_in_split", F.coalesce(F.sum("size").over(within), F.lit(0)))
    splits = lines.groupBy("file_name", "split_start").agg(F.sum("size").alias("split_bytes"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "split_start", F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)).alias("before_split")
    )
    placed = lines.join(broadcast_if_bounded(splits), ["file_name", "split_start"], "inner")
    return placed.select(
        (F.col("read_position") + F.lit(last_id + 1)).alias("line_id"),
        "file_name",
        (F.col("before_split") + F.col("before_in_split")).cast("long").alias("byte_offset"),
        "value",
        "arrived_at",
    )


def _found_paths(spark: SparkSession, path: str) -> dict[str, str]:
    """The file or folder, or all that a pattern matches: the names that lines report, and the paths to read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    matched = [found.getPath() for found in fs.globStatus(target) or []] if any(c in path for c in "*?[{") else [target]
    full = [fs.makeQualified(found) for found in matched]
    return {re.sub("^file:/+", "file:/", found.toUri().toString()): found.toString() for found in full}


def union_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of several text files in list order: source_index, byte_offset, value.

    Every listed file is read, the first included; a file listed twice
    appears under both positions, and duplicate or empty lines are kept.  A
    file's last line stays its own row even without a final line break.  A folder
    or pattern stands for all its files.

    All files are read in one scan, however many are listed, and their lines are
    joined to the list.
    """
    if not paths:
        raise ValueError("paths must list at least one file")
    found = [_found_paths(spark, path) for path in paths]
    named = [(i, name) for i, names in enumerate(found) for name in names]
    listed = broadcast_if_bounded(spark.createDataFrame(named, "source_index int, _name string"))
    every = {name: path for names in found for name, path in names.items()}
    # A file whose folder is listed too is read with the folder.
    lines = read_landed_text(spark, [path for name, path in every.items() if name.rpartition("/")[0] not in every])
    # A line belongs to its file and to the folder that holds it, either of which may be listed.
    names = F.explode(F.array("file_name", F.regexp_replace("file_name", "/[^/]*$", ""))).alias("_name")
    return lines.select("byte_offset", "value", names).join(listed, "_name").select("source_index", "byte_offset", "value")
