"""Writers: text lines, single files, compaction, copies and versioned tables.

All writers refuse an existing target unless stated otherwise, and none ever
deletes its input.  File-system calls go through Hadoop's FileSystem API of
the session, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# Text formats keep timestamps to the microsecond, as Parquet and ORC do.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_FORMATS = ("csv", "json")
# CSV marker of a null, so that empty strings survive a round trip; no line of text can hold it.
CSV_NULL = "\n"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"target already exists: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def write_lines(df: DataFrame, text: Column | str, path: str) -> None:
    """Writes one text line per row; refuses an existing target."""
    df.select(_text(text).alias("value")).write.mode("errorifexists").text(path)


def write_keyed_text(df: DataFrame, key: Column | str, value: Column | str, path: str) -> None:
    """Writes ``key<TAB>value`` lines; a null key or value is written empty."""
    write_lines(df, F.concat_ws("\t", _text(key), _text(value)), path)


def write_single_text_file(df: DataFrame, text: Column | str, path: str, order: Sequence[Column] = ()) -> None:
    """Writes all rows, in ``order``, as one text file at ``path``.

    The rows are written by one task into a staging folder next to the
    target; only once that write has completed is its single part file moved
    to ``path``, and the staging folder (made by this call) removed.  The
    target is refused if it exists.
    """
    spark = df.sparkSession
    refuse_existing(spark, path)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    rows = df.repartition(1)
    if order:  # sorted after the move into one partition, which keeps no order
        rows = rows.sortWithinPartitions(*order)
    rows.select(_text(text).alias("value")).write.mode("errorifexists").text(staging)
    parts = [n for n in list_names(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {parts}")
    fs, target = _fs(spark, path)
    _, part = _fs(spark, f"{staging}/{parts[0]}")
    if not fs.rename(part, target):
        raise RuntimeError(f"could not move {staging}/{parts[0]} to {path}")
    _, staging_path = _fs(spark, staging)
    fs.delete(staging_path, True)


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Writes a table in a chosen format; by default refuses an existing target."""
    writer = df.write.mode(mode).format(fmt)
    if fmt in TEXT_FORMATS:
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = writer.options(
            header="true",
            quoteAll="true",
            nullValue=CSV_NULL,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in TEXT_FORMATS:
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.options(
            header="true",
            multiLine="true",
            nullValue=CSV_NULL,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
    return reader.load(path)


def write_split_tables(df: DataFrame, table: Column, root: str, fmt: str = "parquet") -> dict[str, str]:
    """Writes rows into sibling tables under ``root`` in one job, one folder per value of ``table``.

    Every row lands in exactly one table, and all tables become visible
    together when the job commits.  Returns the path of each table written.
    """
    refuse_existing(df.sparkSession, root)
    write_table(df.withColumn("table", table), root, fmt, partition_by=["table"])
    names = [n.split("=", 1)[1] for n in list_names(df.sparkSession, root) if n.startswith("table=")]
    return {name: f"{root}/table={name}" for name in names}


def compact(df: DataFrame, n: int, path: str, fmt: str = "parquet", order: str = "line_id") -> None:
    """Rewrites ``df`` as ``n`` files of about equal size.

    Rows are range-partitioned on a unique column, so every file gets a
    contiguous, non-empty slice whenever there are at least ``n`` rows; rows
    themselves are not changed.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer of at least 1, got {n!r}")
    write_table(df.repartitionByRange(n, order).sortWithinPartitions(order), path, fmt)


# Versioned tables ----------------------------------------------------------
#
# A versioned table is a folder of complete snapshots ``v=<number>-<attempt>``.
# A snapshot counts once Spark has written its success marker at the end of
# the write job, so readers never see a half-written version.  A failed or
# interrupted attempt leaves an incomplete folder that readers skip; a retry
# writes a new attempt folder instead of touching it.


def _version_of(name: str) -> int | None:
    if not name.startswith("v="):
        return None
    try:
        return int(name[2:].split("-", 1)[0])
    except ValueError:
        return None


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder) of every complete snapshot, in version order."""
    found = []
    for name in list_names(spark, root):
        v = _version_of(name)
        if v is not None and path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}"):
            found.append((v, f"{root}/{name}"))
    return sorted(found)


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    """True when snapshot ``version`` is complete; other snapshots are not looked into."""
    return any(
        path_exists(spark, f"{root}/{name}/{SUCCESS_MARKER}")
        for name in list_names(spark, root)
        if _version_of(name) == version
    )


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def delete_made_path(spark: SparkSession, path: str) -> None:
    """Removes a file or folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty file (fails if it exists)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def new_version_folder(root: str, version: int) -> str:
    return f"{root}/v={version:012d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, root: str, version: int, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as snapshot ``version`` of the table at ``root``."""
    folder = new_version_folder(root, version)
    write_table(df, folder, partition_by=partition_by)
    return folder


def complete_version(spark: SparkSession, folder: str) -> str:
    """Makes a snapshot visible whose tables were written to subfolders of ``folder``: all of them or none."""
    touch(spark, f"{folder}/{SUCCESS_MARKER}")
    return folder


def publish_next_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as the version after the current one; readers switch only once it is complete."""
    current = current_version(df.sparkSession, root)
    return publish_version(df, root, (current[0] if current else 0) + 1)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest complete snapshot, or None when there is none."""
    cur = current_version(spark, root)
    if cur is None:
        return None
    return read_table(spark, cur[1], schema=schema)
