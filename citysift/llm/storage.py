"""Batch sizes for tables of whole texts, and intermediate tables that several steps of an operator read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citysift.session import fresh_work_dir, stored

__all__ = ["stored", "stored_for_now", "use_text_batches"]

#: Whether Spark removes the shuffle files of a query when it ends, not some time later.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows that Spark hands to a Python worker at a time, and bytes of a Parquet row group while it is written.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "parquet.block.size": str(16 * 2**20)}


def use_text_batches(spark: SparkSession) -> None:
    """Sets the session's batches to a size that suits rows of whole texts.

    The usual ones hold thousands of narrow rows; filled with texts, several of
    them at once take a good part of an executor's memory.
    """
    for key, value in TEXT_BATCHES.items():
        spark.conf.set(key, value)


def stored_for_now(tables: Sequence[DataFrame], purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored` for tables of packed arrays, one after the other into one.

    Also returns a function that removes what was written, for when no step needs it any
    more.  The shuffle files that a table came from are removed before the next one.
    For operators of many steps, whose tables and shuffles would otherwise fill the
    disks together.
    """
    spark = tables[0].sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    path = fresh_work_dir(spark, purpose)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        for table in tables:
            # Packed arrays are compressed already, and no two are equal.
            table.write.mode("append").options(**{"compression": "none", "parquet.enable.dictionary": "false"}).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(tables[0].schema).parquet(path), remove
