"""Landed tables: the raw line tables, sampled points and stored summaries.

Each table is stored as Parquet named ``<table>.parquet`` inside a folder
(either one file or a Spark output folder).  Reads use explicit schemas, so
nothing is inferred and a malformed file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per line of a landed text file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

POINT_SCHEMA = T.StructType(
    [
        T.StructField("split_id", T.LongType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("steps", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("min", T.LongType()),
        T.StructField("max", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

CITY_LINES = "city_file_lines"
REGION_LINES = "region_file_lines"
WORD_LINES = "word_lines"
POINT_SAMPLES = "point_samples"
POPULATION_SUMMARIES = "population_summaries"

SCHEMAS = {
    CITY_LINES: LINE_SCHEMA,
    REGION_LINES: LINE_SCHEMA,
    WORD_LINES: LINE_SCHEMA,
    POINT_SAMPLES: POINT_SCHEMA,
    POPULATION_SUMMARIES: SUMMARY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads a landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def city_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CITY_LINES)


def region_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGION_LINES)


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_LINES)


def point_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POINT_SAMPLES)


def population_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POPULATION_SUMMARIES)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


# Oldest modification time, relative to the newest file seen, of a file the
# stream still picks up: more than the time since 1970, so none is skipped.
# Spark's default (7 days) would leave out a late delivery copied with its
# original timestamp.
DEFAULT_MAX_FILE_AGE = "100000d"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Reads a landed table as a stream of its files, in the order they appear.

    A table stored as a single Parquet file is streamed through a file-name
    filter on its folder, since a stream source watches folders.  Late files
    are picked up whatever their modification time, within ``max_file_age``.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
