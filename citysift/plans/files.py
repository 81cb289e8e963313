"""Dataset jobs: compaction, copies into storage, ordered file merges and word generation."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysift.operators import rank_within_groups
from citysift.operators.sizing import broadcast_if_bounded
from citysift.session import fresh_work_dir
from citysift.sinks import compact, read_table, refuse_existing, write_single_text_file, write_table
from citysift.sources import LINE_SCHEMA, city_lines, generate_words, word_lines
from citysift.sources.generators import DEFAULT_SYLLABLES

# Size of a compacted file's rows in memory: large enough for few files, small enough for one task to sort.
FILE_BYTES = 256 * 2**20
# What a line takes in memory besides its text and its file's name.
LINE_BYTES = 64
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]


def compact_city_files(spark: SparkSession, tables: str, n: int | None = None, target: str | None = None) -> DataFrame:
    """Rewrites the landed city lines as ``n`` files and returns the rewritten table read back.

    ``n`` defaults to one file per ``FILE_BYTES`` of lines as they are in memory, and at
    least 4.  Stored tables can be many times smaller, so their size tells little.
    ``target`` defaults to a fresh folder under the session's checkpoint
    folder; an existing target is refused and the source is never touched.
    """
    target = target or fresh_work_dir(spark, "compacted-city-lines")
    lines = city_lines(spark, tables)
    if n is None:
        size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("value", "file_name")) + LINE_BYTES
        n = max(4, ceil((lines.agg(F.sum(size.cast("long"))).first()[0] or 0) / FILE_BYTES))
    compact(lines, n, target)
    return read_table(spark, target, schema=LINE_SCHEMA).select(*LINE_COLUMNS)


def copy_dataset_to_storage(
    spark: SparkSession, tables: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Copies the landed city lines to ``target`` in ``fmt`` and returns the copy read back.

    Rows are copied as they are (no parsing, trimming or deduplication); an
    existing target is refused.  Formats: parquet, orc, json, csv.
    """
    if fmt not in ("parquet", "orc", "json", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    target = target or fresh_work_dir(spark, f"city-lines-{fmt}")
    write_table(city_lines(spark, tables), target, fmt)
    return read_table(spark, target, fmt, schema=LINE_SCHEMA).select(*LINE_COLUMNS)


def file_order(spark: SparkSession, lines: DataFrame, files: Sequence[str] | None) -> DataFrame:
    """(source_index, file_name) of the files to merge.

    With an explicit list, the index is the position in the list (a file
    listed twice gets both positions).  Without one, all files of the table
    are taken in name order and numbered by a distributed ranking.
    """
    if files is not None:
        if not files:
            raise ValueError("files must list at least one file name")
        schema = T.StructType(
            [T.StructField("source_index", T.IntegerType()), T.StructField("file_name", T.StringType())]
        )
        return spark.createDataFrame(list(enumerate(files)), schema)
    names = lines.select("file_name").distinct()
    ranked = rank_within_groups(names, [], [F.col("file_name")], rank_col="_rank")
    return ranked.select((F.col("_rank") - 1).cast("int").alias("source_index"), "file_name")


def merge_text_files(spark: SparkSession, tables: str, files: Sequence[str] | None = None) -> DataFrame:
    """Lines of the listed word files: source_index, byte_offset, value.

    Every listed file is read, duplicates and empty lines are kept, and a file
    listed twice appears under both indexes.  Defaults to every word file in
    name order.
    """
    lines = word_lines(spark, tables)
    order = broadcast_if_bounded(file_order(spark, lines, files))
    merged = lines.join(order, "file_name", "inner")
    return merged.select("source_index", "byte_offset", "value")


def write_merged_text(merged: DataFrame, target: str) -> None:
    """Writes the merged lines as one file, in list order, each line ending with a line break."""
    write_single_text_file(merged, "value", target, order=[F.col("source_index"), F.col("byte_offset")])


def generate_syllable_words(
    spark: SparkSession,
    tables: str,
    n: int | None = None,
    syllables_per_word: int = 3,
    seed: int = 42,
    syllables: Sequence[str] = DEFAULT_SYLLABLES,
) -> DataFrame:
    """n reproducible words of exactly ``syllables_per_word`` syllables: word_id, word.

    ``n`` defaults to the number of stored word lines, so the result stands
    in for a word file of that length.
    """
    if n is None:
        n = word_lines(spark, tables).count()
    return generate_words(spark, n, syllables_per_word, seed, tuple(syllables))


def write_words(words: DataFrame, target: str) -> None:
    """Writes one word per line; refuses an existing target."""
    refuse_existing(words.sparkSession, target)
    words.select("word").write.mode("errorifexists").text(target)


COPIED_CITY_LINES_SQL = (
    "SELECT line_id, file_name, byte_offset, value, CAST(arrived_at AS TIMESTAMP) AS arrived_at FROM city_file_lines"
)

MERGE_TEXT_FILES_SQL = """
WITH f AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS INTEGER) AS source_index
  FROM (SELECT DISTINCT file_name FROM word_lines)
)
SELECT f.source_index, w.byte_offset, w.value FROM word_lines w JOIN f ON w.file_name = f.file_name
"""
