"""Packing of documents into training sequences by harmonic classes.

A piece of length l belongs to the class of the k pieces of its length that fit
in one sequence.  Each class fills its own sequences with exactly k pieces, so a
piece's sequence follows from its number within the class, which workers assign
independently.  Documents are cut so that pieces have lengths close to
capacity / k, which leaves hardly any padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citysift.llm.byte_bpe import word_ids
from citysift.llm.words import text_slices
from citysift.operators.sizing import broadcast_if_bounded
from citysift.session import stored

#: At most 1 / FINEST of a full sequence is padding.
FINEST = 32
#: Pieces are numbered side by side in parts of at most about PART_ROWS, and in no fewer parts than LEAST_PARTS.
PART_ROWS, LEAST_PARTS = 1_000_000, 256


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document, in order: whole sequences, then reciprocal parts of one.

    A rest is cut down to the next reciprocal part of the capacity unless k
    pieces like it fill a sequence up to 1 / FINEST already.  Each cut leaves
    a far smaller rest, so there are few.
    """
    lengths = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        fits = capacity // rest
        if fits >= FINEST or capacity - fits * rest <= capacity // FINEST:
            lengths.append(rest)
            break
        lengths.append(capacity // (fits + 1))
        rest -= lengths[-1]
    return lengths


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = True
) -> DataFrame:
    """Cuts each text of ``docs(doc_id, text)`` into pieces of at most ``capacity`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens and, with ``keep_ids``,
    ids (little-endian unsigned 32-bit numbers).  Every document ends with
    ``end_id``; a null text is an empty one, which leaves that token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in (part for whole in batches for part in text_slices(whole)):
            rows, source = [], []
            for i, text in enumerate(batch.column("text")):
                ids = encoder.ids(text.as_py() or "") + end
                start = 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((start, length, zlib.crc32(piece), len(ids) // 4, *[piece] * keep_ids))
                    source.append(i)
                    start += length
            columns = list(zip(*rows)) or [()] * (len(names) - 1)
            kinds = [pa.int64()] * 4 + [pa.binary()] * keep_ids
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64()))]
                + [pa.array(c, k) for c, k in zip(columns, kinds)],
                names,
            )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * keep_ids)


def _fill_last(capacity: int):
    """First-fit decreasing over the pieces that fill no sequence of their class."""

    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "_number", "_class"], ascending=[False, True, True], ignore_index=True)
        free: list[int] = []
        chosen = []
        for length in pieces["length"]:
            at = next((i for i, room in enumerate(free) if room >= length), len(free))
            if at == len(free):
                free.append(capacity)
            free[at] -= length
            chosen.append(at)
        pieces["_bin"] = chosen
        return pieces

    return fill


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Gives each row of ``pieces(doc_id, start, length, ...)`` a sequence_id and an offset there.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0.
    Pieces are numbered per class within parts of a bounded size, and a table of counts
    per part and class turns these into numbers over the whole class.  The fewer
    than k pieces per class that fill no sequence are a bounded rest, packed
    together at the end.  ``pieces`` is read more than once, so it should be a
    stored table.
    """
    n_parts = max(LEAST_PARTS, pieces.count() // PART_ROWS)
    classed = pieces.withColumn("_class", F.floor(F.lit(capacity) / F.col("length")).cast("int")).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_parts)).cast("int")
    )
    counts = classed.groupBy("_class", "_part").count()  # a row for each part and each of some ninety classes
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select(
        "_class", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"),
    )
    totals = counts.groupBy("_class").agg(F.floor(F.sum("count") / F.col("_class")).alias("_full"))
    smaller = Window.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(
        "_class", "_full", F.coalesce(F.sum("_full").over(smaller), F.lit(0)).alias("_first"),
        F.sum("_full").over(Window.partitionBy()).alias("_all_full"),
    )
    within = Window.partitionBy("_part", "_class").orderBy("doc_id", "start", "ids_crc32")
    numbered = (
        classed.withColumn("_number", F.row_number().over(within) - 1)
        .join(broadcast_if_bounded(parts.join(F.broadcast(firsts), "_class")), ["_class", "_part"])
        .withColumn("_number", F.col("_number") + F.col("_before"))
        .withColumn("_bin", F.floor(F.col("_number") / F.col("_class")))
    )
    is_full = F.col("_bin") < F.col("_full")
    full = numbered.where(is_full).withColumn("_bin", F.col("_bin") + F.col("_first"))
    rest = numbered.where(~is_full).withColumn("_part", F.lit(0))
    last = rest.groupBy("_part").applyInPandas(_fill_last(capacity), rest.schema)
    last = last.withColumn("_bin", F.col("_bin") + F.col("_all_full"))
    before = (
        Window.partitionBy("sequence_id").orderBy("_number", "_class").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        full.unionByName(last)
        .withColumn("sequence_id", F.col("_bin").cast("long"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = True
) -> DataFrame:
    """Packs ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens; one row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, ids (with
    ``keep_ids``), sequence_id and offset.  Repeated rows are packed each for
    itself, an empty table gives no rows, and other columns of ``docs`` are
    ignored.  The pieces are written once to the shared checkpoint folder, so
    no text is encoded twice.
    """
    pieces = tokenize_pieces(docs, tokenizer_file, capacity, end_id, keep_ids)
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    if not keep_ids:
        return pack_pieces(pieces, capacity).drop("_piece")
    # Places are found without the ids, which are far larger than the rest and so are moved once only.
    places = pack_pieces(pieces.drop("ids"), capacity).select("_piece", "sequence_id", "offset")
    return pieces.join(places, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, described by position and checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, f"{folder}/byte_bpe_50k.json", keep_ids=False)
