"""Removes passages that an earlier document has already, found by Rabin-Karp hashes of fixed windows.

Every window of 50 words is hashed and repeated windows merge into removal
intervals.  Shipping a hash per word of the corpus would cost more than the
texts themselves, so a first pass leaves out windows that cannot repeat: of all
runs of 20 words in a window, the one with the smallest hash (the anchor) is the
same wherever the window occurs, and neighbouring windows mostly share it.  Only
windows whose anchor occurs in two documents or more are hashed in full and
counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.llm.storage import stored
from citysift.llm.words import as_signed, covered_words, find_words, hash_words, mix, text_slices, window_anchors


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words = find_words(batch.column("text"))
                _, anchors, at = window_anchors(hash_words(words), words.first, window)
                text = np.searchsorted(words.first, at, "right") - 1
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [as_signed(anchors[new]), batch.column("doc_id").take(pa.array(text[new]))], ["anchor", "doc_id"]
                )

    return find


def _windows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words = find_words(batch.column("text"))
                windows, anchors, at = window_anchors(hash_words(words), words.first, window)
                text = np.searchsorted(words.first, at, "right") - 1
                shared = batch.column("anchors")
                owner = np.repeat(np.arange(len(batch)), pc.list_value_length(shared).to_numpy(zero_copy_only=False))
                # An anchor counts for the text it was listed for, so both go into one number.
                salt = mix(np.arange(len(batch), dtype=np.uint64))
                listed = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ salt[owner]
                keep = np.isin(anchors ^ salt[text], listed)
                yield pa.RecordBatch.from_arrays(
                    [
                        as_signed(windows[keep]),
                        batch.column("doc_id").take(pa.array(text[keep])),
                        pa.array((at - words.first[text])[keep].astype(np.int32)),
                    ],
                    ["window", "doc_id", "start"],
                )

    return find


def copied_documents(texts: DataFrame) -> DataFrame:
    """doc_id of the rows whose whole text a row with a smaller doc_id has too."""
    hashed = texts.select("doc_id", F.xxhash64("text").alias("text"))
    first = hashed.groupBy("text").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    copies = hashed.join(first.where("_first < _last"), "text").where("doc_id > _first")
    return copies.select("doc_id").distinct()


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Windows of ``docs(doc_id, text)`` whose words also start in a document with a smaller doc_id.

    Returns a row per document that has any: doc_id, starts (indexes of the
    windows' first words) and copied.  For a copied document, whose whole text
    an earlier one holds, all windows are meant and starts is empty; large groups
    of copies so cost one row each.  Rows without a doc_id or text have no
    windows.
    """
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    copies = stored(copied_documents(texts), "copied-documents")
    anchors = stored(
        texts.mapInArrow(_anchors(window), f"anchor bigint, doc_id {kind}").join(copies, "doc_id", "left_anti"),
        "window-anchors",
    )
    # Written first, so that the joins below can split an anchor or a window that very many documents have.
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = stored(shared.select("anchor"), "shared-anchors")
    listed = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(
        texts.join(listed, "doc_id").mapInArrow(_windows(window), f"window bigint, doc_id {kind}, start int"),
        "shared-windows",
    )
    first = windows.groupBy("window").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    first = stored(first.where("_first < _last").drop("_last"), "repeated-windows")
    repeated = windows.join(first, "window").where("doc_id > _first")
    found = repeated.select("doc_id", "start", F.lit(False).alias("copied")).unionByName(
        copies.select("doc_id", F.lit(None).cast("int").alias("start"), F.lit(True).alias("copied"))
    )
    return found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.max("copied").alias("copied"))


def remove_repeats(docs: DataFrame, window: int = 50, join_all: bool = True) -> DataFrame:
    """Replaces ``text`` by the words that no earlier document holds in a window of ``window`` words.

    A word goes if it lies in a window whose word sequence also starts in a row
    with a smaller doc_id; windows are judged on the input, not on what is left.
    Adds n_words and n_removed to the columns of ``docs``, in place of columns so named.  Kept words are
    joined by single spaces, also in texts that lose none, unless ``join_all`` is false.  A null text has no words and becomes an empty one;
    rows without a doc_id keep all their words, and so do texts shorter than the
    window.  Repeated rows are treated alike; where rows with different texts
    share a doc_id, what is found in one is cut from all of them.
    """
    docs = docs.drop("n_words", "n_removed", "starts", "copied")
    names = [*docs.columns, "n_words", "n_removed"]
    marked = docs.join(repeated_windows(docs, window), "doc_id", "left").select(*docs.columns, "starts", "copied")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words = find_words(batch.column("text"))
                starts = batch.column("starts")
                owner = np.repeat(
                    np.arange(len(batch)), pc.fill_null(pc.list_value_length(starts), 0).to_numpy(zero_copy_only=False)
                )
                at = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[owner]
                at = at[at + window <= words.first[owner + 1]]  # rows that share a doc_id may differ in length
                gone = covered_words(at, window, len(words.starts))
                copied = batch.column("copied").fill_null(False).to_numpy(zero_copy_only=False)
                gone |= np.repeat(copied & (words.counts >= window), words.counts)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                kept = []
                for i, text in enumerate(batch.column("text").fill_null("").cast(pa.binary()).to_pylist()):
                    if not removed[i] and not join_all:
                        kept.append(text)
                        continue
                    parts = text.split()  # bytes are split at the same white space as in find_words
                    if removed[i]:
                        parts = compress(parts, ~gone[words.first[i] : words.first[i + 1]])
                    kept.append(b" ".join(parts))
                column = batch.schema.get_field_index("text")
                batch = batch.set_column(column, batch.schema.field(column), pa.array(kept, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.drop_columns(["starts", "copied"]).columns, pa.array(words.counts), pa.array(removed)],
                    names,
                )

    extra = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    return marked.mapInArrow(cut, extra.schema)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without their repeated passages, described by counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
