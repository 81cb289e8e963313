"""Near copies by SimHash fingerprints, compared exactly in tiles.

Each text gets a 64-bit fingerprint in which similar texts differ in few bits.
Distinct fingerprints are dealt into tiles by their population count (the number
of one bits).  Two fingerprints that differ in at most ``radius`` bits have
population counts at most ``radius`` apart, so most pairs of tiles never meet;
the others are compared in full with exclusive or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citysift.llm.storage import stored
from citysift.llm.words import text_slices
from citysift.operators.graph import connected_components, group_labels

#: Fingerprints are dealt into about this many tiles, of no fewer and no more than the numbers below.
TILES, LEAST_TILE, MOST_TILE = 200, 4096, 250_000
#: Fingerprints on each side of one comparison inside a task.
STRIP = 512
#: Links that a task remembers before it merges them into groups.
LINKS = 1_000_000


def fingerprints(texts: list[str | None], size: int = 4) -> np.ndarray:
    """The fingerprint of each text: the majority, bit by bit, of its shingles' XXH64 hashes (seed 42).

    A shingle is ``size`` consecutive words with A-Z lower-cased, joined by spaces;
    repeats count.  A shorter text is one shingle.  A text without words has
    the fingerprint 0.
    """
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()  # bytes lower-case A-Z only, and split at ASCII white space only
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        begins = [0, *ends[: max(0, len(words) - size)].tolist()]
        ends = (ends[min(size, len(words)) - 1 :] - 1).tolist()
        hashes += [xxh64_intdigest(line[a:b], 42) for a, b in zip(begins, ends)]
        counts[i] = len(begins)
    found = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        values = np.array(hashes, np.uint64)
        first = np.cumsum(counts[full]) - counts[full]
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), first)
            found[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return found


def _parts(values: np.ndarray) -> np.ndarray:
    """Population counts of the four quarters of each fingerprint."""
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of a fingerprint of ``a`` and one of ``b`` that differ in at most ``radius`` bits.

    Both sides are sorted by the population counts of their quarters and cut into
    strips; strips whose counts lie further apart than the radius are skipped.
    """
    sides = []
    for values in (a, b):
        parts = _parts(values)
        order = np.lexsort(parts.T)
        starts = np.arange(0, len(values), STRIP)
        sides.append((order, np.minimum.reduceat(parts[order], starts), np.maximum.reduceat(parts[order], starts)))
    (order_a, low_a, high_a), (order_b, low_b, high_b) = sides
    for s in range(len(low_a)):
        rows = order_a[s * STRIP : (s + 1) * STRIP]
        apart = np.maximum(np.maximum(low_a[s] - high_b, low_b - high_a[s]), 0).sum(axis=1)
        for t in np.flatnonzero(apart <= radius):
            columns = order_b[t * STRIP : (t + 1) * STRIP]
            i, j = np.nonzero(np.bitwise_count(a[rows][:, None] ^ b[columns]) <= radius)
            yield rows[i], columns[j]


def _compare(radius: int):
    def compare(tiles: pa.Table) -> pa.Table:
        """Links the fingerprints of two tiles, or of one, to the least member of the group they form here."""
        members = [np.array(t, np.int64).view(np.uint64) for t in tiles.column("members").to_pylist()]
        values = np.concatenate(members)
        right = len(values) - len(members[-1])  # a tile that meets itself comes alone
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for i, j in close_pairs(members[0], members[-1], radius):
            found.append((i, j + right))
            waiting += len(i)
            if waiting > LINKS:
                found, waiting = [(np.arange(len(values)), group_labels(len(values), *map(np.concatenate, zip(*found))))], 0
        label = group_labels(len(values), *map(np.concatenate, zip(*found)))
        linked = np.flatnonzero(label != np.arange(len(values)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[label[linked]].view(np.int64)})

    return compare


def link_fingerprints(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct(fingerprint)`` at most ``radius`` bits apart.

    Groups of close fingerprints come as links to one member each, not as all pairs.
    """
    counted = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}  # 65 rows at most
    tile_size = min(max(LEAST_TILE, sum(sizes.values()) // TILES), MOST_TILE)
    # Tiles are numbered through all population counts, those of one count one after another.
    first = [0, *accumulate(-(-sizes.get(ones, 0) // tile_size) for ones in range(65))]
    starts = F.array(*[F.lit(first[min(max(ones, 0), 65)]) for ones in range(-radius, 66 + radius)])

    def start(ones):
        return F.get(starts, ones + radius)

    ones = F.col("ones")
    tile = start(ones) + F.pmod(F.xxhash64("fingerprint"), start(ones + 1) - start(ones)).cast("int")
    tiles = counted.groupBy("ones", tile.alias("tile")).agg(F.collect_list("fingerprint").alias("members"))
    meeting = F.explode(F.sequence(start(ones - radius), start(ones + radius + 1) - 1)).alias("other")
    pairs = tiles.select("members", "tile", meeting).groupBy(F.least("tile", "other"), F.greatest("tile", "other"))
    return pairs.applyInArrow(_compare(radius), "a bigint, b bigint")


def link_near_copies(docs: DataFrame, radius: int = 4, size: int = 4) -> DataFrame:
    """Fingerprint and component of every row of ``docs(doc_id, text)``.

    Returns doc_id, fingerprint (bigint) and component_id: the least doc_id among
    all rows that links connect to it, itself included.  Rows are linked when
    their fingerprints differ in at most ``radius`` bits.  Null texts and texts
    without words have the fingerprint 0 and are linked like any other.  Repeated
    rows are copies; a row without a doc_id links others but names no component.
    Other columns of ``docs`` are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                found = fingerprints(batch.column("text").to_pylist(), size).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    signed = stored(docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint bigint"), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(named, "component").select("fingerprint", "component_id")
    return signed.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, at most 4 of 64 bits apart."""
    found = link_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
