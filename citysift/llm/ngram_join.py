"""Similarity join of documents on word n-grams with Bayesian pruning of candidates.

Texts whose sets of five-word shingles have a Jaccard similarity of at least the
threshold are linked.  MinHash bands find candidates; their MinHash values are
compared a few at a time, and a pair is dropped once the posterior probability
that it reaches the threshold is negligible.  What is left is verified on the
shingles themselves.

Pairs are never written out as rows.  Equal texts are one node with a weight,
large groups are compared block by block, and each comparison returns a count of
links per text and the groups it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.llm.storage import stored
from citysift.llm.words import find_words, hash_windows, hash_words, text_slices
from citysift.operators.graph import connected_components, group_labels

#: A pair of similarity 0.8 shares no band of 6 values among 32 with a probability of 0.00006.
BANDS, ROWS = 32, 6
VALUES = BANDS * ROWS
#: MinHash values compared before each decision to drop a pair.
STEP = 32
#: A pair is dropped when it reaches the threshold with a lower posterior probability.
TOLERANCE = 1e-6
#: Texts of a group that are compared in one go; larger groups are split into blocks of about this size.
BLOCK = 500
#: Bits of the table that keeps texts without candidates out of the shuffle; it has this size at any scale.
FILTER_BITS = 24
#: Found in every text that has a word.
WORD = r"[^\x20\x09-\x0D]"

_random = np.random.RandomState(5)
_FACTORS = _random.randint(0, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.randint(0, 2**31, VALUES).astype(np.uint32)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and the index of each text's first one.

    A text of fewer than ``size`` words, but not none, has all its words as its only shingle.
    """
    words = find_words(texts)
    hashes = hash_words(words)
    found, at = hash_windows(hashes, words.first, size)
    first = np.searchsorted(at, words.first)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = [np.bitwise_xor.reduce(hashes[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64))
                 for a, b in zip(words.first[short], words.first[short + 1])]
        found = np.insert(found, first[short], whole)
        first = first + np.searchsorted(short, np.arange(len(first)))
    return found, first


def signatures(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte of each MinHash value for every text; texts without shingles have zeros."""
    out = np.zeros((len(first) - 1, VALUES), np.uint8)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        short = (found >> np.uint64(32)).astype(np.uint32)
        for j in range(VALUES):
            least = np.minimum.reduceat(short * _FACTORS[j] + _TERMS[j], first[full])
            out[full, j] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """For each number of compared values, the fewest equal ones with which a pair stays.

    The prior of the similarity is uniform.  Bytes of unequal values agree by
    chance in one of 256 cases.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    agree = grid + (1 - grid) / 256
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            weight = comb(n, m) * agree**m * (1 - agree) ** (n - m)
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                least.append(m)
                break
    return tuple(least)


def likely_pairs(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], threshold: float):
    """Those pairs of rows of two signature tables that may reach the threshold."""
    i, j = pairs
    equal = np.zeros(len(i), np.int16)
    for step, least in enumerate(least_matches(threshold)):
        part = slice(step * STEP, (step + 1) * STEP)
        equal += (a[i, part] == b[j, part]).sum(axis=1, dtype=np.int16)
        stay = equal >= least
        i, j, equal = i[stay], j[stay], equal[stay]
    return i, j


def in_blocks(members: DataFrame, group: str, node: str) -> DataFrame:
    """Deals the members of each group into pairs of blocks, so that any two members meet.

    Adds _low and _high, the pair's blocks, and _block, the member's own.  A group
    of up to BLOCK members is one block that meets itself.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    return (
        members.join(sizes, group)
        .withColumn("_block", F.pmod(F.xxhash64(node, F.lit(1)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")})
        .drop("_blocks", "_other")
    )


def _crossing(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs within one block, or between two."""
    if blocks.min() == blocks.max():
        return np.triu_indices(len(blocks), 1)
    a, b = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    return np.repeat(a, len(b)), np.tile(b, len(a))


def _signature_table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _compare_candidates(threshold: float):
    """Within each band group: links texts that are likely similar to the least text of their group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = [], []
            for band, members in zip(batch.column("band").to_pylist(), batch.column("members")):
                if len(members.values) < 2:
                    continue
                member = members.values.flatten()
                nodes, table = member[0].to_numpy(), _signature_table(member[1])
                i, j = _crossing(member[2].to_numpy())
                if band:  # a pair that shares an earlier band is compared there
                    earlier = table[:, : band * ROWS].reshape(len(table), band, ROWS).astype(np.uint64)
                    keys = (earlier << np.arange(0, 8 * ROWS, 8, dtype=np.uint64)).sum(axis=2)
                    new = np.ones(len(i), bool)
                    for key in keys.T:
                        new &= key[i] != key[j]
                    i, j = i[new], j[new]
                i, j = likely_pairs(table, table, (i, j), threshold)
                label = group_labels(len(nodes), i, j)
                linked = label != np.arange(len(nodes))
                sources.append(nodes[linked])
                targets.append(nodes[label[linked]])
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([none, *sources])), pa.array(np.concatenate([none, *targets]))], ["a", "b"]
            )

    return compare


def _verify(threshold: float):
    """Within each candidate group: counts the exact links of each text and links it to the least one it reaches."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
            for members in batch.column("members"):
                nodes, table, blocks, weights, sets = members.values.flatten()
                nodes, weights = nodes.to_numpy(), weights.to_numpy()
                i, j = likely_pairs(*[_signature_table(table)] * 2, _crossing(blocks.to_numpy()), threshold)
                sets = [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]
                sizes = np.array([len(s) for s in sets])
                ends = np.cumsum(sizes)
                numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
                marked = np.zeros(int(numbers.max(initial=0)) + 1, bool)
                links, close = np.zeros(len(nodes), np.int64), np.zeros(len(i), bool)
                order = np.argsort(i, kind="stable")
                i, j = i[order], j[order]
                edges = np.flatnonzero(np.diff(np.concatenate([[-1], i, [-1]])))
                for a, b in zip(edges, edges[1:]):
                    own = numbers[ends[i[a]] - sizes[i[a]] : ends[i[a]]]
                    marked[own] = True
                    for at in range(a, b):
                        x = j[at]
                        shared = np.count_nonzero(marked[numbers[ends[x] - sizes[x] : ends[x]]])
                        close[at] = shared >= threshold * (len(own) + sizes[x] - shared) - 1e-9
                    marked[own] = False
                i, j = i[close], j[close]
                np.add.at(links, i, weights[j])
                np.add.at(links, j, weights[i])
                for column, values in zip(out, (nodes, nodes[group_labels(len(nodes), i, j)], links)):
                    column.append(values[links > 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["a", "b", "links"])

    return verify


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                found, first = shingles(batch.column("text"), size)
                full = pa.array(np.diff(first) > 0)
                table = pa.array([row.tobytes() for row in signatures(found, first)], pa.binary())
                signed = pa.RecordBatch.from_arrays([batch.column("node"), table], ["node", "signature"])
                yield signed.filter(full)

    return sign


def _shingle_sets(size: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                found, first = shingles(batch.column("text"), size)
                sets = [np.unique(found[a:b]).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"]
                )

    return gather


def possible(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose node may be in ``wanted``, by a bit table of bounded size.

    Few texts have candidates; the others need not be shuffled to find that out.
    """
    slot = F.pmod("node", F.lit(2**FILTER_BITS)).cast("int")
    bits = wanted.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("_word"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("_bits"))
    found = texts.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(bits), "_word")
    return found.where("shiftrightunsigned(_bits, _slot % 64) % 2 <> 0").select(*texts.columns)


def shared_bands(signed: DataFrame) -> DataFrame:
    """The bands of ``signed(node, signature)`` that another text has too: node, band, key.

    Every text has BANDS rows here, which Spark's size estimate does not see.  So
    the join asks for a shuffle; it would else broadcast them for being small.
    """
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    keyed = signed.select("node", band.alias("band"), "signature").select(
        "node", "band", F.xxhash64("band", F.substring("signature", F.col("band") * ROWS + 1, F.lit(ROWS))).alias("key")
    )
    meeting = keyed.groupBy("key").count().where("count > 1").select("key")
    return keyed.hint("merge").join(meeting, "key")


def link_similar(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Links the texts of ``docs(doc_id, text)`` whose sets of ``size``-word shingles are similar.

    Returns one row per input row, first of all doc_id, class_id (the least doc_id among all
    rows that links connect to it, itself included) and n_links (the other rows
    with a Jaccard similarity of at least ``threshold``, equal texts included).
    text_hash and class_hash tell texts and classes apart where doc_ids are
    missing or repeated; they are null for texts without words.

    Texts of fewer than ``size`` words have all their words as one shingle.
    Null texts and texts without words have no links and are their own class;
    rows without a doc_id can be linked but name no class.  Repeated rows count
    as copies of each other.  Other columns of ``docs`` are ignored.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("node")).where(F.col("text").rlike(WORD))
    nodes = hashed.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("weight"))
    signed = hashed.select("node", "text").mapInArrow(_sign(size), "node bigint, signature binary")
    signed = stored(signed.groupBy("node").agg(F.first("signature").alias("signature")), "signatures")
    nodes = stored(nodes, "distinct-texts")

    members = in_blocks(shared_bands(signed), "key", "node").join(signed, "node")
    groups = members.groupBy("band", "key", "_low", "_high").agg(
        F.collect_list(F.struct("node", "signature", "_block")).alias("members")
    )
    likely = groups.select("band", "members").mapInArrow(_compare_candidates(threshold), "a bigint, b bigint")
    candidates = connected_components(likely)

    # The few others that pass go with the join below; a semi-join here would run first and shuffle all texts.
    texts = possible(hashed, candidates).groupBy("node").agg(F.first("text").alias("text"))
    sets = texts.mapInArrow(_shingle_sets(size), "node bigint, shingles binary")
    members = in_blocks(candidates, "component", "node").join(signed, "node").join(nodes, "node").join(sets, "node")
    groups = members.groupBy("component", "_low", "_high").agg(
        F.collect_list(F.struct("node", "signature", "_block", "weight", "shingles")).alias("members")
    )
    links = stored(groups.select("members").mapInArrow(_verify(threshold), "a bigint, b bigint, links bigint"), "links")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = nodes.join(connected_components(links.select("a", "b")), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    classes = grouped.groupBy("component").agg(F.min("least").alias("class_id"))
    found = grouped.join(classes, "component").join(counts, "node", "left").select(
        "node", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    worded = F.when(F.col("text").rlike(WORD), F.xxhash64("text"))
    return (
        docs.select("doc_id", F.coalesce(worded, F.xxhash64("doc_id", F.lit("none"))).alias("node"))
        .join(found, "node", "left")
        .select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("component").isNotNull(), F.col("node")).alias("text_hash"), F.col("component").alias("class_hash"),
        )
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: five-word shingles, similarity of at least 0.8."""
    return link_similar(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "class_id", "n_links")
