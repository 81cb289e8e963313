"""Finds and removes benchmark passages in training texts with a generalised suffix automaton.

The automaton of the normalised benchmark items recognises every run of words
that occurs in some item.  Reading a text through it gives, at each word, the
longest item passage that ends there; passages of a window or more are hits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.llm.words import NOT_ALPHANUMERIC, covered_words, find_words, hash_words, text_slices

#: Benchmark words that one automaton takes (some 500 bytes each); larger benchmarks get several, one after another.
AUTOMATON_WORDS = 500_000


class Automaton:
    """Suffix automaton over several word sequences; a state stands for passages that end at the same places."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str, int]] = []
        for item, sequence in items:
            last = 0
            for i, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                if i >= window or i == len(sequence):
                    ends.append((last, item, min(window, len(sequence))))
        # Windows ending in a state: (length, items), longest first.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for state, item, size in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.found: dict[int, list[tuple[int, set[str]]]] = {}

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            target = self.next[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[new] = target if fits else self._split(at, word, target)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A state for the shorter passages of ``target``, which now end in more places than the longer ones."""
        short = self._state(self.length[at] + 1, dict(self.next[target]))
        self.link[short], self.link[target] = self.link[target], short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def windows_in(self, state: int) -> list[tuple[int, set[str]]]:
        """Windows that are suffixes of the state's passages."""
        found = self.found.get(state)
        if found is None:
            found, at = [], state
            while at > 0:
                found += self.windows.get(at, {}).items()
                at = self.link[at]
            self.found[state] = found
        return found

    def read(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(end, length, items) of every window occurrence in a sequence of word numbers."""
        state = matched = 0
        for i, word in enumerate(sequence, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            for size, items in self.windows_in(state):
                if size <= matched:
                    yield i, size, items


class Index(NamedTuple):
    """An automaton with sorted tables of the words and word pairs that occur in its items."""

    automaton: Automaton
    words: np.ndarray
    pairs: np.ndarray
    shortest: int

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, length, items) of the windows in many texts, given their word hashes.

        Only runs of words whose neighbours also stand side by side in an item,
        long enough for the shortest window, are read through the automaton.
        """
        if not len(self.words) or not len(hashes):
            return
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[number] == hashes
        joined = known[:-1] & known[1:]
        joined[first[(first > 0) & (first < len(hashes))] - 1] = False
        at = np.flatnonzero(joined)
        pair = number[at] * len(self.words) + number[at + 1]
        near = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
        joined[at] = self.pairs[near] == pair if len(self.pairs) else False
        # A run ends after each word that is not joined to the next one.
        ends = np.append(np.flatnonzero(~joined), len(hashes) - 1) + 1
        begins = np.append(0, ends[:-1])
        for begin, end in zip(begins, ends):
            if end - begin >= self.shortest and known[begin]:
                for stop, size, items in self.automaton.read(number[begin:end].tolist()):
                    yield begin + stop - size, size, items


def build_index(items: list[tuple[str, str]], window: int) -> Index:
    """The index of (item_id, text) rows; texts without words have no windows."""
    words = find_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
    vocabulary, numbers = np.unique(hash_words(words), return_inverse=True)
    sequences = [
        (item, numbers[a:b].tolist()) for (item, _), a, b in zip(items, words.first, words.first[1:]) if b > a
    ]
    pairs = {a * len(vocabulary) + b for _, s in sequences for a, b in zip(s, s[1:])}
    shortest = min([window, *(len(s) for _, s in sequences)])
    return Index(Automaton(sequences, window), vocabulary, np.array(sorted(pairs), np.int64), shortest)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of at most AUTOMATON_WORDS words (a longer item stands alone).

    Rows come to the driver partition by partition, so it holds no more than one
    partition and one block.
    """
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        n = len(text) // 2 + 1  # words at most
        if block and size + n > AUTOMATON_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds ``hits`` to ``docs``: the spans (first word, length) of benchmark windows in ``text``, with item ids.

    Words are runs of digits, ASCII letters in either case and characters beyond
    ASCII.  A window is ``window`` consecutive words of an item, or all words of
    a shorter one.  Null texts and items without an id or text have none.  Texts
    pass once through each block of the benchmark without a shuffle.
    """
    kinds = "array<struct<start: bigint, length: int, items: array<string>>>"
    marked = docs.withColumn("hits", F.array().cast(kinds))
    for block in item_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(build_index(block, window))

        def mark(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in text_slices(whole):
                    words = find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
                    hits = batch.column("hits").to_pylist()
                    for at, size, items in index.value.occurrences(hash_words(words), words.first):
                        text = int(np.searchsorted(words.first, at, "right")) - 1
                        hits[text].append({"start": at - words.first[text], "length": size, "items": sorted(items)})
                    column = batch.schema.get_field_index("hits")
                    yield batch.set_column(column, batch.schema.field(column), pa.array(hits, batch.schema.field(column).type))

        marked = marked.mapInArrow(mark, marked.schema)
    return marked


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Counts the benchmark passages in each text of ``docs(doc_id, text)``.

    Returns doc_id, n_words, n_hit (words inside a window occurrence), n_items,
    items_sha256 (of the sorted item ids, joined by commas), contaminated and
    item_ids; one row per input row.  See ``mark_passages`` for words, windows
    and nulls.  Items with the same id count once.
    """
    marked = mark_passages(docs.select("doc_id", "text"), benchmark, window)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                n_words = find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True).counts
                rows = []
                for n, hits in zip(n_words.tolist(), batch.column("hits").to_pylist()):
                    items = sorted({i for h in hits for i in h["items"]})
                    spans = np.array([(h["start"], h["length"]) for h in hits], np.int64).reshape(-1, 2)
                    n_hit = int(covered_words(spans[:, 0], spans[:, 1], n).sum()) if hits else 0
                    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
                    rows.append((n, n_hit, len(items), digest, n_hit > 0, items))
                kinds = [pa.int64()] * 3 + [pa.string(), pa.bool_(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return marked.mapInArrow(
        count,
        f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,"
        " contaminated boolean, item_ids array<string>",
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cuts benchmark passages out of ``text`` and drops rows of which they cover more than ``max_coverage``.

    A cut takes the bytes from the first to the last word of a covered run; all
    other characters stay as they are.  Columns are those of ``docs``; rows
    without a hit are unchanged.  A column named hits is left out.
    """
    docs = docs.drop("hits")
    marked = mark_passages(docs, benchmark, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                texts, keep = batch.column("text").to_pylist(), np.ones(len(batch), bool)
                for i, hits in enumerate(batch.column("hits").to_pylist()):
                    if not hits:
                        continue
                    words = find_words(pa.array([texts[i]]), NOT_ALPHANUMERIC, lower=True)
                    hit = covered_words(
                        np.array([h["start"] for h in hits]), np.array([h["length"] for h in hits]), len(words.starts)
                    )
                    keep[i] = hit.mean() <= max_coverage
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                    raw, parts, done = texts[i].encode(), [], 0
                    for a, b in edges.reshape(-1, 2):
                        parts.append(raw[done : words.starts[a]])
                        done = words.ends[b - 1]
                    texts[i] = b"".join([*parts, raw[done:]]).decode()
                column = batch.schema.get_field_index("text")
                batch = batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
                yield pc.filter(batch, pa.array(keep)).drop_columns(["hits"])

    return marked.mapInArrow(cut, docs.schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents against all benchmark items, in windows of ten words."""
    return find_contamination(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
