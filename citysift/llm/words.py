"""Words of whole Arrow text columns as numpy arrays: positions, hashes and hashes of word windows.

All functions work on many texts at once, so no Python code runs per word.
Hashes are polynomials modulo 2**64 over randomly valued bytes or words; they
depend only on the words, so all workers agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to this many bytes (a longer one stands alone), which bounds the memory of a worker.
SLICE_BYTES = 500_000

_random = np.random.RandomState(20240607)
_BYTE_VALUES = _random.randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters; as texts are lower-cased first, capitals stand for letters.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and those of its inverse."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            table = np.full(size, b, np.uint64)
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        known = _powers[base] = (both[0], both[1])
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a list of texts: byte ranges in ``data``, and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text and one for the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold at most ``size`` bytes together, or one text.

    After each part, Arrow gives memory that is no longer used back to the system.
    """
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield batch.slice(begin, end - begin)
        pa.default_memory_pool().release_unused()
        begin = end


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes that are no separators, within each text; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[offsets > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    powers, inverses = _power_tables(_BYTE_BASE, len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * powers[: len(words.data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``size`` consecutive words of one text, and their first words' indexes."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return hash_windows_at(hashes, at, size), at


def hash_windows_at(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of the windows of ``size`` consecutive words that begin at the given ones."""
    n = len(hashes)
    powers, inverses = _power_tables(_WORD_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers[:n], out=sums[1:])
    return mix((sums[at + size] - sums[at]) * inverses[at])


def window_anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its hash, its anchor (the smallest hash of a run inside it) and its first word's index."""
    run = max(1, window * 2 // 5)
    windows, at = hash_windows(hashes, first, window)
    if not len(at):
        return windows, windows, at
    runs = np.zeros(len(hashes), np.uint64)
    run_hashes, run_at = hash_windows(hashes, first, run)
    runs[run_at] = run_hashes
    # Minimum over the runs that start in the window's first window - run + 1 words, by doubling spans.
    reach, span, low = window - run + 1, 1, runs
    while span * 2 <= reach:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    return windows, np.minimum(low[at], low[at + reach - span]), at


def as_signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit numbers that Spark stores."""
    return pa.array(hashes.view(np.int64))


def covered_words(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n words lie in at least one of the given windows."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + lengths, 1)
    return np.cumsum(change[:n]) > 0
