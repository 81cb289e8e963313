"""Quality rules and language-model scores against plain Python versions of the same formulas."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log, log10
from pathlib import Path
from urllib.parse import urlparse

import pytest
import xxhash
from pyspark.sql import functions as F

from citysift.llm import lm_scoring, quality_rules
from citysift.session import checkpoint_root
from tests.llm.test_corpus_operators import by_id, passage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts: plain ones, one with repeated runs and lines, a short one, white space, an empty and a null one.
TEXTS = {i: passage(i, 60 + 7 * i) for i in range(12)} | {
    20: "\n".join([passage(3, 8)] * 3 + ["", " ", passage(4, 60)]),
    21: "a b c a b c a " * 20, 22: "One # two | three", 23: " \t\n", 24: "", 25: None, 26: "Ärger É a b " * 17,
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").repartition(4)


def _bucket(*words: str) -> int:
    """Spark's xxhash64 of a word, or of the hashes of several, modulo the number of buckets."""
    hashes = [xxhash.xxh64_intdigest(w.encode(), seed=42) for w in words]
    if len(hashes) > 1:
        seed = 42
        for h in hashes:
            seed = xxhash.xxh64_intdigest(h.to_bytes(8, "little"), seed=seed)
        hashes = [seed]
    return hashes[0] % quality_rules.BUCKETS


def _repeated(words: list[str]) -> int:
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)})


def test_likelihood_ratio_and_repetition(spark, docs):
    trusted = [0, 1, 2, 3, 22, 25]
    grams = {}
    for i, text in TEXTS.items():
        found = WORDS.findall(text or "")
        grams[i] = [_bucket(w) for w in found] + [_bucket(a, b) for a, b in zip(found, found[1:])]
    raw = Counter(g for i in grams for g in grams[i])
    target = Counter(g for i in trusted for g in grams[i])
    room = (raw.total() + quality_rules.BUCKETS) / (target.total() + quality_rules.BUCKETS)

    rows = by_id(quality_rules.apply_rules(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id bigint")))
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        found, row = WORDS.findall(text or ""), rows[i]
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars) == (len(found), sum(map(len, found)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), _repeated(found))
        ratio = sum(log((target[g] + 1) / (raw[g] + 1) * room) for g in grams[i]) / max(len(grams[i]), 1)
        assert row.log_ratio == pytest.approx(ratio, abs=1e-5)
        failed = len(found) < 50 or 100 * _repeated(found) > 50 * len(found)
        assert (row.base_failed, row.kept) == (failed, not failed and ratio >= quality_rules.THRESHOLD)


def _tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and an empty one for the end."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w.encode() for w in WORDS.findall(lower)] + [b""]


class PlainTree:
    """A suffix tree learned from lists of tokens, context by context."""

    def __init__(self, training: list[list[bytes]], lengths: tuple[int, ...]):
        self.lengths, self.kept, self.following = lengths, set(), defaultdict(Counter)
        self.counts = Counter(w for t in training for w in t)
        self.room = self.counts.total() + 0.5 * (len(self.counts) + 1)
        for tokens in training:
            for i, token in enumerate(tokens):
                for length in lengths:
                    if i >= length:
                        self.following[tuple(tokens[i - length : i])][token] += 1
        for context in sorted(self.following, key=len):
            seen, gain = self.following[context], 0.0
            for token, n in seen.items():
                p = self.probability(context, token)  # not kept yet, so the shorter one's
                gain += n * log((n - 1 + lm_scoring.SMOOTHING * p) / (seen.total() - 1 + lm_scoring.SMOOTHING) / p)
            if gain >= lm_scoring.LEAST_GAIN:
                self.kept.add(context)

    def probability(self, context: tuple, token: bytes) -> float:
        """By the longest kept context that ends the given one."""
        if not context:
            return (self.counts[token] + 0.5) / self.room
        less = max((n for n in self.lengths if n < len(context)), default=0)
        shorter = self.probability(context[len(context) - less :], token)
        if context not in self.kept:
            return shorter
        seen = self.following[context]
        return (seen[token] + lm_scoring.SMOOTHING * shorter) / (seen.total() + lm_scoring.SMOOTHING)

    def base_score(self, tokens: list[bytes]) -> float:
        return sum(log10(self.probability((), w)) for w in tokens)

    def score(self, tokens: list[bytes]) -> float:
        longest = [max((n for n in self.lengths if n <= at), default=0) for at in range(len(tokens))]
        return sum(log10(self.probability(tuple(tokens[at - n : at]), w)) for at, (n, w) in enumerate(zip(longest, tokens)))


def test_suffix_tree_scores(spark):
    """Made-up texts with copies, shared passages, one ambiguous continuation and runs that repeat within a text."""
    shared = passage(3, 40)
    extra = {
        30: f"{passage(31, 5)} {shared} one", 31: f"{passage(32, 9)} {shared} two", 32: f"x {shared} one", 33: shared,
        34: f"x {shared} new words", 35: TEXTS[21], 36: f"x {shared} one", 37: shared.upper(), 39: "a b c a b d " * 9,
    }
    texts, lengths = TEXTS | extra, (2, 5)
    tree = PlainTree([_tokens(t) for i, t in texts.items() if i % 3], lengths)
    counts = tree.counts
    assert {len(c) for c in tree.kept} == set(lengths) and len(tree.kept) < len(tree.following)

    docs = spark.createDataFrame([*texts.items(), (33, shared)], "doc_id bigint, text string").repartition(4)
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0, lengths)
    assert found.count() == len(texts) + 1  # a row per row, also for the repeated one
    rows = by_id(found)
    for i, text in texts.items():
        tokens, row = _tokens(text), rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), counts.total())
        assert row.base_score == pytest.approx(tree.base_score(tokens))
        assert row.score == pytest.approx(tree.score(tokens)), i


def test_repeated_passages_score_higher(spark):
    """Made-up documents: two equal ones and a third that holds their text stand out from a lone one."""
    texts = {1: passage(1, 200), 2: passage(1, 200), 4: passage(2, 200), 5: None, 6: "new " + passage(1, 200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    gain = {i: r.score - r.base_score for i, r in by_id(lm_scoring.score_texts(docs, F.col("doc_id") < 5)).items()}
    tree = PlainTree([_tokens(t) for i, t in texts.items() if i < 5], lm_scoring.LENGTHS)
    # The lone one gains only what short contexts tell of it, and a text without words nothing.
    assert gain == pytest.approx({i: tree.score(_tokens(t)) - tree.base_score(_tokens(t)) for i, t in texts.items()}, abs=1e-6)
    assert gain[5] == 0 and min(gain[1], gain[2], gain[6]) > 150 > gain[4]


def test_short_contexts_are_learned(spark):
    """Made-up texts in which one word always follows another, among words in random order."""
    words = [f"{passage(i, 9)} kuro mavi {passage(i + 500, 9)}" for i in range(40)]
    docs = spark.createDataFrame([*enumerate(words), (90, "kuro mavi"), (91, "mavi kuro")], "doc_id bigint, text string")
    gain = {i: r.score - r.base_score for i, r in by_id(lm_scoring.score_texts(docs, F.col("doc_id") < 40)).items()}
    assert gain[90] > 1 > 0 > gain[91]


def test_blocks_share_their_counts_and_leave_nothing_behind(spark, monkeypatch):
    """Made-up texts in many blocks and groups of sums score like the plain tree; only the scores stay on disk."""
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lm_scoring, "GROUP_TOKENS", 900)
    texts, lengths = TEXTS | {40: passage(3, 70), 41: "new " + passage(3, 70)}, (1, 2)
    tree = PlainTree([_tokens(t) for i, t in texts.items() if i % 3], lengths)
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.iterdir())
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    rows = by_id(lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0, lengths))
    assert {i: r.score for i, r in rows.items()} == pytest.approx({i: tree.score(_tokens(t)) for i, t in texts.items()})
    assert [p.name.split("-")[:2] for p in set(root.iterdir()) - before] == [["text", "scores"]]
