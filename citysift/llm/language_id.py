"""Language of texts from a linear-chain conditional random field over their words.

Each word scores every language by its affixes, letter trigrams and itself (the
lexicon); learned transitions say how often neighbouring words change language.
Forward-backward gives each word's language probabilities, also in text that
switches between languages, and their mean is the text's prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citysift.llm.words import NOT_ALPHANUMERIC, Words, _BYTE_BASE, _BYTE_VALUES, _power_tables, find_words, mix, text_slices

FEATURE_BITS = 17
AFFIXES = (1, 2, 3, 4)
#: Labelled rows that the model is fitted on, in equal parts for each language, and the least part of one.
TRAINING_ROWS, LEAST_ROWS = 800, 20
#: Training chains join runs of this many words from different texts, so that languages change within them.
RUN, RUNS = 16, 4
STEPS, RATE = 40, 0.3
#: Characters that one text gives to the training sample at most.
TRAINING_CHARS = 20_000
#: Words of more bytes, most of them beyond ASCII, are text without spaces and cut into units of UNIT characters.
LONG_WORD, UNIT = 48, 4
#: Words that forward-backward takes one by one; longer texts are a chain of such segments.
SEGMENT = 32
_LETTER = regex.compile(r"\p{L}")


class Chain:
    """Feature weights per language, and the log weights of changing from one language to another."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((2**FEATURE_BITS, len(languages)), np.float32)
        self.change = np.zeros((len(languages), len(languages)))


def language_words(texts: pa.Array) -> Words:
    """Words of texts in any script; text without spaces comes in short units."""
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    beyond = np.concatenate([[0], np.cumsum(words.data >= 0x80)])
    length = words.ends - words.starts
    long = np.flatnonzero((length > LONG_WORD) & (2 * (beyond[words.ends] - beyond[words.starts]) > length))
    if not len(long):
        return words
    number, cuts = np.ones(len(length), np.int64), []
    for i in long:
        letters = np.flatnonzero((words.data[words.starts[i] : words.ends[i]] & 0xC0) != 0x80)[::UNIT]
        cuts.append(letters[1:] + words.starts[i])
        number[i] = len(letters)
    cuts = np.concatenate(cuts)
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    return Words(words.data, starts, ends, np.concatenate([[0], np.cumsum(number)])[words.first])


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of distinct words: (feature numbers, index of each distinct word's first one, distinct word of each word)."""
    powers, inverses = _power_tables(_BYTE_BASE, len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * powers[: len(words.data)], out=sums[1:])

    def hashed(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
        return mix((sums[b] - sums[a]) * inverses[a] + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)

    whole = mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])
    _, at, word_of = np.unique(whole, return_index=True, return_inverse=True)
    a, b = words.starts[at], words.ends[at]
    columns = [hashed(a, b, 0)]
    for n in AFFIXES:
        columns += [hashed(a, np.minimum(a + n, b), n), hashed(np.maximum(b - n, a), b, 10 + n)]
    inner = np.maximum(b - a - 2, 0)
    owner = np.repeat(np.arange(len(a)), inner)
    start = a[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
    fixed = np.stack(columns, axis=1)
    first = np.arange(len(a)) * fixed.shape[1] + np.cumsum(inner) - inner
    features = np.zeros(fixed.size + len(owner), np.int64)
    for i in range(fixed.shape[1]):
        features[first + i] = fixed[:, i]
    position = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
    features[first[owner] + fixed.shape[1] + position] = hashed(start, start + 3, 20)
    return features, first, word_of.reshape(-1)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _potentials(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    scores = np.add.reduceat(weights[features], first, axis=0).astype(np.float64)
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(local: np.ndarray, change: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Scaled forward and backward vectors of equally long chains: ``local[chain, word, language]``."""
    ahead, back = np.empty_like(local), np.empty_like(local)
    ahead[:, 0] = _scaled(begin * local[:, 0])
    for t in range(1, local.shape[1]):
        ahead[:, t] = _scaled((ahead[:, t - 1] @ change) * local[:, t])
    back[:, -1] = end
    for t in range(local.shape[1] - 1, 0, -1):
        back[:, t - 1] = _scaled((local[:, t] * back[:, t]) @ change.T)
    return ahead, back


def word_languages(local: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language probabilities of the words of many texts, by exact forward-backward over each whole text.

    Texts are cut into segments.  A matrix per segment carries the sums across
    it, so only the segments of a text, not its words, are taken one by one.
    """
    n, k = np.diff(first), local.shape[1]
    segments = -(-n // SEGMENT)
    text = np.repeat(np.arange(len(n)), segments)
    number = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
    at = first[text][:, None] + number[:, None] * SEGMENT + np.arange(SEGMENT)
    real = at < first[text + 1][:, None]
    steps = np.where(real[..., None], local[np.minimum(at, len(local) - 1)], 1.0)
    # Past the end of a text nothing changes: its padding has the identity as transition.
    across = np.broadcast_to(np.eye(k), (len(text), k, k))
    for t in range(SEGMENT):
        step = np.where(real[:, t, None, None], change * steps[:, t, None, :], np.eye(k))
        across = across @ step
        across = across / across.sum(axis=(1, 2), keepdims=True)
    begin, end = np.full((len(text), k), 1.0 / k), np.full((len(text), k), 1.0 / k)
    offsets = np.cumsum(segments) - segments
    for i in range(1, int(segments.max(initial=0))):
        s = offsets[segments > i] + i
        begin[s] = _scaled(np.einsum("sk,skl->sl", begin[s - 1], across[s - 1]))
        s = (offsets + segments - 1)[segments > i] - i
        end[s] = _scaled(np.einsum("skl,sl->sk", across[s + 1], end[s + 1]))
    ahead, back = np.empty_like(steps), np.empty_like(steps)
    state = begin
    for t in range(SEGMENT):
        state = np.where(real[:, t, None], _scaled((state @ change) * steps[:, t]), state)
        ahead[:, t] = state
    state = end
    for t in range(SEGMENT - 1, -1, -1):
        back[:, t] = state
        state = np.where(real[:, t, None], _scaled((steps[:, t] * state) @ change.T), state)
    return _scaled((ahead * back)[real])


def fit(texts: list[str], labels: list[str]) -> Chain:
    """Fits the weights to texts in known languages by gradient ascent on the chains' likelihood."""
    model = Chain(sorted(set(labels)))
    order = np.argsort(np.array(labels, object), kind="stable") if labels else []
    words = language_words(pa.array([texts[i] for i in order], pa.string()))
    k = len(model.languages)
    # All texts of a language are one row of words, so that short ones make up runs too.
    language = np.array([model.languages.index(labels[i]) for i in order], np.int64)[words.text_of]
    runs, owner = [], []
    for i in range(k):
        own = np.flatnonzero(language == i)
        if len(own):
            own = np.resize(own, max(len(own), RUN))
            runs.append(own[: len(own) // RUN * RUN].reshape(-1, RUN))
            owner += [i] * len(runs[-1])
    if k < 2 or not owner:
        return model
    features, first, word_of = word_features(words)
    order = np.resize(np.random.RandomState(0).permutation(len(owner)), -(-len(owner) // RUNS) * RUNS)
    at = np.concatenate(runs)[order].reshape(-1, RUN * RUNS)
    truth = np.array(owner)[order]
    truth = np.eye(k)[np.repeat(truth, RUN).reshape(at.shape)]
    pairs = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
    sizes = np.diff(np.append(first, len(features)))
    grown = [np.full(model.weights.shape, 1e-8), np.full((k, k), 1e-8)]
    for _ in range(STEPS):
        local = _potentials(model.weights, features, first)[word_of[at]]
        change = np.exp(model.change)
        ahead, back = forward_backward(local, change, np.ones(k), np.ones(k))
        error = truth - _scaled(ahead * back)
        both = np.einsum("cti,ctj->ctij", ahead[:, :-1], local[:, 1:] * back[:, 1:]) * change
        both /= both.sum(axis=(2, 3), keepdims=True)
        slopes = []
        for j in range(k):
            by_word = np.bincount(word_of[at].reshape(-1), error[..., j].reshape(-1), len(first))
            slopes.append(np.bincount(features, np.repeat(by_word, sizes), 2**FEATURE_BITS))
        for value, slope, sums in zip(
            (model.weights, model.change),
            (np.stack(slopes, axis=1) - 0.1 * model.weights, pairs - both.sum(axis=(0, 1))),
            grown,
        ):
            sums += slope**2
            value += (RATE * slope / np.sqrt(sums)).astype(value.dtype)
    return model


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Chain:
    """Fits a model on about ``rows`` rows of ``labelled(doc_id, text, lang)``, as many of each language.

    Rare languages thus have their rows in it whatever the others' share.  Within
    a language, rows with the least hash of doc_id are taken.  Only about twice as
    many pass the bound on the hash, so tasks do not each send all their texts to
    be sorted, however many tasks there are.
    """
    known = labelled.where("lang is not null and text is not null").select(
        F.substring("text", 1, TRAINING_CHARS).alias("text"), "lang", "doc_id"
    )
    sizes = known.groupBy("lang").agg(F.count("*").alias("_size"))
    share = max(LEAST_ROWS, rows // max(sizes.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
    near = known.join(F.broadcast(sizes), "lang").where(place.cast("double") * F.col("_size") < float(2**40 * (2 * share + 200)))
    order = [place, F.col("doc_id"), F.xxhash64("text")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = near.withColumn("_rank", rank).where(F.col("_rank") <= share).orderBy(*order).collect()
    return fit([r.text for r in chosen], [r.lang for r in chosen])


def predict_language(docs: DataFrame, model: Chain) -> DataFrame:
    """Adds lang_pred and score to ``docs``, from ``text`` alone; columns so named are replaced.

    The score is the mean probability of the language over all words of the
    text.  Null texts and texts without a letter are ``und`` with score 0; so is
    everything if the model knows no language.
    """
    docs = docs.drop("lang_pred", "score")
    names = [*docs.columns, "lang_pred", "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words = language_words(batch.column("text"))
                languages, scores = ["und"] * len(batch), np.zeros(len(batch))
                if len(words.starts) and model.languages:
                    features, first, word_of = word_features(words)
                    local = _potentials(model.weights, features, first)[word_of]
                    each = word_languages(local, np.exp(model.change), words.first)
                    sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
                    mean = np.diff(sums[words.first], axis=0) / np.maximum(words.counts, 1)[:, None]
                    for i, text in enumerate(batch.column("text")):
                        if words.counts[i] and _LETTER.search(text.as_py()):
                            languages[i] = model.languages[int(mean[i].argmax())]
                            scores[i] = min(1.0, max(0.0, mean[i].max()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages), pa.array(scores)], names)

    extra = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)})
    return docs.mapInArrow(predict, extra.schema)


def held_out(fold: int) -> Column:
    """Whether a row belongs to the fold kept from training: one of five, by checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs.where(~held_out(0)))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(0).alias("held_out"), "lang_pred", "score"
    )
