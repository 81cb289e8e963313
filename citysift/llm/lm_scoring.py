"""Language-model scores of texts from a probabilistic suffix tree over words.

A state of the tree is a context, the last words before a token.  The empty
context predicts a token by its frequency in the training texts.  A longer one is
kept if it predicts what follows it clearly better than the next shorter one does;
each occurrence is predicted from the others, so that what was seen once proves
nothing.  A kept context's counts are smoothed with the shorter one's
probabilities, and the longest kept context gives a token's probability.

The tree grows with the corpus and is built from short contexts to long ones.  Texts
stay together in blocks.  For each length, a block adds up its own tokens first and
then learns the sums over all blocks, so that only different ones are shuffled.
A context is extended only where different tokens follow and where none of the
runs of words in it is known to occur just once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.llm.language_id import held_out
from citysift.llm.storage import stored, stored_for_now
from citysift.llm.words import covered_words, find_words, hash_windows_at, hash_words, mix, text_slices

#: Words in the contexts that may become states.
LENGTHS = (1, 2, 4, 8, 16, 32)
#: Least gain in log likelihood (nats) over the shorter context; more than SMOOTHING.
LEAST_GAIN = 5.0
#: Weight of the shorter context's distribution in a context's own, in tokens.
SMOOTHING = 1.0
#: Bytes of text in a block; the more, the fewer rows are shuffled.
BLOCK_BYTES = 4_000_000
#: Tokens of the corpus for each group in which sums are formed; bounds the memory of a worker.
GROUP_TOKENS = 1_000_000
#: Blocks of a large corpus take in sums in so many turns, so that only some of them are shuffled at a time.
TURNS = 4
#: Stands for the end of a text among the hashes of words.
END = 0

#: Arrays of a block.  Tokens are numbered through the block, ends of texts included.
ARRAYS = {
    "words": np.uint64,  # hashes of the different tokens, ascending
    "frequency": np.float32,  # their probabilities under the empty context
    "codes": np.uint32,  # for each token, its place in words
    "sizes": np.int64,  # tokens of each text
    "training": np.bool_,  # whether a text is learned from
    "known": np.int64,  # tokens of each text that training texts have
    "base": np.float64,  # log10 probability of each text by frequencies
    "gain": np.float64,  # what contexts add to it
    "live": np.bool_,  # tokens that a longer context may predict better
    "rare": np.bool_,  # tokens that end a run of words which training texts have once at most
    "p": np.float32,  # probabilities of live tokens so far; none while those are their frequencies
    "seen": np.int64,  # how often live tokens follow their contexts in training texts
}
Block = dict[str, np.ndarray]


class Question(NamedTuple):
    """Different hashes of a block, ascending, with what is to be added up for each, and each token's place among them."""

    hashes: np.ndarray
    which: np.ndarray
    counts: np.ndarray
    gains: np.ndarray | None = None


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, all first bytes side by side, then all second ones: those of small numbers are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, len(planes) // size).T).reshape(-1).view(kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, size=BLOCK_BYTES):
            found = find_words(batch.column("text"), lower=True)
            tokens = np.insert(hash_words(found), found.first[1:], np.uint64(END))
            words, codes = np.unique(tokens, return_inverse=True)
            block = {name: np.zeros(0, kind) for name, kind in ARRAYS.items()} | {
                "words": words, "codes": codes.astype(np.uint32), "sizes": found.counts + 1,
                "training": batch.column("training").to_numpy(zero_copy_only=False), "gain": np.zeros(len(batch)),
                "rare": np.zeros(len(tokens), bool),
            }
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id"))
            learned = int(block["sizes"][block["training"]].sum())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(tokens)]), pa.array([learned]), *(pa.array([_pack(block[name])]) for name in ARRAYS)],
                ["doc_ids", "tokens", "learned", *ARRAYS],
            )


def _block(row: dict) -> Block:
    return {name: _unpack(row[name], kind) for name, kind in ARRAYS.items()}


def _ask_words(block: Block) -> Question:
    counts = np.bincount(block["codes"], np.repeat(block["training"], block["sizes"]), len(block["words"]))
    return Question(block["words"], block["codes"], counts)


def _probabilities(block: Block) -> np.ndarray:
    """Those of live tokens so far."""
    p = block["p"] if len(block["p"]) else block["frequency"][block["codes"][block["live"]]]
    return p.astype(float)


def _contexts(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Live tokens, hashes of their contexts, and whether they are learned from."""
    at = np.flatnonzero(block["live"])
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(0, bool)
    contexts = hash_windows_at(block["words"][block["codes"]], at - length, length)
    return at, contexts, np.repeat(block["training"], block["sizes"])[at]


def _ask_followed(length: int) -> Callable[[Block], Question]:
    def ask(block: Block) -> Question:
        at, contexts, training = _contexts(block, length)
        tokens = block["words"][block["codes"][at]]
        hashes, which = np.unique(mix(contexts ^ (tokens * np.uint64(0x9E3779B97F4A7C15))), return_inverse=True)
        return Question(hashes, which, np.bincount(which, training, len(hashes)))

    return ask


def _ask_contexts(length: int) -> Callable[[Block], Question]:
    def ask(block: Block) -> Question:
        _, contexts, training = _contexts(block, length)
        hashes, which = np.unique(contexts, return_inverse=True)
        p = _probabilities(block)
        # Each occurrence is predicted from the others.
        gains = training * np.log((np.maximum(block["seen"], 1) - 1 + SMOOTHING * p) / p)
        return Question(hashes, which, np.bincount(which, training, len(hashes)), np.bincount(which, gains, len(hashes)))

    return ask


def _extend(block: Block, live: np.ndarray, p: np.ndarray | None, length: int | None, shorter: int) -> Block:
    """The block with those of the tokens ``live`` that contexts of ``length`` words may predict better than ``p`` does."""
    keep = np.zeros(len(live), bool)
    if length is not None:
        begins = np.repeat(np.cumsum(block["sizes"]) - block["sizes"], block["sizes"])
        keep = live - length >= begins[live]
        if shorter:
            # A context that holds a run of words which occurs once at most occurs no more often.
            rare = np.append(0, np.cumsum(block["rare"]))
            keep &= rare[live] == rare[np.maximum(live - (length - shorter), 0)]
    left = np.zeros(len(block["codes"]), bool)
    left[live[keep]] = True
    p = np.zeros(0, np.float32) if p is None else p[keep].astype(np.float32)
    return block | {"live": left, "p": p, "seen": np.zeros(0, np.int64)}


def _forget_words(block: Block, longest: int) -> Block:
    """The block without words that no context of a live token has; their places hold another one."""
    at = np.flatnonzero(block["live"])
    needed = covered_words(np.maximum(at - longest, 0), np.minimum(at, longest) + 1, len(block["live"]) + 1)[:-1]
    codes = np.where(needed, block["codes"], block["codes"][at[0]] if len(at) else 0)
    used = np.bincount(codes, minlength=len(block["words"])) > 0
    codes = (np.cumsum(used) - 1).astype(np.uint32)[codes]
    return block | {"codes": codes, "words": block["words"][used], "frequency": block["frequency"][used]}


def _learn_words(room: float, length: int):
    def learn(block: Block, which: np.ndarray, sums: np.ndarray) -> Block:
        text = np.repeat(np.arange(len(block["sizes"])), block["sizes"])
        p = (sums + 0.5) / room
        known = np.bincount(text, (sums > 0)[which], len(block["sizes"])).astype(np.int64)
        base = np.bincount(text, np.log10(p)[which], len(block["sizes"]))
        block = block | {"known": known, "base": base, "frequency": p.astype(np.float32)}
        return _extend(block, np.arange(len(which)), None, length, 0)

    return learn


def _learn_followed(block: Block, which: np.ndarray, sums: np.ndarray) -> Block:
    return block | {"seen": sums[which]}


def _learn_contexts(length: int, longer: int | None, longest: int):
    def learn(block: Block, which: np.ndarray, sums: np.ndarray) -> Block:
        at, seen, p = np.flatnonzero(block["live"]), block["seen"], _probabilities(block)
        kept, total = sums[which] > 0, np.abs(sums[which])
        own = np.where(kept, (seen + SMOOTHING * p) / (total + SMOOTHING), p)
        text = np.repeat(np.arange(len(block["sizes"])), block["sizes"])[at]
        rare = block["rare"].copy()
        rare[at] |= seen <= 1
        block = block | {"gain": block["gain"] + np.bincount(text, np.log10(own / p), len(block["sizes"])), "rare": rare}
        # Where one token follows alone, a longer context cannot gain more than SMOOTHING.
        branches = (seen < total) & (total > 1)
        return _forget_words(_extend(block, at[branches], own[branches], longer, length), longest)

    return learn


def _add_up(table: pa.Table) -> pa.Table:
    """Sums for the hashes of one group over all blocks; those of contexts that are not kept are negative."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    hashes, which = np.unique(np.concatenate(parts), return_inverse=True)
    sums = np.bincount(which, np.concatenate([_unpack(x, np.int64) for x in table.column("counts").to_pylist()]))
    distinct = np.count_nonzero(sums)
    if not table.column("gains").null_count:
        gains = np.bincount(which, np.concatenate([_unpack(x, np.float64) for x in table.column("gains").to_pylist()]))
        gains -= sums * np.log(np.maximum(sums, 1) - 1 + SMOOTHING)
        sums = np.where(gains >= LEAST_GAIN, sums, -sums)
    sums = np.split(sums.astype(np.int64)[which], np.cumsum([len(x) for x in parts])[:-1])
    first = pa.array([distinct] + [0] * (len(parts) - 1), pa.int64())
    return pa.table([table.column("block"), table.column("part"), pa.array([_pack(x) for x in sums], pa.binary()), first],
                    ["block", "part", "sums", "distinct"])


def shared_sums(blocks: DataFrame, ask: Callable[[Block], Question], parts: int) -> DataFrame:
    """What all blocks together have for the hashes that each one asks for: block, part, sums, distinct.

    Hashes fall into ``parts`` ranges of equal width, each of which is added up alone.
    ``distinct`` adds up to the number of hashes that training texts have.
    """
    starts = np.array([i * 2**64 // parts for i in range(parts)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                hashes, _, counts, gains = ask(_block(row))
                edges = np.append(np.searchsorted(hashes, starts), len(hashes))
                some = np.flatnonzero(np.diff(edges))
                ranges = [slice(edges[k], edges[k + 1]) for k in some]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(some), pa.int64()), pa.array(some, pa.int64()),
                        pa.array([hashes[r].tobytes() for r in ranges], pa.binary()),
                        pa.array([_pack(counts[r].astype(np.int64)) for r in ranges], pa.binary()),
                        pa.array([None if gains is None else _pack(gains[r]) for r in ranges], pa.binary()),
                    ],
                    ["block", "part", "hashes", "counts", "gains"],
                )

    sent = blocks.mapInArrow(send, "block bigint, part bigint, hashes binary, counts binary, gains binary")
    return sent.groupBy("part").applyInArrow(_add_up, "block bigint, part bigint, sums binary, distinct bigint")


def learned_blocks(blocks: DataFrame, sums: DataFrame, ask: Callable[[Block], Question], learn) -> DataFrame:
    """Blocks after each one took in the sums for what it had asked."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.select([*ARRAYS, "sums"]).to_pylist()[0]
                block = _block(row)
                answers = [_unpack(x["sums"], np.int64) for x in sorted(row["sums"] or [], key=lambda x: x["part"])]
                if answers:
                    block = learn(block, ask(block).which, np.concatenate(answers))
                same = [one.column(name) for name in ("block", "doc_ids", "tokens", "learned")]
                yield pa.RecordBatch.from_arrays(
                    [*same, *(pa.array([_pack(block[name])]) for name in ARRAYS)], ["block", "doc_ids", "tokens", "learned", *ARRAYS]
                )

    answered = sums.groupBy("block").agg(F.collect_list(F.struct("part", "sums")).alias("sums"))
    return blocks.join(answered.hint("merge"), "block", "left").mapInArrow(take, blocks.schema)


def _text_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = _block(batch.slice(i, 1).select(list(ARRAYS)).to_pylist()[0])
            columns = [block["sizes"], block["known"], block["base"], block["base"] + block["gain"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids").slice(i, 1).flatten(), *map(pa.array, columns)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )


def score_texts(docs: DataFrame, training: Column, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Log10 probabilities of each text of ``docs(doc_id, text)``, learned from the rows where ``training`` holds.

    Returns a row per row of ``docs``: doc_id, n_tokens (words and the end), n_known
    (tokens that training texts have), train_tokens, base_score (smoothed
    frequencies of the tokens) and score (the suffix tree's, whose contexts have
    one of ``lengths``, ascending, as their number of words).  Words end at ASCII
    white space, A-Z are lower-cased, and a null text is an empty one, which is its
    end alone.  Where ``training`` is null, a row is not learned from.
    """
    if not lengths or lengths[0] < 1 or any(a >= b for a, b in zip(lengths, lengths[1:])):
        raise ValueError(f"lengths must ascend from 1 or more, got {lengths}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    arrays = ", ".join(f"{name} binary" for name in ARRAYS)
    blocks = texts.mapInArrow(_blocks, f"doc_ids array<{kind}>, tokens bigint, learned bigint, {arrays}")
    blocks, remove = stored_for_now([blocks.select(F.monotonically_increasing_id().alias("block"), "*")], "text-blocks")
    size = blocks.agg(F.sum("tokens"), F.sum("learned")).first()
    parts, total = 1 + (size[0] or 0) // GROUP_TOKENS, size[1] or 0

    def exchange(ask, learn) -> None:
        nonlocal blocks, remove
        sums, remove_sums = stored_for_now([shared_sums(blocks, ask, parts)], "shared-sums")
        if learn is None:
            distinct = sums.agg(F.sum("distinct")).first()[0] or 0
            learn = _learn_words(total + 0.5 * (distinct + 1), lengths[0])
        turns = min(TURNS, parts)
        some = [F.expr(f"block % {turns} = {i}") for i in range(turns)]
        after, remove_after = stored_for_now(
            [learned_blocks(blocks.where(turn), sums.where(turn), ask, learn) for turn in some], "text-blocks"
        )
        remove_sums()
        remove()
        blocks, remove = after, remove_after

    exchange(_ask_words, None)
    for length, longer in zip(lengths, [*lengths[1:], None]):
        exchange(_ask_followed(length), _learn_followed)
        exchange(_ask_contexts(length), _learn_contexts(length, longer, lengths[-1]))
    scores = blocks.mapInArrow(_text_scores, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    scores = stored(scores, "text-scores")
    remove()
    return scores.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, scored by a model of those outside the held-out fold."""
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out(1))
    return scored.select(
        "doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
