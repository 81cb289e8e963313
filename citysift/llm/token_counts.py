"""Exact subword token counts without encoding every text.

In a BPE model whose pieces never continue past a space, words are encoded
independently.  Once per model it is established which words are a single
token; those are counted by lookup, and only the remaining words are merged by
the model, each once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Words whose counts one worker remembers; beyond it the memory starts afresh, results stay the same.
REMEMBERED_WORDS = 500_000
#: Longer words, such as whole texts without spaces, are counted each time, so the memory has a bounded size.
REMEMBERED_LENGTH = 40
SPACE_MARK = "▁"


class PieceCounter(dict):
    """Token counts of words under a sentencepiece BPE model; a word is looked up without its leading space."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Words are independent if no piece joins a character to a following space, and a leading
        # space is added but no other character changed.
        self.by_word = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces) and all(
            self.model.normalize(s) == (SPACE_MARK + s).replace(" ", SPACE_MARK)
            for s in ("a", "a  b ", "ﬁ \t\nÅÁ x")
        )
        words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and SPACE_MARK not in p[1:] and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        self.whole[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))  # a space at the end
        self.update(self.whole)

    def __missing__(self, word: str) -> int:
        if len(word) > REMEMBERED_LENGTH:
            return len(self.model.encode(word))
        if len(self) > REMEMBERED_WORDS + len(self.whole):
            self.clear()
            self.update(self.whole)
        n = self[word] = len(self.model.encode(word))
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_word or SPACE_MARK in text:
            return len(self.model.encode(text))
        words = text.split(" ")
        if "" in words:  # runs of spaces belong to the word that follows them
            words = [w[1:] for w in re.findall(" +[^ ]+| +$", " " + text)]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Token count of each text of ``docs(doc_id, text)`` under a sentencepiece BPE model.

    Returns doc_id, n_bytes (UTF-8), n_tokens (without begin and end tokens) and
    over_limit (more than ``limit`` tokens), one row per input row.  A null text
    counts as an empty one, with no tokens.  Texts are read whole; other columns
    of ``docs`` are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            text = batch.column("text").fill_null("")
            tokens = pa.array([counter.count(t.as_py()) for t in text], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts over all documents; ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
