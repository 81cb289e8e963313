"""Token ids of whole texts under a byte-level BPE tokenizer, remembering words.

The tokenizer splits a text before every space that precedes a word, so what
stands between two spaces has the same ids wherever it occurs.  A worker encodes
each such word once and joins the remembered ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: Words whose ids one worker remembers; beyond it the memory starts afresh, results stay the same.
REMEMBERED_WORDS = 100_000
#: Longer words, such as whole texts without spaces, are encoded each time, so the memory has a bounded size.
REMEMBERED_LENGTH = 40
#: A space between white space, or after it at the end, belongs to a run that must be split as a whole.
_RUN = re.compile(r"(?<=\s) (?:\s|$)")
#: How the pre-tokenizer of byte-level BPE splits a text.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes to ids if ids follow the order of merges, else None."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocab = model["vocab"]
    merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i < 256 + len(merged)}


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of ``" " + word`` by word."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        pre = spec["pre_tokenizer"] or {}
        self.by_word = (
            pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and spec["normalizer"] is None and spec["model"]["type"] == "BPE"
        )
        self.merger = None
        if self.by_word and not spec["model"].get("ignore_merges") and (ranks := _merge_ranks(spec["model"])):
            import tiktoken  # merges the same ranks several times faster

            self.merger = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        if self.merger and (text.isascii() or max(text) < "ɐ"):  # letters that any Unicode version knows
            ids = self.merger.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > REMEMBERED_LENGTH:
            return self._encode(" " + word)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text; strings of special tokens in it become those tokens, as in the tokenizer itself."""
        if not self.by_word or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if not text:
            return b""
        if _RUN.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return (self._encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)
