"""Byte-level BPE by tree reduction.

A text is halved until its parts are short, and the parts are encoded alone. Where two
neighbours join, tokens near the cut may differ from those of the whole. So a window
around the cut is encoded anew, and it grows on both sides until it ends where white space
follows another character: every match of the split pattern ends there, whatever stands
around it, so the tokens outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import tiktoken
from pyspark.sql import DataFrame

from tickstream.llm.texts import map_texts

#: How the vocabulary's texts were split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Unicode white space, as the split pattern knows it.
WHITE = ("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029"
         "\u202f\u205f\u3000")
_STABLE = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
_LEAF_CHARS = 16_384


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """An encoding from a file of ranks: a token in base64 and its rank on each line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


class TreeCodec:
    """Encodes and decodes texts of any length by halves."""

    def __init__(self, encoding: tiktoken.Encoding, leaf_chars: int = _LEAF_CHARS):
        self.encoding, self.leaf_chars = encoding, max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encoding.encode_ordinary(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half]),
                         text[half:], self.encode(text[half:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        tail, head = _tail(left), _head(right)
        encode = self.encoding.encode_ordinary
        return (left_ids[:len(left_ids) - len(encode(tail))] + encode(tail + head)
                + right_ids[len(encode(head)):])

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _tail(text: str) -> str:
    """The end of ``text`` from the last stable place on, searched in growing windows."""
    window = 64
    while True:
        start = max(0, len(text) - window)
        stable = [m.start() for m in _STABLE.finditer(text, start)]
        if stable or not start:
            return text[stable[-1] if stable else 0:]
        window *= 4


def _head(text: str) -> str:
    """The start of ``text`` up to its first stable place."""
    stable = _STABLE.search(text)
    return text[:stable.start()] if stable else text


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, keep: list[str], text_col: str = "text",
                 ranks_path: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``ids``, the text's token ids as 32-bit little-endian
    numbers. The ranks' file must be readable on every executor. NULL counts as empty."""
    path = ranks_path or default_ranks_path()

    def start():
        import numpy as np
        codec = TreeCodec(load_encoding(path))
        return lambda text: (np.array(codec.encode(text), "<u4").tobytes(),)

    return map_texts(docs, keep, text_col, {"ids": "binary"}, start)


def round_trips(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                ranks_path: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``n_tokens``, a digest of the ids and one of the decoded bytes,
    which equals the digest of the text. NULL counts as empty; repeated rows count each."""
    path = ranks_path or default_ranks_path()

    def start():
        codec = TreeCodec(load_encoding(path))
        names = [str(i) for i in range(codec.encoding.n_vocab)]

        def of_text(text: str) -> tuple:
            ids = codec.encode(text)
            return (len(ids), hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest(),
                    hashlib.sha256(codec.decode(ids)).hexdigest())
        return of_text

    return map_texts(docs, [id_col], text_col, {
        "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, start)
