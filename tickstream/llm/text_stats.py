"""Counts and ratios that describe how a text is built, for quality rules and models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

SYMBOLS = b"#*$%&|<>"
#: ASCII white space: space and the characters 9 to 13.
_BLANKS = b" \t\n\x0b\x0c\r"
_WINDOW = 5

FEATURES = ["log_words", "word_length", "symbols", "digits", "capitals", "marks", "stops",
            "repeated_lines", "repeated_words", "distinct_words", "words_per_line",
            "same_as_before"]


def _at(counts: np.ndarray, chars: bytes) -> int:
    return int(counts[list(chars)].sum())


def repeated_window_words(codes: np.ndarray, window: int = _WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    ``codes`` numbers the words. Windows are numbered exactly by pairing the numbers of a
    shorter window with the next word's, so memory stays proportional to the text.
    """
    n = len(codes)
    if n <= window:
        return 0
    ids = codes.astype(np.int64)
    for k in range(1, window):
        ids = pd.factorize(ids[:-1] * n + codes[k:])[0]
    starts = np.bincount(ids)[ids] > 1
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.flatnonzero(starts), 1)
    np.add.at(edges, np.flatnonzero(starts) + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def describe(text: str) -> tuple[tuple[int, int, int, int, int], list[float]]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` and the values of
    ``FEATURES``. An empty text has zeros throughout."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, 0, 0, 0), [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(text) - _at(counts, _BLANKS)
    symbols = _at(counts, SYMBOLS)
    lines = [x for x in data.split(b"\n") if x.strip(_BLANKS)]
    dup_lines = len(lines) - len(set(lines))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    repeated = repeated_window_words(codes)
    return (n, chars, symbols, dup_lines, repeated), [
        math.log1p(n), chars / n, symbols / n, _at(counts, b"0123456789") / chars,
        float(counts[65:91].sum()) / chars, _at(counts, b"!?|=_{}[]/\\@") / n,
        _at(counts, b".,;:") / n, dup_lines / len(lines), repeated / n,
        len(distinct) / math.sqrt(n), math.log1p(n / len(lines)),
        float((codes[1:] == codes[:-1]).mean()) if n > 1 else 0.0]
