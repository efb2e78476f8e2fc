"""Strict parsing of numbers carried as text.

A number is a signed decimal or exponent number, or a signed NaN or Infinity, once the
leading and trailing characters with code point 32 or below are removed. Java-style
forms a plain cast would also take (``1d``, ``0x1p3``, ``inf``) are rejected. The checks
avoid regular expressions: each such form has a letter that decimal numbers lack, and the
cast then decides whether the text forms a number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point 32 or below: space, tab, line breaks and other controls.
_EDGE_CONTROLS = "".join(chr(i) for i in range(33))
# Suffixes and the signs of hexadecimal numbers, NaN and Infinity, in any case.
_FOREIGN_LETTERS = "dDfFxXnN"
_INTEGER_CHARS = "0123456789+-"
_SPECIAL_DOUBLES = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters with code point 32 or below."""
    return F.btrim(c, F.lit(_EDGE_CONTROLS))


def _only(t: Column, chars: str) -> Column:
    return F.translate(t, chars, "") == F.lit("")


def parse_decimal(text: Column) -> Column:
    """Text to double; NULL unless it is a decimal or exponent number, NaN or Infinity.

    Surrounding white space is ignored. Never raises, also with ANSI mode on.
    """
    foreign = reduce(or_, [F.contains(text, F.lit(x)) for x in _FOREIGN_LETTERS])
    return F.when(~foreign | strip_controls(text).isin(*_SPECIAL_DOUBLES), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Text to bigint after trimming white space; NULL when not an integer or out of range."""
    t = strip_controls(text)
    return F.when(_only(t, _INTEGER_CHARS), t.try_cast("bigint"))
