"""Symbols that arrive as JSON numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes inside JSON strings are escaped, so this only matches numbers under a key s.
_NUMERIC_SYMBOL = r'("s"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def quote_numeric_symbols(json: Column) -> Column:
    """JSON text with numbers under a key ``s`` put in quotes, so that parsers, which turn
    ``7.50`` into ``7.5``, leave them as written."""
    return F.regexp_replace(json, _NUMERIC_SYMBOL, '$1"$2"')
