"""Text cells of the serving table's key-value form.

A stored row is a row key plus a map of qualified cell names (``family:qualifier``) to
text. Numbers print as Spark casts them to text, which round-trips every double
(``5.0E-4``, ``1.2E7``, ``NaN``); the flag prints as ``true`` or ``false``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells every put holds, then cells written only when non-NULL.
MANDATORY_CELLS = ["symbol", "window_end_ms", "avg_price", "trade_count", "min_price",
                   "max_price", "price_range_pct", "anomaly"]
OPTIONAL_CELLS = ["asset_name", "risk_tier"]
ALL_CELLS = MANDATORY_CELLS + OPTIONAL_CELLS


def encode_cells(metrics: DataFrame, family: str = "m") -> DataFrame:
    """Window metrics to ``row_key, cells``: the eight metric cells always, plus each
    metadata cell that is present and non-NULL."""
    names = [c for c in ALL_CELLS if c in metrics.columns]
    pairs = []
    for name in names:
        pairs += [F.lit(f"{family}:{name}"), F.col(name).cast("string")]
    cells = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return metrics.select("row_key", cells.alias("cells"))


def cell(cells: Column, name: str, family: str = "m") -> Column:
    """Text of one qualified cell, NULL when absent."""
    return F.try_element_at(cells, F.lit(f"{family}:{name}"))


def strip_family(cells: Column) -> Column:
    """Cell names without their family prefix (up to and including the first ':')."""
    return F.transform_keys(cells, lambda k, v: F.regexp_replace(k, "^[^:]*:", ""))
