"""Left join of window metrics to the asset dimension by exact symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.windows import ENRICHED_COLUMNS, METRIC_COLUMNS

# Largest dimension, in measured bytes of text, that is shipped to every task instead of
# shuffled.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Per-row allowance added to the text bytes for row and field overhead.
ROW_OVERHEAD_BYTES = 48


def row_bytes(*columns: str) -> Column:
    """Bytes of the given text columns of a row, plus row overhead."""
    size = F.lit(ROW_OVERHEAD_BYTES)
    for c in columns:
        size = size + F.coalesce(F.octet_length(c), F.lit(0))
    return size


def measured_bytes(*columns: str) -> Column:
    """Aggregate: bytes of the given text columns over all rows, plus row overhead."""
    return F.sum(row_bytes(*columns))


def fits_broadcast(size_bytes: int | None) -> bool:
    return size_bytes is not None and size_bytes <= BROADCAST_MAX_BYTES


def enrich(metrics: DataFrame, metadata: DataFrame | None, metadata_bytes: int | None = None
           ) -> DataFrame:
    """Add asset_name and risk_tier from ``metadata`` (symbol, asset_name, risk_tier).

    Unmatched symbols get NULLs. ``metadata`` must hold each symbol once (see
    ``load_metadata``), so the join never multiplies windows. With ``metadata=None`` the
    input is returned unchanged: the two columns are absent, not NULL.

    The dimension is broadcast only when its measured size, ``metadata_bytes``, is within
    ``BROADCAST_MAX_BYTES``; otherwise Spark shuffles both sides on symbol.
    """
    if metadata is None:
        return metrics.select(*METRIC_COLUMNS)
    dim = metadata.select("symbol", "asset_name", "risk_tier")
    if fits_broadcast(metadata_bytes):
        dim = F.broadcast(dim)
    return metrics.join(dim, on="symbol", how="left").select(*ENRICHED_COLUMNS)


def broadcast_if_small(df: DataFrame, text_columns: tuple[str, ...] = (),
                       fixed_bytes_per_row: int = 16) -> DataFrame:
    """``df`` marked for broadcast when its measured size fits ``BROADCAST_MAX_BYTES``.

    For small derived tables (one row per symbol or per time bucket) joined back to many
    rows: measuring costs one small job, and a hot key on the large side then never
    concentrates in one task of a shuffle join. ``df`` is cached so the measured rows are
    the ones joined; beyond the bound it is returned unmarked.
    """
    df = df.cache()
    size = df.agg(measured_bytes(*text_columns)
                  + F.count(F.lit(1)) * F.lit(fixed_bytes_per_row)).first()[0]
    return F.broadcast(df) if fits_broadcast(size or 0) else df
