"""Applying a changed asset list to rows that the serving table already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.cells import OPTIONAL_CELLS
from tickstream.operators.enrich import fits_broadcast


def changed_metadata(current: DataFrame, metadata: DataFrame,
                     metadata_bytes: int | None = None) -> DataFrame:
    """Per row key with something to write: ``asset_name`` and ``risk_tier``, each NULL
    where the stored cell stays.

    A cell changes when the asset list has a value for the row's symbol that differs from
    the stored text; an absent cell differs. Rows without a symbol, and those whose symbol
    the dimension does not hold, keep what they have.
    """
    listed = metadata.select("symbol", *[F.col(c).alias(f"_{c}") for c in OPTIONAL_CELLS])
    if fits_broadcast(metadata_bytes):
        listed = F.broadcast(listed)
    changed = [F.when(~F.col(f"_{c}").eqNullSafe(F.col(c)), F.col(f"_{c}")).alias(c)
               for c in OPTIONAL_CELLS]
    return (current.join(listed, "symbol").select("row_key", *changed)
            .where(F.coalesce(*OPTIONAL_CELLS).isNotNull()))


def metadata_puts(changes: DataFrame, puts: DataFrame, family: str = "m") -> DataFrame:
    """``changes`` as puts later than all of ``puts``: they override earlier cells of their
    keys and leave every other cell as it is."""
    pairs = [x for c in OPTIONAL_CELLS for x in (F.lit(f"{family}:{c}"), F.col(c))]
    latest = puts.select(F.max("put_ts")).scalar()
    return changes.select(
        "row_key", F.timestamp_micros(F.unix_micros(latest) + 1).alias("put_ts"),
        (puts.select(F.max("batch_id")).scalar() + 1).alias("batch_id"),
        F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()).alias("cells"))
