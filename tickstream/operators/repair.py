"""Repairing a streamed serving table from the batch metrics of the same log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import write_table


def incomplete_windows(stored: DataFrame, metrics: DataFrame) -> DataFrame:
    """The rows of ``metrics`` that ``stored`` lacks or has with fewer trades, with the stored
    number as ``old_trade_count`` (NULL for a missing window)."""
    counts = stored.select("row_key", F.col("trade_count").alias("old_trade_count"))
    return metrics.join(counts, "row_key", "left").where(
        F.col("old_trade_count").isNull() | (F.col("old_trade_count") < F.col("trade_count")))


def repair_windows(table: VersionedTable, metrics: DataFrame, record_path: str) -> DataFrame:
    """Write the windows that the stream lost or counted in part, from ``metrics``, and no
    others; a table that is complete is left alone.

    What was repaired is kept at the new path ``record_path`` and returned: ``row_key``,
    ``old_trade_count`` and the new metrics.
    """
    repaired = write_table(incomplete_windows(table.read(["trade_count"]), metrics), record_path)
    if not repaired.isEmpty():
        table.upsert(repaired)
    return repaired
