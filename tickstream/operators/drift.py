"""How far a streamed serving table falls short of the batch metrics of the same log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIFT_STATUSES = ["equal", "partial", "missing", "extra", "differs"]


def stream_drift(streamed: DataFrame, batch: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per row key of either table: symbol, window_end_ms, stream_trades, batch_trades,
    lost_trades and status.

    status: 'equal' (same count and prices within ``rel_tol``), 'partial' (the stream
    holds fewer trades: some arrived after the watermark closed the window), 'missing'
    (every trade of the window arrived late), 'extra' (a window the batch lacks) or
    'differs' (same count, different prices). Row keys are unique in both tables, so the
    full outer join on them has no hot key.
    """
    s = streamed.select("row_key", "symbol", "window_end_ms",
                        F.col("trade_count").alias("stream_trades"),
                        F.col("avg_price").alias("_s_avg"))
    b = batch.select("row_key", F.col("symbol").alias("_b_symbol"),
                     F.col("window_end_ms").alias("_b_end"),
                     F.col("trade_count").alias("batch_trades"),
                     F.col("avg_price").alias("_b_avg"))
    joined = s.join(b, on="row_key", how="full_outer")
    same_price = (F.col("_s_avg") == F.col("_b_avg")) | (
        F.abs(F.col("_s_avg") - F.col("_b_avg")) <= F.lit(rel_tol) * F.abs(F.col("_b_avg")))
    status = (F.when(F.col("stream_trades").isNull(), F.lit("missing"))
              .when(F.col("batch_trades").isNull(), F.lit("extra"))
              .when(F.col("stream_trades") < F.col("batch_trades"), F.lit("partial"))
              .when((F.col("stream_trades") == F.col("batch_trades"))
                    & F.coalesce(same_price, F.lit(False)), F.lit("equal"))
              .otherwise(F.lit("differs")))
    return joined.select(
        "row_key",
        F.coalesce("symbol", "_b_symbol").alias("symbol"),
        F.coalesce("window_end_ms", "_b_end").alias("window_end_ms"),
        "stream_trades", "batch_trades",
        (F.coalesce("batch_trades", F.lit(0)) - F.coalesce("stream_trades", F.lit(0)))
        .alias("lost_trades"),
        status.alias("status"))
