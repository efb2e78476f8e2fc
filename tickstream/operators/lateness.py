"""Which valid trades a watermarked window aggregation ignores as late.

Replays the watermark over the landed log in arrival order (timestamp, partition,
offset): a trade arriving when the greatest valid event time seen before it is at least
a window's end plus the delay finds that window closed. This is the per-record watermark
a stream converges to with small micro-batches; larger batches drop a subset of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.config import DEFAULT_METRICS, MetricsConfig
from tickstream.functions.epoch import floor_div
from tickstream.operators.enrich import fits_broadcast
from tickstream.operators.trades import clean_trades
from tickstream.operators.windows import window_ends

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
BUCKET_US = 10_000_000
# Size of one row of the per-bucket carry table, for the broadcast bound.
CARRY_ROW_BYTES = 64


def prior_max_event(trades: DataFrame, bucket_us: int = 10_000_000,
                    max_buckets: int | None = None) -> DataFrame:
    """Add ``prior_max_ms``: the greatest event_ms of trades that arrived strictly earlier.

    A global running maximum computed in two levels: within arrival buckets of
    ``bucket_us`` by a windowed scan, and across buckets from a table with one row per
    bucket, so no task ever scans the whole log. Ten-second buckets keep each bucket's
    sort small however busy the log is, while the per-bucket table stays a few million
    rows for a year of arrivals. The per-bucket maxima are a second, map-side combined pass
    over the trades. ``max_buckets``, an upper bound on the number of buckets, lets the
    per-bucket table be broadcast when it is small.
    """
    bucketed = trades.withColumn("_bucket", floor_div(F.unix_micros("timestamp"), bucket_us))
    ordered = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER)
    scanned = bucketed.withColumn("_in_bucket", F.max("event_ms").over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("event_ms").alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    if max_buckets is not None and fits_broadcast(max_buckets * CARRY_ROW_BYTES):
        carry = F.broadcast(carry)
    return (scanned.join(carry, on="_bucket", how="left")
            .withColumn("prior_max_ms", F.greatest("_in_bucket", "_carry"))
            .drop("_bucket", "_in_bucket", "_carry"))


def arrival_buckets(records: DataFrame, bucket_us: int) -> int:
    """Upper bound on the arrival buckets of ``records``, from its arrival-time span alone."""
    lo, hi = records.agg(F.min(F.unix_micros("timestamp")),
                         F.max(F.unix_micros("timestamp"))).first()
    if lo is None:
        return 0
    return int((hi - lo) // bucket_us) + 2


def watermark_drops(records: DataFrame, config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Valid trades with at least one window already closed when they arrived.

    Columns: partition, offset, symbol, event_time, arrival (record timestamp),
    watermark_ms (prior greatest event time minus the delay), windows (the trade's
    windows), dropped_windows (those ending at or before the watermark) and
    fully_dropped (every window closed: the trade counts nowhere).
    """
    trades = clean_trades(records, keep=ARRIVAL_ORDER)
    buckets = arrival_buckets(records, BUCKET_US)
    marked = prior_max_event(trades, BUCKET_US, buckets).withColumn(
        "watermark_ms", F.col("prior_max_ms") - F.lit(config.watermark_ms))
    ends = window_ends(F.col("event_ms"), config)
    marked = (marked.withColumn("_ends", ends)
              .withColumn("windows", F.size("_ends"))
              .withColumn("dropped_windows", F.size(F.filter(
                  "_ends", lambda e: e <= F.col("watermark_ms")))))
    return (marked.where(F.col("dropped_windows") > 0)
            .select("partition", "offset", "symbol", "event_time",
                    F.col("timestamp").alias("arrival"), "watermark_ms", "windows",
                    "dropped_windows",
                    (F.col("dropped_windows") == F.col("windows")).alias("fully_dropped")))
