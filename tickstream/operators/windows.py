"""Per-symbol sliding-window price metrics with a range percentage and anomaly flag.

Windows are ``[start, start + duration)`` with ``start`` a multiple of the slide since the
epoch, as Spark's ``window`` makes them; when the slide divides the duration the ends are
multiples of the slide too, and with the defaults each trade lies in three windows. A window without trades has no row.
Averages are unweighted and repeated trades count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import math

from tickstream.config import DEFAULT_METRICS, MetricsConfig
from tickstream.functions.epoch import floor_div, timestamp_to_millis

METRIC_COLUMNS = ["row_key", "symbol", "window_end_ms", "avg_price", "min_price", "max_price",
                  "trade_count", "price_range_pct", "anomaly"]
METADATA_COLUMNS = ["asset_name", "risk_tier"]
ENRICHED_COLUMNS = METRIC_COLUMNS + METADATA_COLUMNS


def price_range_pct(min_price: Column, max_price: Column, avg_price: Column) -> Column:
    """``(max - min) / avg * 100`` when ``avg > 0``, else 0.0; NaN propagates."""
    return F.when(avg_price > F.lit(0.0),
                  (max_price - min_price) / avg_price * F.lit(100.0)).otherwise(F.lit(0.0))


def anomaly_flag(range_pct: Column, threshold_pct: float) -> Column:
    """Range strictly above the threshold in percent; NaN counts as above every number."""
    return range_pct > F.lit(float(threshold_pct))


def row_key(symbol: Column, end_ms: Column) -> Column:
    """Serving-table key: symbol, '#', window end in epoch ms as plain decimal."""
    return F.concat(symbol, F.lit("#"), end_ms.cast("string"))


def finish_metrics(agg: DataFrame, threshold_pct: float) -> DataFrame:
    """Add range percentage, anomaly flag and row key to aggregated windows.

    ``agg`` holds symbol, window_end_ms, avg_price, min_price, max_price, trade_count.
    """
    rng = price_range_pct(F.col("min_price"), F.col("max_price"), F.col("avg_price"))
    return (agg
            .withColumn("price_range_pct", rng)
            .withColumn("anomaly", anomaly_flag(F.col("price_range_pct"), threshold_pct))
            .withColumn("row_key", row_key(F.col("symbol"), F.col("window_end_ms")))
            .select(*METRIC_COLUMNS))


def window_aggregates(trades: DataFrame, config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Mean, least and greatest price and trade count per symbol and sliding window.

    One ``groupBy(window, symbol)``: Spark expands each trade into its windows and
    aggregates partially before the shuffle, so a hot symbol is spread over its many
    windows rather than landing in one task. Works on streaming input (with a watermark
    on ``event_time``) as well as batch.
    """
    win = F.window("event_time", config.duration, config.slide)
    return (trades
            .groupBy(win.alias("window"), F.col("symbol"))
            .agg(F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.count(F.lit(1)).alias("trade_count"))
            .select("symbol",
                    timestamp_to_millis(F.col("window.end")).alias("window_end_ms"),
                    "avg_price", "min_price", "max_price", "trade_count"))


def slot_ms_for(*configs: MetricsConfig) -> int:
    """The longest slot that tiles every window of ``configs``: the gcd of their
    durations and slides."""
    return math.gcd(*[v for c in configs for v in (c.duration_ms, c.slide_ms)])


def slot_partials(trades: DataFrame, slot_ms: int) -> DataFrame:
    """Partial price statistics per symbol and time slot of ``slot_ms``:
    symbol, slot_start_ms, price_sum, trade_count, min_price, max_price.

    Every window boundary falls on a slot boundary, so all trades of a slot share their
    windows; aggregating slots first means raw trades are never multiplied by the window
    fan-out, and one slot table serves every window configuration it tiles.
    """
    start = floor_div(F.col("event_ms"), slot_ms) * F.lit(slot_ms)
    return (trades.groupBy("symbol", start.alias("slot_start_ms"))
            .agg(F.sum("price").alias("price_sum"),
                 F.count(F.lit(1)).alias("trade_count"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def window_ends(start_ms: Column, config: MetricsConfig) -> Column:
    """Ends of every window ``[start, start + duration)`` holding the instant ``start_ms``,
    window starts being multiples of the slide since the epoch (as Spark's ``window``)."""
    slide, duration = config.slide_ms, config.duration_ms
    fan_out = -(-duration // slide)
    last_start = floor_div(start_ms, slide) * F.lit(slide)
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(fan_out - 1)),
                                  lambda k: last_start - k.cast("bigint") * F.lit(slide)),
                      lambda w: w + F.lit(duration) > start_ms)
    return F.transform(starts, lambda w: w + F.lit(duration))


def windows_from_partials(partials: DataFrame, config: MetricsConfig) -> DataFrame:
    """Window aggregates from slot partials whose slot tiles ``config``'s windows: each
    slot joins every window that holds its start."""
    ends = window_ends(F.col("slot_start_ms"), config)
    per_window = partials.select("symbol", F.explode(ends).alias("window_end_ms"),
                                 "price_sum", "trade_count", "min_price", "max_price")
    return (per_window.groupBy("symbol", "window_end_ms")
            .agg(F.sum("price_sum").alias("_sum"),
                 F.sum("trade_count").alias("trade_count"),
                 F.min("min_price").alias("min_price"),
                 F.max("max_price").alias("max_price"))
            .select("symbol", "window_end_ms",
                    (F.col("_sum") / F.col("trade_count")).alias("avg_price"),
                    "min_price", "max_price", "trade_count"))


def window_metrics(trades: DataFrame, config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Unenriched window metrics: row_key, symbol, window_end_ms, avg/min/max price,
    trade_count, price_range_pct and anomaly.

    Batch input is aggregated per slot first (see ``slot_partials``); a stream uses
    Spark's windowed aggregation, whose state the watermark bounds.
    """
    if trades.isStreaming:
        agg = window_aggregates(trades, config)
    else:
        agg = windows_from_partials(slot_partials(trades, slot_ms_for(config)), config)
    return finish_metrics(agg, config.threshold_pct)


def metrics_from_partials(partials: DataFrame, config: MetricsConfig) -> DataFrame:
    """Unenriched window metrics of ``config`` from shared slot partials."""
    return finish_metrics(windows_from_partials(partials, config), config.threshold_pct)
