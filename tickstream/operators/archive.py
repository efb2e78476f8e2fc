"""The trade archive, each trade once, and price candles over it."""

from __future__ import annotations

from collections.abc import Mapping
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.epoch import millis_to_timestamp, utc_day_of_millis
from tickstream.operators.trades import clean_trades

CANDLE_SPANS_MS = {"1m": 60_000, "1h": 3_600_000, "1d": 86_400_000}
# Where a record stands in the log, earliest arrival first.
_ARRIVAL = ["timestamp", "topic", "partition", "offset"]


def archive_trades(records: DataFrame) -> DataFrame:
    """One row per valid trade, however often retries and repeated landings logged it.

    Records whose values are equal byte for byte are copies of one trade. ``topic``,
    ``partition``, ``offset`` and ``first_arrival`` are those of its earliest copy, and
    ``copies`` counts its records. ``day`` is the UTC date of the trade. Copies are counted
    before the shuffle, and each distinct value is parsed once, after it.
    """
    distinct = (records.where(F.col("value").isNotNull()).groupBy("value")
                .agg(F.min(F.struct(*_ARRIVAL)).alias("first"),
                     F.count(F.lit(1)).alias("copies")))
    return clean_trades(distinct, keep=["first", "copies"]).select(
        "first.topic", "first.partition", "first.offset",
        F.col("first.timestamp").alias("first_arrival"), "copies",
        utc_day_of_millis(F.col("event_ms")).alias("day"),
        "event_ms", "symbol", "price", "qty", "event_time")


def price_candles(trades: DataFrame, spans_ms: Mapping[str, int] = CANDLE_SPANS_MS) -> DataFrame:
    """Per span, symbol and period with a trade: open, high, low, close, trades, volume and
    the volume-weighted average price (NULL without volume).

    ``trades`` are archived trades. Those with a NaN or infinite price are left out, and
    volume counts finite quantities above zero. Trades are first reduced to the longest
    slots that fit all spans, which every span then sums up, so that a busy symbol's day is
    never gathered trade by trade.
    """
    slot_ms = gcd(*spans_ms.values())
    start = lambda ms, span: ms - F.pmod(ms, F.lit(span))
    traded = F.when((F.col("qty") > 0) & (F.col("qty") < float("inf")), F.col("qty"))
    point = F.struct("event_time", "first_arrival", "topic", "partition", "offset", "price")
    slots = (trades.where(F.abs("price") < float("inf"))
             .groupBy("symbol", start(F.col("event_ms"), slot_ms).alias("slot"))
             .agg(F.min(point).alias("first"), F.max(point).alias("last"),
                  F.max("price").alias("high"), F.min("price").alias("low"),
                  F.count(F.lit(1)).alias("trades"), F.sum(traded).alias("volume"),
                  F.sum(F.col("price") * traded).alias("paid")))
    periods = F.array(*[F.struct(F.lit(name).alias("span"),
                                 start(F.col("slot"), ms).alias("start_ms"))
                        for name, ms in spans_ms.items()])
    return (slots.select("*", F.inline(periods))
            .groupBy("span", "symbol", "start_ms")
            .agg(F.min("first")["price"].alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max("last")["price"].alias("close"),
                 F.sum("trades").alias("trades"), F.sum("volume").alias("volume"),
                 F.sum("paid").alias("paid"))
            .select("span", "symbol", millis_to_timestamp(F.col("start_ms")).alias("start"),
                    "open", "high", "low", "close", "trades",
                    F.coalesce("volume", F.lit(0.0)).alias("volume"),
                    (F.col("paid") / F.col("volume")).alias("vwap")))
