"""The dashboard's read-side views over a snapshot of the serving table.

A snapshot has row_key, symbol, window_end_ms, event_time (the window end), avg_price and
the other cells as text. ``now`` is a timestamp Column — a literal, ``current_timestamp()``
or a scalar subquery such as the latest put time — so every view is one Spark plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.config import CHART_HORIZON_S, MIN_BAR_PCT, TOP_SYMBOLS
from tickstream.functions.epoch import seconds_between, utc_clock
from tickstream.operators.enrich import broadcast_if_small
from tickstream.session import shared_dir


def is_chart_row() -> Column:
    """A row can be charted when it has a time and an average price that is not NaN."""
    return (F.col("event_time").isNotNull() & F.col("avg_price").isNotNull()
            & ~F.isnan("avg_price"))


def chart_rows(snapshot: DataFrame, now: Column | None = None,
               horizon_s: int | None = None) -> DataFrame:
    """Chartable rows, optionally only those with ``event_time >= now - horizon``."""
    rows = snapshot.where(is_chart_row())
    if horizon_s is not None:
        cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(horizon_s * 1_000_000))
        rows = rows.where(F.col("event_time") >= cutoff)
    return rows


def last_per_point(rows: DataFrame, value: str) -> DataFrame:
    """One row per (symbol, event_time), keeping the greatest row_key's ``value``.

    A NULL symbol is one symbol value. Done as an aggregation, so a hot symbol is
    combined map-side instead of sorted in one task.
    """
    return (rows.groupBy("symbol", "event_time")
            .agg(F.max_by(value, "row_key").alias(value)))


def price_trend(snapshot: DataFrame, now: Column | None = None,
                horizon_s: int | None = CHART_HORIZON_S) -> DataFrame:
    """Average price per symbol and window end: event_time, symbol, avg_price, ordered by
    time then symbol. ``horizon_s=None`` keeps every time."""
    rows = chart_rows(snapshot, now, horizon_s)
    return (last_per_point(rows, "avg_price")
            .orderBy("event_time", "symbol")
            .select("event_time", "symbol", "avg_price"))


def price_delta(snapshot: DataFrame, now: Column | None = None,
                horizon_s: int | None = CHART_HORIZON_S) -> DataFrame:
    """Price change per symbol against its first average price: event_time, symbol,
    price_change (absolute difference), ordered by time then symbol.

    The base price is the avg_price of the symbol's earliest kept row (ties to the least
    row_key). The kept rows are reduced once to one point per (symbol, event_time) holding
    both its last price (greatest row_key) and its first (least row_key); that table is
    checkpointed, the base is the first price of each symbol's earliest point, and it is
    joined back null-safely — broadcast when its measured size allows.
    """
    rows = chart_rows(snapshot, now, horizon_s)
    points = (rows.groupBy("symbol", "event_time")
              .agg(F.max_by("avg_price", "row_key").alias("_last"),
                   F.min_by("avg_price", "row_key").alias("_first")))
    shared_dir(points.sparkSession)
    points = points.checkpoint()
    base = points.groupBy("symbol").agg(F.min_by("_first", "event_time").alias("_base"))
    b = broadcast_if_small(base.withColumnRenamed("symbol", "_base_symbol"), ("_base_symbol",))
    changed = (points.join(b, points["symbol"].eqNullSafe(b["_base_symbol"]), "left")
               .withColumn("price_change", F.col("_last") - F.col("_base")))
    return (changed.where(~F.isnan("price_change"))
            .orderBy("event_time", "symbol")
            .select("event_time", "symbol", "price_change"))


def pivot_series(series: DataFrame, value: str, symbols: Sequence[str]) -> DataFrame:
    """Wide form: one row per event_time where a listed symbol has a point, one column per
    listed symbol in the given order, NULL for gaps. The symbol list is given, so Spark
    does not have to collect the distinct symbols first."""
    listed = series.where(F.col("symbol").isin(list(symbols)))
    return (listed.groupBy("event_time").pivot("symbol", list(symbols))
            .agg(F.max(value)).orderBy("event_time"))


def unpivot_series(wide: DataFrame, value: str) -> DataFrame:
    """Back to long form (event_time, symbol, value), dropping the gaps."""
    symbols = [c for c in wide.columns if c != "event_time"]
    return (wide.unpivot("event_time", symbols, "symbol", value)
            .where(F.col(value).isNotNull()))


def health_status(snapshot: DataFrame, now: Column) -> DataFrame:
    """One row: now, latest_event, age_s, age_shown_s, freshness, tracked_symbols,
    loaded_rows, refresh_clock.

    latest_event is the greatest chartable window end, or ``now`` without one. The age is
    signed (a window end after ``now`` gives a negative age and no freshness score).
    """
    stats = snapshot.agg(
        F.max(F.when(is_chart_row(), F.col("event_time"))).alias("_latest"),
        F.count_distinct("symbol").alias("tracked_symbols"),
        F.count(F.lit(1)).alias("loaded_rows"))
    out = stats.select(
        now.alias("now"),
        F.coalesce(F.col("_latest"), now).alias("latest_event"),
        "tracked_symbols", "loaded_rows")
    age = seconds_between(F.col("now"), F.col("latest_event"))
    return out.select(
        "now", "latest_event",
        age.alias("age_s"),
        F.greatest(age, F.lit(0)).alias("age_shown_s"),
        freshness_score(age).alias("freshness"),
        "tracked_symbols", "loaded_rows",
        utc_clock(F.col("now")).alias("refresh_clock"))


def freshness_score(age_s: Column) -> Column:
    """100 minus the age capped at 100; NULL for a negative age."""
    return F.when(age_s >= 0, F.lit(100) - F.least(age_s, F.lit(100))).cast("int")


def symbol_freshness(snapshot: DataFrame, now: Column) -> DataFrame:
    """Per non-NULL symbol with a chartable row: latest_event, age_s and freshness."""
    latest = (snapshot.where(is_chart_row() & F.col("symbol").isNotNull())
              .groupBy("symbol").agg(F.max("event_time").alias("latest_event")))
    age = seconds_between(now, F.col("latest_event"))
    return latest.select("symbol", "latest_event", age.alias("age_s"),
                         freshness_score(age).alias("freshness"))


def symbol_distribution(snapshot: DataFrame, k: int = TOP_SYMBOLS) -> DataFrame:
    """The ``k`` symbols with the most rows (ties to the smaller symbol): symbol, count,
    pct and bar_pct.

    pct divides by all snapshot rows, multiplies by 100 and truncates. The total is the sum
    of the counts per symbol, NULL included, so the snapshot is read once.
    """
    counts = (snapshot.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("_total", F.sum("count").over(Window.partitionBy())))
    top = (counts.where(F.col("symbol").isNotNull())
           .orderBy(F.desc("count"), F.asc("symbol")).limit(k))
    pct = (F.col("count") / F.col("_total") * F.lit(100.0)).cast("int")
    return top.select("symbol", "count", pct.alias("pct")).withColumn(
        "bar_pct", F.greatest(F.col("pct"), F.lit(MIN_BAR_PCT)))


def dashboard_views(snapshot: DataFrame, now: Column,
                    horizon_s: int | None = CHART_HORIZON_S) -> dict[str, DataFrame]:
    """The dashboard's views of a snapshot of the serving table, by name."""
    return {"health": health_status(snapshot, now),
            "trend": price_trend(snapshot, now, horizon_s),
            "delta": price_delta(snapshot, now, horizon_s),
            "distribution": symbol_distribution(snapshot)}


# Display names of the snapshot's columns, as the dashboard's table of latest rows shows
# them.
DISPLAY_LABELS = {
    "row_key": "Row Key",
    "anomaly": "Anomaly",
    "asset_name": "Asset Name",
    "avg_price": "Avg Price",
    "max_price": "Max Price",
    "min_price": "Min Price",
    "price_range_pct": "Price Range (%)",
    "risk_tier": "Risk Tier",
    "symbol": "Symbol",
    "trade_count": "Trade Count",
    "window_end_ms": "Window End (ms)",
    "event_time": "Event Time (UTC)",
}


def display_labels(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Rename columns for display; labels for absent columns are ignored."""
    labels = DISPLAY_LABELS if labels is None else labels
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
