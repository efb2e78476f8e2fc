"""Jobs over the serving table's put history: current rows, compaction, audits and the
dashboard's views, both on the 500-key snapshot and on the whole table.

``now`` is the latest put time in the history, evaluated by Spark as a scalar subquery,
so reruns over the same history give the same views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.config import PREVIEW_LIMIT, SNAPSHOT_LIMIT
from tickstream.operators import serving, views
from tickstream.session import run_folder
from tickstream.sinks.tables import write_table
from tickstream.sources import tables

# Symbols drawn as columns of the wide price charts, in column order.
CHART_SYMBOLS = ("KORVXQ", "ZELTXQ", "MIRAXQ")


def latest_put_time(puts: DataFrame) -> Column:
    """The greatest put_ts of the history, as a scalar subquery."""
    return puts.select(F.max("put_ts")).scalar()


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    puts = tables.metric_puts(spark, data_dir)
    return serving.serving_current(puts), latest_put_time(puts)


def serving_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every row key, cells as named text columns."""
    return _current(spark, data_dir)[0]


def metrics_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the put history into one current put per row key, as a new table sorted by
    key, so that a range of keys is read from few files."""
    compacted = (serving.compact_puts(tables.metric_puts(spark, data_dir))
                 .repartitionByRange("row_key").sortWithinPartitions("row_key"))
    return write_table(compacted, f"{run_folder(spark, 'compaction')}/metric_puts")


def serving_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's snapshot: the 500 greatest row keys, coerced for charts."""
    return _snapshot(spark, data_dir)[0]


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest row keys with their current cells."""
    puts = serving.rows_up_to(tables.metric_puts(spark, data_dir), PREVIEW_LIMIT, smallest=True)
    return serving.preview_rows(serving.serving_current(puts))


def serving_table_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose cells are missing, unparseable or disagree with the row key."""
    return serving.serving_table_audit(_current(spark, data_dir)[0])


def serving_symbol_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored windows, anomalous windows, first and last window end."""
    return serving.serving_symbol_summary(_current(spark, data_dir)[0])


def _snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """The snapshot, merged from the puts of its keys alone."""
    puts = tables.metric_puts(spark, data_dir)
    newest = serving.rows_up_to(puts, SNAPSHOT_LIMIT)
    return serving.serving_snapshot(serving.serving_current(newest)), latest_put_time(puts)


def _whole(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    current, now = _current(spark, data_dir)
    return serving.coerce_snapshot(current), now


def price_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per symbol and window end in the last 120 s of the snapshot."""
    snap, now = _snapshot(spark, data_dir)
    return views.price_trend(snap, now)


def price_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change against each symbol's first price in the last 120 s of the snapshot."""
    snap, now = _snapshot(spark, data_dir)
    return views.price_delta(snap, now)


def price_trend_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price trend over the whole serving table and history."""
    whole, _ = _whole(spark, data_dir)
    return views.price_trend(whole, horizon_s=None)


def price_delta_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's price change against its first stored price, whole table."""
    whole, _ = _whole(spark, data_dir)
    return views.price_delta(whole, horizon_s=None)


def _of_symbols(spark: SparkSession, data_dir: str, symbols: Sequence[str]) -> DataFrame:
    """The whole table's rows of some symbols. A series depends on its own symbol alone."""
    return _whole(spark, data_dir)[0].where(F.col("symbol").isin(list(symbols)))


def price_trend_wide_job(spark: SparkSession, data_dir: str,
                         symbols: Sequence[str] = CHART_SYMBOLS) -> DataFrame:
    """The whole-table price trend with one column per chosen symbol."""
    trend = views.price_trend(_of_symbols(spark, data_dir, symbols), horizon_s=None)
    return views.pivot_series(trend, "avg_price", symbols)


def price_delta_wide_job(spark: SparkSession, data_dir: str,
                         symbols: Sequence[str] = CHART_SYMBOLS) -> DataFrame:
    """The whole-table price change with one column per chosen symbol."""
    delta = views.price_delta(_of_symbols(spark, data_dir, symbols), horizon_s=None)
    return views.pivot_series(delta, "price_change", symbols)


def price_chart_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide price trend as points to draw: one row per time and symbol with a price."""
    return views.unpivot_series(price_trend_wide_job(spark, data_dir), "avg_price")


def latest_rows_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's rows under the names that the dashboard shows them with."""
    return views.display_labels(_snapshot(spark, data_dir)[0])


def health_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row health view of the snapshot."""
    snap, now = _snapshot(spark, data_dir)
    return views.health_status(snap, now)


def health_status_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row health view over the whole serving table."""
    whole, now = _whole(spark, data_dir)
    return views.health_status(whole, now)


def symbol_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols with the most rows in the snapshot, with their share."""
    snap, _ = _snapshot(spark, data_dir)
    return views.symbol_distribution(snap)


def symbol_distribution_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols with the most stored windows in the whole table."""
    whole, _ = _whole(spark, data_dir)
    return views.symbol_distribution(whole)


def symbol_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: latest window end, age and freshness score, to spot quiet symbols."""
    whole, now = _whole(spark, data_dir)
    return views.symbol_freshness(whole, now)
