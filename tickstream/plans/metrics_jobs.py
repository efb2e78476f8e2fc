"""Batch jobs over the landed trade log: validation, window metrics and anomaly analytics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.config import (DEFAULT_METRICS, HOURLY_METRICS, TUMBLING_1M_METRICS,
                               MetricsConfig)
from tickstream.functions.cells import encode_cells
from tickstream.operators import anomalies
from tickstream.operators.enrich import enrich
from tickstream.operators.metadata import Dimension, load_metadata
from tickstream.operators.trades import clean_trades, trade_rejects
from tickstream.operators.windows import (metrics_from_partials, slot_ms_for, slot_partials,
                                          window_metrics)
from tickstream.session import run_folder
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import write_table
from tickstream.sources import tables


def trades_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trades(tables.trade_records(spark, data_dir))


def dimension_of(spark: SparkSession, data_dir: str) -> Dimension:
    return load_metadata(tables.asset_lines(spark, data_dir))


def enriched_metrics(spark: SparkSession, data_dir: str,
                     config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Window metrics of every valid trade, enriched from the asset list."""
    dim = dimension_of(spark, data_dir)
    return enrich(window_metrics(trades_of(spark, data_dir), config), dim.table, dim.bytes)


def clean_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed record, keep the valid trades and write the typed trades table."""
    return write_table(trades_of(spark, data_dir), f"{run_folder(spark, 'trades')}/trades")


def trade_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that is not a valid trade, with the first failed check."""
    rejects = trade_rejects(tables.trade_records(spark, data_dir))
    return write_table(rejects, f"{run_folder(spark, 'trade_rejects')}/rejects")


def load_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset dimension as the join uses it: symbol, asset_name, risk_tier."""
    return dimension_of(spark, data_dir).table


def window_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and 30 s window sliding by 10 s: price statistics, range percentage,
    anomaly flag and asset details."""
    return enriched_metrics(spark, data_dir)


def window_metrics_unenriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics with enrichment switched off: the asset list is not read."""
    return window_metrics(trades_of(spark, data_dir))


def window_metrics_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics over 3 h windows sliding by 1 h."""
    return enriched_metrics(spark, data_dir, HOURLY_METRICS)


def tumbling_metrics_1m_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics over one-minute tumbling windows: each trade counted once."""
    return enriched_metrics(spark, data_dir, TUMBLING_1M_METRICS)


def anomaly_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the anomalous windows, with metrics and asset details."""
    return anomalies.anomaly_windows(enriched_metrics(spark, data_dir))


def anomaly_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: windows, anomalies, rate and widest range. Asset details are
    not needed, so the asset list is not read."""
    return anomalies.anomaly_daily_summary(window_metrics(trades_of(spark, data_dir)))


def anomaly_by_risk_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous windows per risk tier and UTC day."""
    return anomalies.anomaly_by_risk_tier(enriched_metrics(spark, data_dir))


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows each candidate threshold would flag, per symbol."""
    return anomalies.threshold_sweep(window_metrics(trades_of(spark, data_dir)))


def anomaly_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more consecutive anomalous windows per symbol."""
    return anomalies.anomaly_streaks(window_metrics(trades_of(spark, data_dir)),
                                     slide_ms=DEFAULT_METRICS.slide_ms)


def encode_metric_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics encoded as the serving table's text cells under family m."""
    return encode_cells(enriched_metrics(spark, data_dir), DEFAULT_METRICS.family)


def backfill(spark: SparkSession, records: DataFrame, dim: Dimension, table_path: str,
             config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Upsert the window metrics of every landed record into the serving table at
    ``table_path`` and return the table read back.

    Only rows that change the table are written, so a rerun adds nothing. NULL metadata is
    not written, so earlier values survive, whoever wrote them.
    """
    metrics = enrich(window_metrics(clean_trades(records), config), dim.table, dim.bytes)
    table = VersionedTable(spark, table_path)
    new, old = metrics.alias("new"), table.read().alias("old")
    same = F.col("new.row_key") == F.col("old.row_key")
    for c in set(metrics.columns) - {"row_key"}:
        same &= F.col(f"new.{c}").isNull() | F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    table.upsert(new.join(old, same, "left_anti"))
    return table.read()


def metrics_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch backfill of a serving table from the whole landed log, idempotent on rerun."""
    return backfill(spark, tables.trade_records(spark, data_dir),
                    dimension_of(spark, data_dir), f"{run_folder(spark, 'backfill')}/serving")


# Window configurations kept side by side; the row key holds no configuration, so each
# one has its own serving table.
CONFIGS = {"30s/10s": DEFAULT_METRICS, "3h/1h": HOURLY_METRICS}


def multi_config_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every configuration of ``CONFIGS`` in one job, each into its own serving
    table, and return all tables read back with a ``config`` column.

    The log is decoded and reduced once, to price partials per symbol and slot (the gcd
    of all windows and slides); that slot table, far smaller than the trades, is kept
    for the run and every configuration's windows are built from it.
    """
    folder = run_folder(spark, "multi_config")
    configs = list(CONFIGS.items())
    partials = slot_partials(trades_of(spark, data_dir),
                             slot_ms_for(*[c for _, c in configs]))
    partials = partials.persist(StorageLevel.MEMORY_AND_DISK)
    dim = dimension_of(spark, data_dir)
    results = []
    try:
        for i, (name, config) in enumerate(configs):
            metrics = enrich(metrics_from_partials(partials, config), dim.table, dim.bytes)
            table = VersionedTable(spark, f"{folder}/serving_{i}")
            table.upsert(metrics)
            results.append(table.read().select(F.lit(name).alias("config"), "*"))
    finally:
        partials.unpersist()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
