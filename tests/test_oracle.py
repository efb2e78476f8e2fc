"""Each deterministic job against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from tickstream.plans import (archive_jobs, dashboard_jobs, log_jobs, metrics_jobs,
                              serving_jobs)
from tickstream.plans import metrics_sql as msql
from tickstream.plans import serving_sql as ssql

from tests.helpers import rows_equal
from tests.oracle import as_dicts, duck_rows, multiset

WINDOW_KEY = ["symbol", "window_end_ms"]

CASES = [
    (metrics_jobs.clean_trades_job, msql.VALID_TRADES_SQL, None),
    (metrics_jobs.trade_rejects_job, msql.TRADE_REJECTS_SQL, None),
    (metrics_jobs.load_metadata_job, msql.ASSET_DIMENSION_SQL, ["symbol"]),
    (metrics_jobs.window_metrics_job, msql.ENRICHED_WINDOW_METRICS_SQL, WINDOW_KEY),
    (metrics_jobs.window_metrics_unenriched_job, msql.WINDOW_METRICS_UNENRICHED_SQL, WINDOW_KEY),
    (metrics_jobs.window_metrics_hourly_job, msql.HOURLY_WINDOW_METRICS_SQL, WINDOW_KEY),
    (metrics_jobs.tumbling_metrics_1m_job, msql.MINUTE_WINDOW_METRICS_SQL, WINDOW_KEY),
    (metrics_jobs.anomaly_windows_job, msql.ANOMALOUS_WINDOWS_SQL, WINDOW_KEY),
    (metrics_jobs.anomaly_daily_summary_job, msql.DAILY_ANOMALY_SUMMARY_SQL, ["symbol", "day"]),
    (metrics_jobs.anomaly_by_risk_tier_job, msql.ANOMALIES_BY_RISK_TIER_SQL, ["risk_tier", "day"]),
    (metrics_jobs.threshold_sweep_job, msql.THRESHOLD_SWEEP_SQL, ["symbol", "threshold"]),
    (metrics_jobs.anomaly_streaks_job, msql.ANOMALY_STREAKS_SQL, ["symbol", "first_end_ms"]),
    (metrics_jobs.metrics_backfill_job, msql.ENRICHED_WINDOW_METRICS_SQL, ["row_key"]),
    (log_jobs.symbol_daily_activity_job, msql.SYMBOL_DAILY_ACTIVITY_SQL, ["symbol", "day"]),
    (log_jobs.late_arrivals_job, msql.LATE_ARRIVALS_SQL, ["symbol"]),
    (log_jobs.arrival_throughput_job, msql.ARRIVAL_THROUGHPUT_SQL, ["minute"]),
    (log_jobs.approx_top_symbols_job, msql.TOP_TRADED_SYMBOLS_SQL, ["symbol"]),
    (log_jobs.partition_skew_job, msql.PARTITION_SKEW_SQL, ["topic", "partition"]),
    (log_jobs.duplicate_records_job, msql.REDELIVERY_SQL, ["record_key"]),
    (log_jobs.metadata_duplicates_job, msql.METADATA_DUPLICATES_SQL, ["symbol"]),
    (log_jobs.symbol_universe_job, msql.SYMBOL_UNIVERSE_SQL, ["symbol"]),
    (log_jobs.unmatched_symbols_job, msql.UNMATCHED_SYMBOLS_SQL, ["symbol"]),
    (serving_jobs.serving_current_job, ssql.SERVING_CURRENT_SQL, ["row_key"]),
    (serving_jobs.serving_snapshot_job, ssql.SERVING_SNAPSHOT_SQL, ["row_key"]),
    (serving_jobs.preview_rows_job, ssql.PREVIEW_ROWS_SQL, ["row_key"]),
    (serving_jobs.serving_symbol_summary_job, ssql.SERVING_SYMBOL_SUMMARY_SQL, ["symbol"]),
    (serving_jobs.price_trend_job, ssql.PRICE_TREND_SQL, ["symbol", "event_time"]),
    (serving_jobs.price_delta_job, ssql.PRICE_DELTA_SQL, ["symbol", "event_time"]),
    (serving_jobs.price_trend_full_job, ssql.PRICE_TREND_FULL_SQL, ["symbol", "event_time"]),
    (serving_jobs.price_delta_full_job, ssql.PRICE_DELTA_FULL_SQL, ["symbol", "event_time"]),
    (serving_jobs.price_chart_points_job, ssql.PRICE_CHART_POINTS_SQL, ["symbol", "event_time"]),
    (serving_jobs.latest_rows_table_job, ssql.LATEST_ROWS_TABLE_SQL, ["Row Key"]),
    (serving_jobs.health_status_job, ssql.HEALTH_STATUS_SQL, []),
    (serving_jobs.health_status_full_job, ssql.HEALTH_STATUS_FULL_SQL, []),
    (serving_jobs.symbol_distribution_job, ssql.SYMBOL_DISTRIBUTION_SQL, ["symbol"]),
    (serving_jobs.symbol_distribution_full_job, ssql.SYMBOL_DISTRIBUTION_FULL_SQL, ["symbol"]),
    (serving_jobs.symbol_freshness_job, ssql.SYMBOL_FRESHNESS_SQL, ["symbol"]),
    (archive_jobs.trade_archive_job, msql.TRADE_ARCHIVE_SQL, ["topic", "partition", "offset"]),
    (archive_jobs.trade_candles_job, msql.PRICE_CANDLES_SQL, ["span", "symbol", "start"]),
    (dashboard_jobs.log_to_dashboard_job, msql.DASHBOARD_ENTRIES_SQL,
     ["view", "symbol", "event_time"]),
    (dashboard_jobs.serving_reenrich_job, ssql.CHANGED_METADATA_SQL, ["row_key"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, sf001, job, sql, key):
    df = job(spark, sf001)
    got = as_dicts(df.columns, [tuple(r) for r in df.collect()])
    cols, rows = duck_rows(sf001, sql)
    want = as_dicts(cols, rows)
    assert set(cols) == set(df.columns)
    assert len(got) == len(want)
    if key is None:
        assert multiset(got) == multiset(want)
    else:
        assert rows_equal(got, want, key) == []
