"""tickstream: Spark-native analytics for crypto trade streams.

Raw feed frames and landed trade-log records are decoded and validated, aggregated into
per-symbol sliding-window price metrics with an anomaly flag, enriched with asset metadata
and kept in an idempotently upserted serving table. Read-side views (price trend, price
delta, freshness, symbol distribution) are computed from that table.

Every transform is a DataFrame -> DataFrame function built from Spark SQL expressions,
so the same code runs as a batch backfill or inside a Structured Streaming query.
"""

from tickstream.config import MetricsConfig, DEFAULT_METRICS

__all__ = ["MetricsConfig", "DEFAULT_METRICS"]
