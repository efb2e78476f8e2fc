"""Run the metrics stream, configured by environment variables: ``python -m tickstream.streaming``.

| Variable | Meaning | Default |
| --- | --- | --- |
| WINDOW_DURATION, WINDOW_SLIDE | window length and step | 30 seconds, 10 seconds |
| WATERMARK_DELAY | how long late trades are waited for | 2 minutes |
| ANOMALY_THRESHOLD_PCT | price range that makes a window anomalous | 0.3 |
| SKIP_METADATA_JOIN | true leaves out asset names and risk tiers | false |
| METADATA_CSV | asset list | data/crypto_metadata.csv |
| KAFKA_BOOTSTRAP_SERVERS, KAFKA_TOPIC | trade log | localhost:9092, crypto-trades |
| TRADE_LOG_DIR | folder of landed log files to process instead of Kafka, then stop | |
| CHECKPOINT_DIR | offsets and state; a restart with the same folder resumes | ./checkpoints/streaming |
| SERVING_TABLE | folder of the serving table | ./crypto_stream_metrics |

A blank variable counts as unset.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.config import LOG_TOPIC, MetricsConfig
from tickstream.operators.metadata import load_metadata
from tickstream.session import build_session
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sources.log import landed_log_stream, log_subscribe
from tickstream.sources.tables import read_asset_csv
from tickstream.streaming.jobs import start_stream_metrics


def start(spark: SparkSession, settings: Mapping[str, str], **run_options) -> StreamingQuery:
    """Start the stream that ``settings`` describe (see the module's table)."""
    def get(name: str, default: str = "") -> str:
        return settings.get(name, "").strip() or default

    def millis(name: str, default: str) -> int:
        return pd.Timedelta(get(name, default)) // pd.Timedelta(milliseconds=1)

    config = MetricsConfig(
        duration_ms=millis("WINDOW_DURATION", "30 seconds"),
        slide_ms=millis("WINDOW_SLIDE", "10 seconds"),
        watermark_ms=millis("WATERMARK_DELAY", "2 minutes"),
        threshold_pct=float(get("ANOMALY_THRESHOLD_PCT", "0.3")))
    dim = None
    if get("SKIP_METADATA_JOIN", "false").lower() != "true":
        dim = load_metadata(read_asset_csv(spark, get("METADATA_CSV", "data/crypto_metadata.csv")))
    landed = get("TRADE_LOG_DIR")
    records = landed_log_stream(spark, landed, 8) if landed else log_subscribe(
        spark, get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092"), get("KAFKA_TOPIC", LOG_TOPIC))
    table = VersionedTable(spark, get("SERVING_TABLE", "./crypto_stream_metrics"))
    return start_stream_metrics(records, dim, table,
                                get("CHECKPOINT_DIR", "./checkpoints/streaming"), config,
                                available_now=bool(landed), **run_options)


if __name__ == "__main__":
    start(build_session(), os.environ).awaitTermination()
