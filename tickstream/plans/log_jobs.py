"""Batch jobs over the landed log and the asset list: activity, lateness, skew,
redelivery, dimension checks and the producer's subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import log_stats
from tickstream.operators import metadata as meta
from tickstream.operators.trades import clean_trades
from tickstream.sources import tables

# Feed address the producer subscribes to; the combined-stream path is appended.
DEFAULT_FEED_PREFIX = "wss://feed.example.invalid/stream?streams="


def _trades(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return clean_trades(tables.trade_records(spark, data_dir), keep=keep)


def symbol_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: valid trades, first/last trade time, low/high price."""
    return log_stats.symbol_daily_activity(_trades(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: valid trades that arrived more than the 2-minute watermark delay late."""
    return log_stats.late_arrivals(_trades(spark, data_dir, keep=["timestamp"]))


def arrival_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: approximate quantiles of arrival lag, to choose the watermark delay."""
    return log_stats.arrival_lag_quantiles(_trades(spark, data_dir, keep=["timestamp"]))


def arrival_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: records landed, valid trades and late trades."""
    return log_stats.arrival_throughput(tables.trade_records(spark, data_dir))


def approx_tracked_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols traded and the exact number of valid trades."""
    return log_stats.approx_tracked_symbols(_trades(spark, data_dir))


def approx_top_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most traded symbols with their trade counts."""
    return log_stats.approx_top_symbols(_trades(spark, data_dir))


def partition_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, keys, offsets and arrival span."""
    return log_stats.partition_skew(tables.trade_records(spark, data_dir))


def duplicate_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record key: how many landed records repeat an identical value."""
    return log_stats.duplicate_records(tables.trade_records(spark, data_dir))


def metadata_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols listed on more than one line of the asset list."""
    return meta.metadata_duplicates(tables.asset_lines(spark, data_dir))


def unmatched_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols without asset details, with the listed spelling they probably meant."""
    lines = tables.asset_lines(spark, data_dir)
    return meta.unmatched_symbols(_trades(spark, data_dir), meta.load_metadata(lines), lines)


def symbol_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's symbol list in first-seen order."""
    return meta.symbol_universe(tables.asset_lines(spark, data_dir))


def subscription_url_job(spark: SparkSession, data_dir: str,
                         prefix: str = DEFAULT_FEED_PREFIX) -> DataFrame:
    """The combined-stream subscription address built from the symbol list."""
    return meta.subscription_url(meta.symbol_universe(tables.asset_lines(spark, data_dir)),
                                 prefix)


def watermark_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades whose windows were already closed by the watermark on arrival."""
    from tickstream.operators.lateness import watermark_drops
    return watermark_drops(tables.trade_records(spark, data_dir))


def log_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed records of the feed frames to the log and read them back.

    Without a broker the records are landed as files in the log's form; with one,
    ``tickstream.sinks.log.publish`` sends them to Kafka with the producer's settings.
    """
    from tickstream.operators.frames import ingest_frames, records_for_log
    from tickstream.session import run_folder
    from tickstream.sinks import log as log_sink
    path = f"{run_folder(spark, 'log_publish')}/log"
    log_sink.land(records_for_log(ingest_frames(tables.feed_frames(spark, data_dir))), path)
    return spark.read.parquet(path)
