"""Jobs over raw feed frames: unwrapping, publishing keyed records and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.config import DEFAULT_METRICS
from tickstream.operators import frames as fr
from tickstream.operators.enrich import enrich
from tickstream.operators.metadata import load_metadata
from tickstream.operators.trades import clean_trades
from tickstream.operators.windows import window_metrics
from tickstream.session import run_folder
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import write_table
from tickstream.sources import tables


def unwrap_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload object carried by each frame, for inspecting the feed."""
    return fr.unwrap_frames(tables.feed_frames(spark, data_dir))


def ingest_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap frames, keep trades with a symbol and write them as keyed log records."""
    records = fr.ingest_frames(tables.feed_frames(spark, data_dir))
    return write_table(records, f"{run_folder(spark, 'ingest')}/records")


def frame_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine frames that publish no trade record, with the reason."""
    rejects = fr.frame_rejects(tables.feed_frames(spark, data_dir))
    return write_table(rejects, f"{run_folder(spark, 'frame_rejects')}/rejects")


def frame_shape_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames by shape and the records each shape publishes."""
    return fr.frame_shape_counts(tables.feed_frames(spark, data_dir))


def frames_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end in batch: frames to keyed records, valid trades, enriched window
    metrics and the serving table, which is returned read back."""
    folder = run_folder(spark, "frames_to_serving")
    records = write_table(fr.ingest_frames(tables.feed_frames(spark, data_dir)),
                          f"{folder}/records")
    trades = clean_trades(records.select(F.col("record_value").alias("value")))
    dim = load_metadata(tables.asset_lines(spark, data_dir))
    metrics = enrich(window_metrics(trades, DEFAULT_METRICS), dim.table, dim.bytes)
    table = VersionedTable(spark, f"{folder}/serving")
    table.upsert(metrics)
    return table.read()


def feed_replays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed connection: frames and records that replay text already received."""
    return fr.feed_replays(tables.feed_frames(spark, data_dir))


def feed_connection_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed connection: frame outcomes, records, received span and longest silence."""
    return fr.feed_connection_health(tables.feed_frames(spark, data_dir))
