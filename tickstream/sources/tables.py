"""Batch readers of the landed tables, one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRADE_RECORDS_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                        "timestamp timestamp, timestampType int")
FEED_FRAMES_SCHEMA = "frame_id bigint, conn_id bigint, received_at timestamp, frame string"
ASSET_LINES_SCHEMA = ("symbol string, asset_name string, category string, risk_tier string, "
                      "line_no bigint")
METRIC_PUTS_SCHEMA = "row_key string, put_ts timestamp, batch_id bigint, cells map<string,string>"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the trade log: key, value, topic, partition, offset, timestamp,
    timestampType — the columns a log source yields."""
    return read_table(spark, data_dir, "trade_records")


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed frames: frame_id, conn_id, received_at, frame."""
    return read_table(spark, data_dir, "feed_frames")


def asset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset list as text lines: symbol, asset_name, category, risk_tier, line_no."""
    return read_table(spark, data_dir, "asset_metadata")


def metric_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put history of the serving table: row_key, put_ts, batch_id, cells."""
    return read_table(spark, data_dir, "metric_puts")


def read_asset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed asset CSV with every field as text, numbering lines in file order.

    Schema inference is off so that symbols such as ``007`` keep their text. The asset list
    is a dimension: one file, small enough to be read as one split, so the generated id
    follows the file order and serves as ``line_no``.
    """
    raw = (spark.read
           .option("header", True)
           .option("inferSchema", False)
           .option("multiLine", True)
           .schema("symbol string, asset_name string, category string, risk_tier string")
           .csv(path))
    return raw.withColumn("line_no", F.monotonically_increasing_id() + F.lit(2))
