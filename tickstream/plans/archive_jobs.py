"""Jobs that keep the trade log for later analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.archive import archive_trades, price_candles
from tickstream.session import run_folder
from tickstream.sinks.archive import update_archive
from tickstream.sinks.tables import write_table
from tickstream.sources import tables


def trade_archive_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every trade once, typed, in a table divided by trading day: the archive at ``path``
    brought up to date, or a new one."""
    return update_archive(archive_trades(tables.trade_records(spark, data_dir)),
                          path or f"{run_folder(spark, 'trade_archive')}/trades")


def trade_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price candles per symbol at one minute, one hour and one day, as a table."""
    candles = price_candles(archive_trades(tables.trade_records(spark, data_dir)))
    return write_table(candles, f"{run_folder(spark, 'trade_candles')}/candles")
