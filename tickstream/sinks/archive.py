"""The trade archive: a table divided by trading day, of which updates write changed days only."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tickstream.sinks.tables import read_if_written


def _latest(versions: DataFrame) -> DataFrame:
    # One row per day, so small whatever the archive holds.
    latest = versions.groupBy("day").agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(latest), ["day", "version"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived trade, from the latest version of its day."""
    return _latest(spark.read.parquet(path)).drop("version")


def _contents(trades: DataFrame, columns: list[str]) -> DataFrame:
    """Per day, how many rows it has and the sum of their hashes."""
    return trades.groupBy("day").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum"))


def update_archive(trades: DataFrame, path: str) -> DataFrame:
    """Bring the archive at ``path`` up to date with ``trades`` (see ``archive_trades``) and
    return it read back.

    A day whose trades differ from the archived ones is written again as a new version; other
    days, and those that ``trades`` has no rows of, stay as they are. Spark evens out the files:
    a busy day is split over several tasks, quiet days share one.
    """
    spark, columns, version = trades.sparkSession, trades.columns, 0
    versions = read_if_written(spark, path, StructType([*trades.schema]).add("version", LongType()))
    kept = trades
    if versions is not None:
        kept = trades.persist(StorageLevel.DISK_ONLY)
        differing = _contents(kept, columns).join(_contents(_latest(versions), columns),
                                             ["day", "n", "sum"], "left_anti")
        changed = [r.day for r in differing.select("day").collect()]  # days, not trades
        trades = kept.where(F.col("day").isin(changed))
        version = versions.agg(F.max("version")).first()[0] + 1
    if versions is None or changed:
        (trades.withColumn("version", F.lit(version)).hint("rebalance", F.col("day"))
         .write.partitionBy("day", "version").mode("append").parquet(path))
    kept.unpersist()
    return read_archive(spark, path).select(*columns)
