"""The trades of a log made safe for windows: copies count once, and a trade dated ahead of its
time waits for it, so that it cannot push the watermark past everyone's open windows.

The first of two chained jobs reads the log and keeps a table of such trades; the metrics
stream reads that table. Each has a checkpoint of its own.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.trades import clean_trades
from tickstream.sinks.tables import read_if_written, write_partition
from tickstream.streaming.jobs import run

TRADES_SCHEMA = ("timestamp timestamp, event_type string, event_ms bigint, symbol string, "
                 "price double, qty double, event_time timestamp, batch_id bigint")
_CLOCK_SCHEMA = "now_us bigint, batch_id bigint"


class GuardedTrades:
    """A table of trades at ``path``, added to batch by batch.

    A trade dated more than ``ahead_ms`` after its record's arrival, and after every arrival so
    far, is held. It joins the batch in which arrivals reach its date. A replayed batch finds
    its trades written and leaves them alone, so a stream that reads them gets each once.
    """

    def __init__(self, path: str, ahead_ms: int = 120_000):
        self.path = path.rstrip("/")
        self.ahead_us = ahead_ms * 1000

    def _table(self, spark: SparkSession, name: str, schema: str = TRADES_SCHEMA) -> DataFrame:
        found = read_if_written(spark, f"{self.path}/{name}", schema)
        return found if found is not None else spark.createDataFrame([], schema)

    def _clock(self, spark: SparkSession, before: int) -> int:
        """The latest arrival of all batches before this one, in epoch microseconds."""
        clock = self._table(spark, "clock", _CLOCK_SCHEMA).where(F.col("batch_id") < before)
        return clock.agg(F.coalesce(F.max("now_us"), F.lit(0))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, int(batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = self._clock(spark, number)
            now = max(before, batch.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0)
            date = F.unix_micros("event_time")
            ahead = (date > now) & (date > F.unix_micros("timestamp") + self.ahead_us)
            write_partition(batch.where(ahead), f"{self.path}/held", batch_id=number)
            due = self._table(spark, "held").where(
                (F.col("batch_id") < number) & (date > before) & (date <= now)).drop("batch_id")
            write_partition(batch.where(~ahead).unionByName(due), f"{self.path}/trades",
                            batch_id=number)
            write_partition(spark.createDataFrame([(now,)], "now_us bigint").coalesce(1),
                            f"{self.path}/clock", batch_id=number)
        finally:
            batch.unpersist()

    def held(self, spark: SparkSession) -> DataFrame:
        """The trades whose time has not come."""
        return self._table(spark, "held").where(
            F.unix_micros("event_time") > self._clock(spark, 2 ** 62)).drop("batch_id")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The trades let through, as a stream of whole batches."""
        return spark.readStream.schema(TRADES_SCHEMA).parquet(f"{self.path}/trades").drop("batch_id")


def start_guarded_trades(records: DataFrame, trades: GuardedTrades, checkpoint: str,
                         copies_within: str = "1 day", **run_options) -> StreamingQuery:
    """Keep ``trades`` up to date with the log.

    Records whose values are equal byte for byte are copies of one trade. The first counts, and
    copies are recognised for ``copies_within`` after it, which bounds the state. Records that
    the log delivers later than that behind others are lost.
    """
    digest = F.unhex(F.md5("value")).alias("digest")
    valid = clean_trades(records.select("*", digest), keep=["timestamp", "digest"])
    once = (valid.withWatermark("timestamp", copies_within)
            .dropDuplicatesWithinWatermark(["digest"]).drop("digest"))
    # A batch without records would copy and scan a day's state and let no trade through.
    return run(once.writeStream.outputMode("append").foreachBatch(trades), records.sparkSession,
               "guarded_trades", checkpoint, empty_batches=False, **run_options)
