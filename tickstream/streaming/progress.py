"""What a running or stopped stream has done, and what it still holds.

Spark reports one progress event per micro-batch on the driver: rows read, rows written
to the sink, state rows kept and input rows the watermark dropped. These few numbers per
batch size the state store and the watermark delay. A checkpoint tells the windows that a
stream had open when it stopped.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from tickstream.functions.epoch import timestamp_to_millis
from tickstream.sinks.tables import write_partition

PROGRESS_SCHEMA = ("batch_id bigint, input_rows bigint, changed_rows bigint, "
                   "state_rows bigint, dropped_by_watermark bigint, watermark string, "
                   "duration_ms bigint")


def _row(p: dict) -> tuple:
    ops = p.get("stateOperators") or []
    return (p.get("batchId"), p.get("numInputRows"),
            sum(o.get("numRowsUpdated", 0) for o in ops),
            sum(o.get("numRowsTotal", 0) for o in ops),
            sum(o.get("numRowsDroppedByWatermark", 0) for o in ops),
            (p.get("eventTime") or {}).get("watermark"),
            (p.get("durationMs") or {}).get("triggerExecution"))


class ProgressReports(StreamingQueryListener):
    """Keeps every report of the session's streams in the table at ``path``, each as it comes.

    Add it with ``spark.streams.addListener`` before the streams start.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = json.loads(event.progress.json)
        row = self.spark.createDataFrame([_row(report)], PROGRESS_SCHEMA).drop("batch_id")
        write_partition(row.coalesce(1), self.path, query=str(event.progress.id),
                        batch_id=report["batchId"])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def of(self, query: StreamingQuery, timeout_s: float = 60) -> DataFrame:
        """One row per micro-batch of ``query``, earlier runs from its checkpoint included:
        batch_id, input_rows, changed_rows (windows updated), state_rows,
        dropped_by_watermark, watermark and duration_ms.

        Reports arrive a little late, so those of a stopped query are waited for.
        ``dropped_by_watermark`` counts rows reaching the state store after map-side
        combining, one per closed window and task, not trades.
        """
        if not query.isActive:
            with self._change:
                self._change.wait_for(lambda: str(query.runId) in self._ended, timeout_s)
        rows = self.spark.read.schema(f"{PROGRESS_SCHEMA}, query string").parquet(self.path)
        return rows.where(F.col("query") == str(query.id)).select(
            *[c.split()[0] for c in PROGRESS_SCHEMA.split(", ")])


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a metrics stream had open at its last batch, read from its checkpoint:
    symbol, window_end_ms, trade_count, avg_price, min_price, max_price and the state
    ``partition`` that holds them. The stream may be stopped or running."""
    # The state's fields have no names of their own: sum and count of the average, then the rest.
    values = F.col("value").cast("struct<total:double,priced:bigint,min_price:double,"
                                 "max_price:double,trade_count:bigint>")
    return (spark.read.format("statestore").load(checkpoint)
            .select("key", values.alias("v"), "partition_id")
            .select("key.symbol", timestamp_to_millis(F.col("key.window.end")).alias("window_end_ms"),
                    "v.trade_count", (F.col("v.total") / F.col("v.priced")).alias("avg_price"),
                    "v.min_price", "v.max_price", F.col("partition_id").alias("partition")))
