"""``foreachBatch`` writers for the streaming jobs.

Each micro-batch is persisted once, counted, and written under its batch id, so a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.cells import encode_cells
from tickstream.session import ship_package
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import write_partition
from tickstream.sources.tables import METRIC_PUTS_SCHEMA

log = logging.getLogger(__name__)

BATCH_COUNTS_SCHEMA = "batch_id bigint, rows bigint, written boolean"


def stream_id(batch: DataFrame) -> str | None:
    """The id of the streaming query that ``batch`` belongs to. It is kept in the query's
    checkpoint, so a restart has the same id and a new checkpoint another."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


class BatchCounter:
    """Records the rows of each micro-batch as a partition of the table at ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def record(self, batch: DataFrame, batch_id: int, rows: int, written: bool) -> None:
        spark = batch.sparkSession
        counts = spark.createDataFrame([(int(rows), bool(written))], "rows bigint, written boolean")
        write_partition(counts.coalesce(1), self.path, batch_id=int(batch_id))

    def read(self, spark) -> DataFrame:
        return (spark.read.schema(BATCH_COUNTS_SCHEMA).parquet(self.path)
                .select("batch_id", "rows", "written").orderBy("batch_id"))


class UpsertBatches:
    """Upsert each micro-batch into a ``VersionedTable``, once per stream and batch id.

    The batch is counted first and an empty batch is skipped. ``deleted`` optionally
    names a boolean column marking rows to remove from the table. ``after`` is called
    with ``(batch_id)`` once the batch is written (for example to refresh views).
    """

    def __init__(self, table: VersionedTable, counter: BatchCounter | None = None,
                 deleted: str | bool = False,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 after: Callable[[int], None] | None = None):
        self.table = table
        self.counter = counter
        self.deleted = deleted
        self.transform = transform
        self.after = after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.transform is not None:
            batch = self.transform(batch)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            log.info("batch %d: %d changed rows", batch_id, rows)
            if rows:
                self.table.upsert(batch, batch_id, self.deleted, stream_id(batch))
            if self.counter is not None:
                self.counter.record(batch, batch_id, rows, rows > 0)
        finally:
            batch.unpersist()
        if rows and self.after is not None:
            self.after(batch_id)


class PutHistory:
    """Writes each micro-batch as puts, one per row, to the table at ``path``, in the form that
    a key-value store exports them in. A replayed batch changes nothing."""

    def __init__(self, path: str, family: str = "m"):
        self.path = path
        self.family = family

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        puts = encode_cells(batch, self.family).withColumn("put_ts", F.current_timestamp())
        write_partition(puts, self.path, batch_id=int(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(METRIC_PUTS_SCHEMA).parquet(self.path)
                .select("row_key", "put_ts", "batch_id", "cells"))


class PartitionPutWriter:
    """Write each micro-batch to a key-value store: one connection per partition and one
    put per row, as ``(row_key, cells)`` pairs.

    ``connect(batch_id, partition_id)`` returns an object with ``put(row_key, cells)`` and
    ``close()``; it is called on the executors, so it must be picklable.
    """

    def __init__(self, connect, family: str = "m"):
        self.connect = connect
        self.family = family

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cells = encode_cells(batch, self.family)
        connect = self.connect
        bid = int(batch_id)

        def write_partition(rows):
            from pyspark import TaskContext
            conn = connect(bid, TaskContext.get().partitionId())
            try:
                for row in rows:
                    conn.put(row["row_key"], dict(row["cells"]))
            finally:
                conn.close()

        ship_package(batch.sparkSession)
        batch = cells.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.count():
                batch.foreachPartition(write_partition)
        finally:
            batch.unpersist()
