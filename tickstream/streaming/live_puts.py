"""The serving table's puts kept compact while they arrive.

Spark's state store is the table: a streaming aggregation holds each cell's latest value, so a
batch costs what it brings, and reading never goes through the history. Spark commits the state
batch by batch, keeps the last versions for readers, drops older ones, and takes it up again
from the checkpoint after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.serving import cells_by_key
from tickstream.streaming.jobs import run


def start_live_puts(puts: DataFrame, checkpoint: str, **run_options) -> StreamingQuery:
    """Merge a stream of puts (row_key, put_ts, cells) into the table at ``checkpoint``.

    Per cell the value with the greatest ``put_ts`` stays, in whatever order and batches puts
    arrive; repeated puts change nothing. For tables larger than the executors' memory, choose
    Spark's RocksDB state store.
    """
    cells = puts.select("row_key", "put_ts", F.explode_outer("cells").alias("name", "value"))
    latest = cells.groupBy("row_key", "name").agg(
        F.max_by("value", "put_ts").alias("value"), F.max("put_ts").alias("put_ts"))
    return run(latest.writeStream.outputMode("update").format("noop"), puts.sparkSession,
               "live_puts", checkpoint, **run_options)


def read_live_puts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The table as of the last finished batch, one put per row key: row_key, put_ts (the key's
    latest) and cells. The stream may be running."""
    # The state's fields: the latest value with its time, then the latest time.
    latest = F.col("value").cast("struct<value:string,value_ts:timestamp,put_ts:timestamp>")
    return cells_by_key(spark.read.format("statestore").load(checkpoint)
                        .select("key.row_key", "key.name", latest.alias("latest"))
                        .select("row_key", "name", "latest.value", "latest.put_ts"))
