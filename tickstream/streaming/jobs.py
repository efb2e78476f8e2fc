"""The streaming jobs, over any streaming source of log records.

Records arrive with the log's columns (key, value, timestamp, ...), from Kafka
(``sources.log.log_subscribe``) or from landed files (``sources.log.landed_log_stream``).
Trades are validated before the watermark, so rejected records can never advance it.
Every job checkpoints its offsets (and state) so that a restart resumes without loss,
and every sink is idempotent per batch, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.config import DEFAULT_METRICS, SNAPSHOT_LIMIT, MetricsConfig
from tickstream.operators import serving, views
from tickstream.operators.enrich import enrich
from tickstream.operators.frames import ingest_frames, keyed_records
from tickstream.operators.metadata import Dimension
from tickstream.operators.trades import clean_trades
from tickstream.operators.windows import finish_metrics, window_aggregates
from tickstream.sinks.log import landed_form
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import write_partition
from tickstream.streaming.sinks import BatchCounter, UpsertBatches

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SYMBOL_COUNTS_SCHEMA = "symbol string, trades bigint"


def metrics_stream(records: DataFrame, dim: Dimension | None,
                   config: MetricsConfig = DEFAULT_METRICS) -> DataFrame:
    """Watermarked sliding-window metrics of a stream of log records, or of typed trades,
    enriched when ``dim`` is given. The aggregate keeps a running state per (window, symbol) in the state store
    and drops state once the watermark passes the window's end."""
    trades = clean_trades(records) if "value" in records.columns else records
    trades = trades.withWatermark("event_time", config.watermark)
    metrics = finish_metrics(window_aggregates(trades, config), config.threshold_pct)
    if dim is None:
        return enrich(metrics, None)
    return enrich(metrics, dim.table, dim.bytes)


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None, many_states: bool,
                    empty_batches: bool):
    """Temporarily set what a new query is created with: the partitions of its state store, the
    store that holds several states per step, and whether batches without records run."""
    wanted = {}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    if many_states:
        wanted["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB
    if not empty_batches:
        wanted["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    old = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def run(writer, spark: SparkSession, name: str, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None, state_partitions: int | None = None,
        many_states: bool = False, empty_batches: bool = True) -> StreamingQuery:
    """Start ``writer`` as query ``name`` with ``checkpoint``.

    ``available_now`` processes what is available in as many batches as the source's
    per-trigger limit allows and stops; otherwise micro-batches run back to back or every
    ``processing_time``. ``many_states`` is for queries with stateful processors of their own.
    With ``empty_batches`` Spark adds a batch without records whenever the watermark has moved;
    without, the next records' batch clears the state. Returns the running query.
    """
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _query_settings(spark, state_partitions, many_states, empty_batches):
        return writer.start()


def start_stream_metrics(records: DataFrame, dim: Dimension | None, table: VersionedTable,
                         checkpoint: str, config: MetricsConfig = DEFAULT_METRICS,
                         counter: BatchCounter | None = None, after=None,
                         name: str = "stream_metrics", **run_options) -> StreamingQuery:
    """The production job: metrics in update mode, each changed window upserted into the
    serving table by row key, batch by batch."""
    metrics = metrics_stream(records, dim, config)
    sink = UpsertBatches(table, counter=counter, after=after)
    writer = metrics.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, records.sparkSession, name, checkpoint, **run_options)


def start_anomaly_alerts(records: DataFrame, dim: Dimension | None, alerts: VersionedTable,
                         checkpoint: str, config: MetricsConfig = DEFAULT_METRICS,
                         **run_options) -> StreamingQuery:
    """Keep an alert table of anomalous windows as they form: a changed window is upserted
    while anomalous and removed once a later version of it is not. Normal windows without
    an alert are not written."""
    def alerts_only(batch: DataFrame) -> DataFrame:
        known = alerts.read(["row_key"]).withColumn("_known", F.lit(True))
        return (batch.join(known, "row_key", "left")
                .where(~F.col("_cleared") | F.col("_known")).drop("_known"))

    metrics = metrics_stream(records, dim, config).withColumn("_cleared", ~F.col("anomaly"))
    sink = UpsertBatches(alerts, deleted="_cleared", transform=alerts_only)
    writer = metrics.writeStream.outputMode("update").foreachBatch(sink)
    return run(writer, records.sparkSession, "anomaly_alerts", checkpoint, **run_options)


def start_metrics_append(records: DataFrame, dim: Dimension | None, path: str,
                         checkpoint: str, config: MetricsConfig = DEFAULT_METRICS,
                         **run_options) -> StreamingQuery:
    """Append each window to a Parquet table once, when the watermark passes its end."""
    metrics = metrics_stream(records, dim, config)
    writer = metrics.writeStream.outputMode("append").format("parquet").option("path", path)
    return run(writer, records.sparkSession, "metrics_append", checkpoint, **run_options)


def start_clean_trades(records: DataFrame, path: str, checkpoint: str, **run_options
                       ) -> StreamingQuery:
    """Append every valid trade to a Parquet trades table; nothing is dropped as late."""
    writer = (clean_trades(records).writeStream.outputMode("append")
              .format("parquet").option("path", path))
    return run(writer, records.sparkSession, "clean_trades", checkpoint, **run_options)


def start_symbol_counts(records: DataFrame, table: VersionedTable, checkpoint: str,
                        **run_options) -> StreamingQuery:
    """A running count of valid trades per symbol over all time, with no watermark; each
    batch upserts the symbols whose count changed."""
    counts = clean_trades(records).groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    writer = counts.writeStream.outputMode("update").foreachBatch(UpsertBatches(table))
    return run(writer, records.sparkSession, "symbol_counts", checkpoint, **run_options)


def start_ingest_frames(frames: DataFrame, path: str, checkpoint: str, **run_options
                        ) -> StreamingQuery:
    """The producer as a stream: frames are unwrapped, gated and appended to a log table."""
    writer = (ingest_frames(frames).writeStream.outputMode("append")
              .format("parquet").option("path", path))
    return run(writer, frames.sparkSession, "ingest_frames", checkpoint, **run_options)


def start_frame_log(frames: DataFrame, path: str, checkpoint: str, **run_options
                    ) -> StreamingQuery:
    """The producer for feeds landed as text: frames in, records appended to a landed log,
    which ``sources.log.landed_log_stream`` reads as a stream in turn.

    Both jobs have a checkpoint of their own, so either can stop and go on by itself. The log
    holds each record once, also after a restart in the middle of a batch.
    """
    records = keyed_records(frames).withColumn("timestamp", F.current_timestamp())
    writer = (landed_form(records).writeStream.outputMode("append")
              .format("parquet").option("path", path))
    return run(writer, frames.sparkSession, "frame_log", checkpoint, **run_options)


def start_put_writer(records: DataFrame, dim: Dimension | None,
                     puts: Callable[[DataFrame, int], None], checkpoint: str,
                     config: MetricsConfig = DEFAULT_METRICS, **run_options) -> StreamingQuery:
    """The metrics stream as puts of a key-value store, one per changed window: to a store of
    its own by a ``PartitionPutWriter``, or to a table by a ``PutHistory``."""
    writer = metrics_stream(records, dim, config).writeStream.outputMode("update").foreachBatch(puts)
    return run(writer, records.sparkSession, "put_writer", checkpoint, **run_options)


class ViewRefresher:
    """Recomputes the dashboard's views from the serving table after a micro-batch and keeps
    them per batch under ``path``.

    ``now`` defaults to the wall clock at evaluation, as a live dashboard shows it. Only the
    writes of the snapshot's keys are merged. As rows are never removed, the keys of one
    refresh bound those of the next.
    """

    def __init__(self, table: VersionedTable, path: str, now: Column | None = None):
        self.table = table
        self.path = path.rstrip("/")
        self.now = now
        self._bound = ""

    def __call__(self, batch_id: int) -> None:
        now = self.now if self.now is not None else F.current_timestamp()
        rows = self.table.history().where(F.col(self.table.key) >= self._bound)
        bound = serving.key_bound(rows, SNAPSHOT_LIMIT, key=self.table.key)
        newest = self.table.merged(rows.where(F.col(self.table.key) >= bound))
        # All views read one snapshot, whose rows the scan limits to a few hundred.
        snapshot = serving.typed_snapshot(newest).persist()
        try:
            if snapshot.count() == SNAPSHOT_LIMIT:
                self._bound = bound
            for name, view in views.dashboard_views(snapshot, now).items():
                write_partition(view.coalesce(1), f"{self.path}/{name}", batch_id=int(batch_id))
        finally:
            snapshot.unpersist()

    def read(self, spark: SparkSession, view: str = "health") -> DataFrame:
        """A view (health, trend, delta or distribution) as it was after each batch."""
        found = spark.read.parquet(f"{self.path}/{view}")
        return found.select(F.col("batch_id").cast("bigint"), *found.columns[:-1]).orderBy("batch_id")
