"""Trade-log and feed sources for streaming jobs.

In production the trade log is a Kafka topic; the same ``key, value, topic, partition,
offset, timestamp, timestampType`` rows can also be replayed from landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickstream.sources.tables import (FEED_FRAMES_SCHEMA, METRIC_PUTS_SCHEMA,
                                       TRADE_RECORDS_SCHEMA)

# The ASCII record separator. JSON text may hold line breaks between its parts, but never this.
FRAME_END = "\x1e"


def log_subscribe(spark: SparkSession, servers: str, topic: str,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating offsets lost to
    retention. Yields key, value and log metadata rows as a streaming DataFrame.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _files_per_trigger(reader: DataStreamReader, most: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", str(most)) if most else reader


def landed_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1
                      ) -> DataFrame:
    """Replay landed log files (Parquet with the log's columns) as a stream, oldest file
    first, ``max_files_per_trigger`` files per micro-batch, or all new ones if it is None."""
    return _files_per_trigger(spark.readStream.schema(TRADE_RECORDS_SCHEMA),
                              max_files_per_trigger).parquet(path)


def landed_frames_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1
                         ) -> DataFrame:
    """Stream feed frames landed as Parquet files (frame_id, conn_id, received_at, frame)."""
    return (spark.readStream.schema(FEED_FRAMES_SCHEMA)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(path))


def landed_puts_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Stream puts of the serving table landed as Parquet files."""
    return _files_per_trigger(spark.readStream.schema(METRIC_PUTS_SCHEMA),
                              max_files_per_trigger).parquet(path)


def frame_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Feed frames from text files, each followed by ``FRAME_END``: one ``frame`` per message,
    line breaks included."""
    return (_files_per_trigger(spark.readStream, max_files_per_trigger)
            .option("lineSep", FRAME_END).text(path).withColumnRenamed("value", "frame"))
