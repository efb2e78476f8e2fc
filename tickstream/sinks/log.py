"""Publishing keyed records to the trade log.

With a broker, records go to a Kafka topic with the producer's settings (leader
acknowledgement, 5 ms linger, 32 KiB batches, lz4). Without one, the same records can be
landed as files in the log's own form, partitioned by key so that a symbol always lands
in the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.config import LOG_PRODUCER_OPTIONS, LOG_TOPIC


def _kafka_rows(records: DataFrame) -> DataFrame:
    return records.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))


def publish(records: DataFrame, servers: str, topic: str = LOG_TOPIC) -> None:
    """Write key/value records to a Kafka topic in one batch job."""
    writer = _kafka_rows(records).write.format("kafka").option("kafka.bootstrap.servers",
                                                               servers).option("topic", topic)
    for k, v in LOG_PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(records: DataFrame, servers: str, checkpoint: str, topic: str = LOG_TOPIC
                   ) -> StreamingQuery:
    """Continuously publish a stream of key/value records to a Kafka topic."""
    writer = (_kafka_rows(records).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in LOG_PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    return writer.start()


def log_partition(key, partitions: int):
    """The log partition of a key: a stable hash of its bytes modulo ``partitions``."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def landed_form(records: DataFrame, topic: str = LOG_TOPIC, partitions: int = 3) -> DataFrame:
    """Key/value records (with an arrival ``timestamp``) in the log's columns. Offsets are left
    to the log (NULL here)."""
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        log_partition(F.col("key"), partitions).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("timestamp"),
        F.lit(0).alias("timestampType"))


def land(records: DataFrame, path: str, topic: str = LOG_TOPIC, partitions: int = 3) -> None:
    """Land key/value records as Parquet at a new path, one folder per log partition."""
    landed_form(records, topic, partitions).write.partitionBy("partition").parquet(path)
