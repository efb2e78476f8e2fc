"""What the trade log's broker is asked for, and the form of what it is given."""

from __future__ import annotations

from tickstream.sinks import log as log_sink
from tickstream.sources.log import log_subscribe


class Recorder:
    """Stands in for Spark's readers and writers: notes options and the final call."""

    def __init__(self, seen):
        self.seen = seen

    def format(self, name):
        self.seen["format"] = name
        return self

    def option(self, key, value):
        self.seen[key] = value
        return self

    def load(self):
        return self.seen

    save = start = load


class Session:
    def __init__(self, seen):
        self.readStream = Recorder(seen)


class Records:
    """Stands in for records whose columns have been chosen."""

    def __init__(self, seen):
        self.write = self.writeStream = Recorder(seen)


PRODUCER = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "trades",
            "kafka.acks": "1", "kafka.linger.ms": "5", "kafka.batch.size": "32768",
            "kafka.compression.type": "lz4"}


def test_subscription_starts_early_and_tolerates_lost_offsets():
    want = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "trades",
            "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert log_subscribe(Session({}), "broker:9092", "trades") == want
    assert log_subscribe(Session({}), "broker:9092", "trades", 500) == want | {
        "maxOffsetsPerTrigger": "500"}


def test_records_are_published_with_the_producers_settings(monkeypatch):
    batch, stream = {}, {}
    monkeypatch.setattr(log_sink, "_kafka_rows", Records)
    log_sink.publish(batch, "broker:9092", "trades")
    log_sink.publish_stream(stream, "broker:9092", "/ck", "trades")
    assert batch == PRODUCER and stream == PRODUCER | {"checkpointLocation": "/ck"}


def test_published_rows_are_key_and_value_bytes(spark):
    made = spark.createDataFrame([("AAA", "{}", 1), (None, "x", 2)], "key string, value string, n int")
    rows = log_sink._kafka_rows(made)
    assert dict(rows.dtypes) == {"key": "binary", "value": "binary"}
    assert [(r.key and bytes(r.key), bytes(r.value)) for r in rows.collect()] == [
        (b"AAA", b"{}"), (None, b"x")]
