"""Feed frames to keyed trade records, as the producer publishes them to the log.

A frame is JSON text: an array of payloads, a ``{"stream": ..., "data": {...}}``
envelope, or one payload. Frames are parsed once into Spark's Variant type; payloads are
unwrapped one level only, so an envelope inside an array is not opened. A payload is
published when its ``e`` is the string ``trade`` and its ``s`` is a scalar with non-empty
text; the record key is that text and the value the payload as compact JSON, extra fields
included. Variant sorts object keys and normalises numbers, so values compare as parsed
JSON rather than as the original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.epoch import floor_div
from tickstream.functions.symbols import quote_numeric_symbols

FRAME_SHAPES = ["unparseable", "array", "envelope", "object", "scalar"]


def _kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, VOID (null) or a scalar type name."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v) == F.lit("OBJECT"), F.lit(False))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``shape`` and ``payloads`` (array of variants, one level unwrapped) to frames.

    shape is 'unparseable', 'array', 'envelope' (an object whose ``data`` is an object),
    'object' or 'scalar'. Unparseable frames get no payloads.
    """
    # A repeated key is no reason to lose a frame: the last one counts, as in most parsers.
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the first of two array elements, a frame parses only if no text follows its JSON.
    # The generator of one row keeps the parse from being repeated in later steps.
    both = F.try_parse_json(F.concat(F.lit("["), "frame", F.lit(",0]")))
    element = lambda i: F.try_variant_get(F.col("_both"), f"$[{i}]", "variant")
    parsed = (frames.select("*", F.explode(F.array(both)).alias("_both"))
              .withColumn("_v", F.when(element(1).isNotNull() & element(2).isNull(), element(0)))
              .drop("_both"))
    root = _kind(F.col("_v"))
    data = F.try_variant_get(F.col("_v"), "$.data", "variant")
    shape = (F.when(F.col("_v").isNull(), F.lit("unparseable"))
             .when(root == F.lit("ARRAY"), F.lit("array"))
             .when((root == F.lit("OBJECT")) & _is_object(data), F.lit("envelope"))
             .when(root == F.lit("OBJECT"), F.lit("object"))
             .otherwise(F.lit("scalar")))
    parsed = parsed.withColumn("shape", shape)
    payloads = (F.when(F.col("shape") == "array",
                       F.try_variant_get(F.col("_v"), "$", "array<variant>"))
                .when(F.col("shape") == "envelope", F.array(data))
                .when(F.col("shape") == "unparseable", F.array().cast("array<variant>"))
                .otherwise(F.array(F.col("_v"))))
    return parsed.withColumn("payloads", payloads).drop("_v")


def is_trade_payload(p: Column) -> Column:
    """An object whose ``e`` is the string 'trade' and whose ``s`` is a string, number or
    boolean with non-empty text. Field names are case-sensitive."""
    e = F.try_variant_get(p, "$.e", "variant")
    s = F.try_variant_get(p, "$.s", "variant")
    s_kind = _kind(s)
    scalar_symbol = s_kind.isNotNull() & ~s_kind.isin("OBJECT", "ARRAY", "VOID")
    return F.coalesce(
        _is_object(p)
        & (_kind(e) == F.lit("STRING"))
        & (F.try_variant_get(p, "$.e", "string") == F.lit("trade"))
        & scalar_symbol
        & (F.length(F.try_variant_get(p, "$.s", "string")) > 0),
        F.lit(False))


def published_count(payloads: Column) -> Column:
    """Number of payloads of a frame that would be published."""
    return F.size(F.filter(payloads, is_trade_payload))


def _exploded(frames: DataFrame, *keep: str) -> DataFrame:
    """One row per payload, with the ``keep`` columns. The outer explode keeps Spark from inferring a non-empty
    filter below the parse, which would parse every frame a second time; frames without
    payloads are dropped after it instead."""
    return (parse_frames(frames)
            .select(*keep, "frame", "shape",
                    F.posexplode_outer("payloads").alias("position", "payload"))
            .where(F.col("position").isNotNull())
            .withColumn("position", F.col("position").cast("int")))


def unwrap_frames(frames: DataFrame) -> DataFrame:
    """Every payload object of every frame, before the trade gate: frame_id, position,
    event_type (``e`` when it is a string) and payload (compact JSON)."""
    objects = _exploded(frames, "frame_id").where(_is_object(F.col("payload")))
    e = F.try_variant_get(F.col("payload"), "$.e", "variant")
    event_type = F.when(_kind(e) == F.lit("STRING"),
                        F.try_variant_get(F.col("payload"), "$.e", "string"))
    return objects.select("frame_id", "position", event_type.alias("event_type"),
                          F.to_json("payload").alias("payload"))


def _symbol_text() -> Column:
    """The symbol of an exploded payload. A number keeps the text it has in the frame
    (``7.50``): only then is the frame read again, with such numbers in quotes."""
    quoted = quote_numeric_symbols(F.col("frame"))
    payload = (F.when(F.col("shape") == "array",
                      F.get(F.from_json(quoted, "array<string>"), F.col("position")))
               .when(F.col("shape") == "envelope", F.from_json(quoted, "data string")["data"])
               .otherwise(quoted))
    text = F.try_variant_get(F.col("payload"), "$.s", "string")
    kind = _kind(F.try_variant_get(F.col("payload"), "$.s", "variant"))
    return F.when(kind.isin("STRING", "BOOLEAN"), text).otherwise(
        F.coalesce(F.from_json(payload, "s string")["s"], text))


def keyed_records(frames: DataFrame) -> DataFrame:
    """The trades of ``frames``, of which only the text is needed, as the log's ``key`` and
    ``value``."""
    trades = _exploded(frames).where(is_trade_payload(F.col("payload")))
    return trades.select(_symbol_text().alias("key"), F.to_json("payload").alias("value"))


def ingest_frames(frames: DataFrame) -> DataFrame:
    """Keyed trade records for the log: frame_id, position, received_at, record_key,
    record_value. Replayed frames publish again."""
    trades = _exploded(frames, "frame_id", "received_at").where(is_trade_payload(F.col("payload")))
    return trades.select(
        "frame_id", "position", "received_at",
        _symbol_text().alias("record_key"),
        F.to_json("payload").alias("record_value"))


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that publish nothing: frame_id, received_at, reason ('unparseable' or
    'no_trade') and the original frame text."""
    parsed = parse_frames(frames)
    reason = F.when(F.col("shape") == "unparseable", F.lit("unparseable")).otherwise(
        F.lit("no_trade"))
    return (parsed.where(published_count(F.col("payloads")) == 0)
            .select("frame_id", "received_at", reason.alias("reason"), "frame"))


def frame_shape_counts(frames: DataFrame) -> DataFrame:
    """Frames per shape and the records each shape publishes."""
    parsed = parse_frames(frames)
    return (parsed.groupBy("shape")
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.sum(published_count(F.col("payloads"))).cast("bigint").alias("records")))


def records_for_log(ingested: DataFrame) -> DataFrame:
    """Ingested records in the log's form: key and value as UTF-8 bytes."""
    return ingested.select(F.col("record_key").cast("binary").alias("key"),
                           F.col("record_value").cast("binary").alias("value"),
                           F.col("received_at").alias("timestamp"))


def feed_replays(frames: DataFrame) -> DataFrame:
    """Per feed connection: frames, published records, and how many of each repeat a
    frame text already received earlier (on any connection), with the received span.

    Columns: conn_id, frames, records, replayed_frames, replayed_records, first_received,
    last_received. Every copy of a text publishes the same records, so replays are the
    frames and records beyond each text's first receipt. Frames are first reduced to one
    row per (text, connection) with its copies and first receipt — a heartbeat repeated a
    million times becomes a handful of rows — then each text's first connection is found
    among those few rows, and each (text, connection) is parsed once. One linear plan:
    nothing is computed twice.
    """
    per_pair = frames.groupBy("frame", "conn_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct("received_at", "frame_id")).alias("_first_seen"),
        F.min("received_at").alias("_first_received"),
        F.max("received_at").alias("_last_received"))
    first = F.min(F.struct("_first_seen", "conn_id")).over(Window.partitionBy("frame"))
    pairs = (parse_frames(per_pair)
             .withColumn("_records", published_count(F.col("payloads")))
             .withColumn("_firsts", (first["conn_id"] == F.col("conn_id")).cast("bigint")))
    return (pairs.groupBy("conn_id")
            .agg(F.sum("_copies").alias("frames"),
                 F.sum(F.col("_copies") * F.col("_records")).alias("records"),
                 F.sum(F.col("_copies") - F.col("_firsts")).alias("replayed_frames"),
                 F.sum((F.col("_copies") - F.col("_firsts")) * F.col("_records"))
                 .alias("replayed_records"),
                 F.min("_first_received").alias("first_received"),
                 F.max("_last_received").alias("last_received"))
            .select("conn_id", F.col("frames").cast("bigint"), F.col("records").cast("bigint"),
                    F.col("replayed_frames").cast("bigint"),
                    F.col("replayed_records").cast("bigint"), "first_received",
                    "last_received"))


def feed_connection_health(frames: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Per feed connection: frames, unparseable frames, frames publishing no trade,
    published records, first/last received and max_gap_ms, the longest silence between
    consecutive frames (NULL with a single frame).

    Gaps are found in two levels: consecutive frames within buckets of ``bucket_us`` of
    received time, then between buckets from a per-(connection, bucket) table of first
    and last receipt, so a connection carrying most of the feed is still scanned by many
    tasks.
    """
    parsed = parse_frames(frames).withColumn("_records", published_count(F.col("payloads")))
    counts = parsed.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("shape") == "unparseable").alias("unparseable_frames"),
        F.count_if((F.col("shape") != "unparseable") & (F.col("_records") == 0))
        .alias("no_trade_frames"),
        F.sum("_records").cast("bigint").alias("records"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    us = F.unix_micros("received_at")
    timed = frames.select("conn_id", "frame_id", us.alias("_us"),
                          floor_div(us, bucket_us).alias("_bucket"))
    in_bucket = Window.partitionBy("conn_id", "_bucket").orderBy("_us", "frame_id")
    inner = (timed.withColumn("_gap", F.col("_us") - F.lag("_us").over(in_bucket))
             .groupBy("conn_id", "_bucket")
             .agg(F.max("_gap").alias("_inner"), F.min("_us").alias("_first"),
                  F.max("_us").alias("_last")))
    across = Window.partitionBy("conn_id").orderBy("_bucket")
    gaps = (inner.withColumn("_edge", F.col("_first") - F.lag("_last").over(across))
            .groupBy("conn_id")
            .agg(F.greatest(F.max("_inner"), F.max("_edge")).alias("_gap_us")))
    return (counts.join(gaps, on="conn_id", how="left")
            .select("conn_id", "frames", "unparseable_frames", "no_trade_frames", "records",
                    "first_received", "last_received",
                    floor_div(F.col("_gap_us"), 1000).alias("max_gap_ms")))
