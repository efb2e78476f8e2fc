"""From the trade log, or a changed asset list, to what the dashboard shows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.cells import OPTIONAL_CELLS, cell
from tickstream.operators import serving
from tickstream.operators.enrich import broadcast_if_small
from tickstream.operators.reenrich import changed_metadata, metadata_puts
from tickstream.operators.views import dashboard_views
from tickstream.plans.metrics_jobs import dimension_of, enriched_metrics
from tickstream.session import run_folder
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sinks.tables import read_if_written, write_partition, write_table
from tickstream.sources import tables


def log_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics of the whole log into a new serving table, and every dashboard view
    of that table published as a table of its own.

    The result lists the views' entries: per ``price`` point its value and the symbol's
    first price (``base``), the latest event and number of symbols (``health``), and the
    share of the most frequent symbols (``distribution``).
    """
    folder = run_folder(spark, "dashboard")
    table = VersionedTable(spark, f"{folder}/serving")
    table.upsert(enriched_metrics(spark, data_dir))
    # Writes are merged once for all views.
    stored = write_table(serving.typed_snapshot(table.read()), f"{folder}/snapshot")
    now = tables.trade_records(spark, data_dir).select(F.max("timestamp")).scalar()
    shown = {name: write_table(view, f"{folder}/{name}")
             for name, view in dashboard_views(stored, now, horizon_s=None).items()}

    base = broadcast_if_small(shown["trend"].groupBy("symbol")
                              .agg(F.min_by("avg_price", "event_time").alias("base")), ("symbol",))
    price = shown["trend"].join(base, "symbol").select(
        F.lit("price").alias("view"), "symbol", "event_time", F.col("avg_price").alias("value"),
        "base")
    health = shown["health"].select(
        F.lit("health").alias("view"), F.col("latest_event").alias("event_time"),
        F.col("tracked_symbols").cast("double").alias("value"))
    distribution = shown["distribution"].select(
        F.lit("distribution").alias("view"), "symbol", F.col("pct").cast("double").alias("value"))
    return (price.unionByName(health, allowMissingColumns=True)
            .unionByName(distribution, allowMissingColumns=True))


def serving_reenrich_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the asset list's changed names and risk tiers to stored rows, and return what was
    written per row key.

    They are puts, kept at ``path`` (or in a new folder), which extend the table's history: a
    second run with the same path finds them there and writes nothing.
    """
    path, run = path or f"{run_folder(spark, 'reenrich')}/metric_puts", uuid.uuid4().hex
    puts, dim = tables.metric_puts(spark, data_dir), dimension_of(spark, data_dir)
    added = read_if_written(spark, path, tables.METRIC_PUTS_SCHEMA)
    if added is not None:
        puts = puts.unionByName(added.select(*puts.columns))
    changes = changed_metadata(serving.serving_current(puts), dim.table, dim.bytes)
    new = metadata_puts(changes, puts)
    write_partition(new, path, run=run)
    written = read_if_written(spark, f"{path}/run={run}", new.schema)
    return (new.limit(0) if written is None else written).select(
        "row_key", *[cell(F.col("cells"), c).alias(c) for c in OPTIONAL_CELLS])
