"""Analytics over window metrics: anomaly summaries, threshold sweep and streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.epoch import floor_div, utc_day_of_millis
from tickstream.session import shared_dir

SWEEP_THRESHOLDS = (0.1, 0.3, 0.5, 1.0, 2.0)


def anomaly_windows(metrics: DataFrame) -> DataFrame:
    """Only the windows flagged anomalous, every column unchanged."""
    return metrics.where(F.col("anomaly"))


def anomaly_daily_summary(metrics: DataFrame) -> DataFrame:
    """Per symbol and UTC day of the window end: windows, anomalies, anomaly_rate and
    max_range_pct (NaN counts as the greatest)."""
    return (metrics
            .groupBy("symbol", utc_day_of_millis(F.col("window_end_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("anomaly")).alias("anomalies"),
                 F.max("price_range_pct").alias("max_range_pct"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("windows"))
            .select("symbol", "day", "windows", "anomalies", "anomaly_rate", "max_range_pct"))


def anomaly_by_risk_tier(metrics: DataFrame) -> DataFrame:
    """Per risk tier (exact text; NULL is its own group) and UTC day: windows, anomalies and
    distinct symbols."""
    return (metrics
            .groupBy("risk_tier", utc_day_of_millis(F.col("window_end_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("anomaly")).alias("anomalies"),
                 F.count_distinct("symbol").alias("symbols")))


def threshold_sweep(metrics: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
                    ) -> DataFrame:
    """Windows per symbol each candidate threshold would flag: symbol, threshold, windows,
    flagged. One aggregation counts every threshold at once; NaN ranges count as above."""
    counts = metrics.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("windows"),
        *[F.count_if(F.col("price_range_pct") > F.lit(float(t))).alias(f"_f{i}")
          for i, t in enumerate(thresholds)])
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_f{i}").alias("flagged"))
                      for i, t in enumerate(thresholds)])
    return (counts.select("symbol", "windows", F.inline(pairs))
            .select("symbol", "threshold", "windows", "flagged"))


def anomaly_streaks(metrics: DataFrame, slide_ms: int = 10_000, min_windows: int = 2,
                    bucket_windows: int = 8_640, materialize: bool = True) -> DataFrame:
    """Runs of consecutive anomalous windows per symbol: symbol, first_end_ms, last_end_ms,
    windows, max_range_pct, for runs of at least ``min_windows``.

    A run starts at an anomalous window whose predecessor (end minus the slide) is not
    anomalous — found with an equi-join, not a per-symbol scan. Each anomalous window then
    takes the latest start at or before it. That prefix scan runs per (symbol, bucket of
    ``bucket_windows`` slides), with the carry from earlier buckets computed on a tiny
    per-bucket table, so no task ever holds a whole symbol's history.

    The anomalous windows feed several branches of the plan; with ``materialize`` they
    are checkpointed to the session's shared checkpoint folder first, so the windows are
    aggregated once rather than once per branch.
    """
    bucket_ms = slide_ms * bucket_windows
    flagged = (metrics.where(F.col("anomaly"))
               .select("symbol", F.col("window_end_ms").alias("end"),
                       F.col("price_range_pct").alias("range_pct")))
    if materialize:
        shared_dir(metrics.sparkSession)
        flagged = flagged.checkpoint()
    followers = flagged.select("symbol", (F.col("end") + F.lit(slide_ms)).alias("end"),
                               F.lit(True).alias("has_prev"))
    marked = (flagged.join(followers, on=["symbol", "end"], how="left")
              .withColumn("start", F.when(F.col("has_prev").isNull(), F.col("end")))
              .withColumn("bucket", floor_div(F.col("end"), bucket_ms)))
    in_bucket = Window.partitionBy("symbol", "bucket").orderBy("end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("run_start", F.max("start").over(in_bucket))
    per_bucket = marked.groupBy("symbol", "bucket").agg(F.max("start").alias("last_start"))
    earlier = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select("symbol", "bucket",
                              F.max("last_start").over(earlier).alias("carry_start"))
    runs = (marked.join(carry, on=["symbol", "bucket"], how="left")
            .withColumn("first_end_ms", F.coalesce("run_start", "carry_start")))
    return (runs.groupBy("symbol", "first_end_ms")
            .agg(F.max("end").alias("last_end_ms"),
                 F.count(F.lit(1)).alias("windows"),
                 F.max("range_pct").alias("max_range_pct"))
            .where(F.col("windows") >= min_windows)
            .select("symbol", "first_end_ms", "last_end_ms", "windows", "max_range_pct"))
