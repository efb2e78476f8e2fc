"""The trade archive, candles over it, and re-enrichment of stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickstream.operators.archive import archive_trades, price_candles
from tickstream.operators.reenrich import changed_metadata, metadata_puts
from tickstream.operators.serving import serving_current
from tickstream.plans import dashboard_jobs
from tickstream.sinks.archive import update_archive

from tests.helpers import records, trade_json


def test_archive_counts_copies_of_a_trade(spark):
    first, other = trade_json(0, 5), trade_json(0, 5) + " "
    rows = archive_trades(records(spark, [first, None, other, first, "{}", first])).collect()
    assert sorted((r.offset, r.copies, r.price) for r in rows) == [(0, 3, 5.0), (2, 1, 5.0)]
    assert {r.day for r in rows} == {dt.date(2024, 1, 1)}


def test_archive_and_candles_of_an_empty_log(spark):
    archive = archive_trades(records(spark, []))
    assert archive.isEmpty() and price_candles(archive).isEmpty()


def test_candles_at_every_span(spark):
    log = records(spark, [trade_json(59, 3), trade_json(60, 9), trade_json(0, 5),
                          trade_json(3600, 1), trade_json(61, "NaN"), trade_json(59, 4)])
    candles = price_candles(archive_trades(log)).withColumn("at", F.date_format("start", "HH:mm"))
    by = {(r.span, r.at): (r.open, r.high, r.low, r.close, r.trades, r.volume, r.vwap)
          for r in candles.collect()}
    assert by == {("1m", "00:00"): (5, 5, 3, 4, 3, 3, 4), ("1m", "00:01"): (9, 9, 9, 9, 1, 1, 9),
                  ("1m", "01:00"): (1, 1, 1, 1, 1, 1, 1), ("1h", "00:00"): (5, 9, 3, 9, 4, 4, 5.25),
                  ("1h", "01:00"): (1, 1, 1, 1, 1, 1, 1), ("1d", "00:00"): (5, 9, 1, 1, 5, 5, 4.4)}


def test_reenriched_rows_change_once_and_keep_other_cells(spark):
    at = dt.datetime(2024, 1, 1)
    puts = spark.createDataFrame(
        [("A#1", at, 1, {"m:symbol": "A", "m:risk_tier": "high", "m:avg_price": "2.0"}),
         ("B#1", at, 2, {"m:symbol": "B", "m:asset_name": "Bee"}),
         ("C#1", at, 2, {"m:symbol": "C"}), ("D#1", at, 3, {"m:avg_price": "1.0"})],
        "row_key string, put_ts timestamp, batch_id bigint, cells map<string,string>")
    listed = spark.createDataFrame([("A", "Ay", "High"), ("B", "Bee", None), ("D", "Dee", "Low")],
                                   "symbol string, asset_name string, risk_tier string")
    changes = changed_metadata(serving_current(puts), listed)
    assert [tuple(r) for r in changes.collect()] == [("A#1", "Ay", "High")]
    after = serving_current(puts.unionByName(metadata_puts(changes, puts)))
    row = after.where("row_key = 'A#1'").first()
    assert (row.asset_name, row.risk_tier, row.avg_price) == ("Ay", "High", "2.0")
    assert changed_metadata(after, listed).isEmpty()


def test_an_update_writes_changed_days_only(spark, workdir):
    day = 86_400
    first = [trade_json(1, 5), trade_json(day + 1, 6), trade_json(2 * day, 7)]
    later = [*first, first[1], trade_json(3 * day, 8)]  # a copy on the second day, and a new day
    path = f"{workdir}/archive"
    files = lambda: set(spark.read.parquet(path).inputFiles())
    update_archive(archive_trades(records(spark, first)), path)
    before = files()
    assert update_archive(archive_trades(records(spark, first)), path).count() == 3
    assert files() == before
    got = update_archive(archive_trades(records(spark, later)), path)
    assert sorted((r.price, r.copies) for r in got.collect()) == [(5, 1), (6, 2), (7, 1), (8, 1)]
    assert before < files() and len({f.split("/day=")[1][:10] for f in files() - before}) == 2
    # Days that the log no longer holds stay.
    assert update_archive(archive_trades(records(spark, first[:1])), path).count() == 4


def test_reenrichment_with_the_same_history_writes_once(spark, sf001, workdir):
    assert dashboard_jobs.serving_reenrich_job(spark, sf001, f"{workdir}/puts").count() > 0
    files = spark.read.parquet(f"{workdir}/puts").inputFiles()
    assert dashboard_jobs.serving_reenrich_job(spark, sf001, f"{workdir}/puts").isEmpty()
    assert sorted(spark.read.parquet(f"{workdir}/puts").inputFiles()) == sorted(files)
