"""Micro-batches, late data, restart and replay of the metrics stream."""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickstream.operators.repair import repair_windows
from tickstream.operators.serving import serving_current
from tickstream.operators.trades import clean_trades
from tickstream.operators.windows import window_metrics
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sources.log import FRAME_END, frame_text_stream, landed_log_stream
from tickstream.streaming import jobs
from tickstream.streaming.guard import TRADES_SCHEMA, GuardedTrades, start_guarded_trades
from tickstream.streaming.jobs import SYMBOL_COUNTS_SCHEMA
from tickstream.streaming.progress import ProgressReports, open_windows
from tickstream.streaming.sinks import BatchCounter, PartitionPutWriter, PutHistory

from tests.helpers import T0, land_batches, records, trade_json

# (t seconds, price) per micro-batch. Batch 1 moves the watermark to 45 s; batch 2 lets
# it take effect; in batch 3 the trade at 2 s is lost and the one at 25 s counts only in
# the window ending at 50 s.
BATCHES = [
    [(1, 100), (5, 101), (12, 102)],
    [(8, 99), (165, 100)],
    [(166, 100)],
    [(2, 50), (25, 60), (45, 70)],
]
FINAL = {10: (100.0, 3), 20: (100.5, 4), 30: (100.5, 4), 40: (102.0, 1), 50: (65.0, 2),
         60: (70.0, 1), 70: (70.0, 1), 170: (100.0, 2), 180: (100.0, 2), 190: (100.0, 2)}


def values(batch):
    return [trade_json(t, p) for t, p in batch]


def final_table(table):
    return {(r.window_end_ms - T0) // 1000: (r.avg_price, r.trade_count)
            for r in table.read().collect()}


def run_metrics(spark, source, table, checkpoint, counter=None):
    q = jobs.start_stream_metrics(landed_log_stream(spark, source), None, table, checkpoint,
                                  counter=counter, state_partitions=4)
    q.awaitTermination()
    return q


def test_update_mode_with_late_data(spark, workdir):
    land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    counter = BatchCounter(f"{workdir}/counts")
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck", counter)
    assert final_table(table) == FINAL
    hist = {(r.batch, (r.window_end_ms - T0) // 1000): (r.avg_price, r.trade_count)
            for r in table.history().collect()}
    assert hist[(0, 10)] == (100.5, 2) and hist[(1, 10)] == (100.0, 3)
    assert {k[1] for k in hist if k[0] == 3} == {50, 60, 70}
    counts = [(r.batch_id, r.rows) for r in counter.read(spark).collect()]
    assert counts[:4] == [(0, 4), (1, 6), (2, 3), (3, 3)]


def test_restart_resumes_from_checkpoint(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")
    land_batches(spark, [values(b) for b in BATCHES[:2]], f"{workdir}/src", f"{workdir}/stage")
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    land_batches(spark, [values(b) for b in BATCHES[2:]], f"{workdir}/src", f"{workdir}/stage",
                 start=2)
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    assert final_table(table) == FINAL


def test_stream_equals_batch_when_nothing_is_late(spark, workdir):
    trades = [(t * 3.7 % 400, 10 + (t % 7)) for t in range(120)]
    trades.sort()
    batches = [values(trades[i:i + 30]) for i in range(0, 120, 30)]
    land_batches(spark, batches, f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    flat = [v for b in batches for v in b]
    batch = window_metrics(clean_trades(records(spark, flat)))
    expected = {r.row_key: (r.avg_price, r.trade_count) for r in batch.collect()}
    got = {r.row_key: (r.avg_price, r.trade_count) for r in table.read().collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][1] == expected[k][1]
        assert got[k][0] == pytest.approx(expected[k][0])
    assert sum(c for _, c in got.values()) == 3 * len(flat)


def test_append_mode_writes_each_closed_window_once(spark, workdir):
    land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
    q = jobs.start_metrics_append(landed_log_stream(spark, f"{workdir}/src"), None,
                                  f"{workdir}/out", f"{workdir}/ck", state_partitions=4)
    q.awaitTermination()
    rows = spark.read.parquet(f"{workdir}/out").collect()
    ends = [(r.window_end_ms - T0) // 1000 for r in rows]
    assert len(ends) == len(set(ends))
    # The greatest event time is 166 s: windows ending by 46 s are closed.
    assert set(ends) == {10, 20, 30, 40}
    got = {(r.window_end_ms - T0) // 1000: (r.avg_price, r.trade_count) for r in rows}
    assert got[10] == (100.0, 3)


def test_anomaly_alerts_and_symbol_counts(spark, workdir):
    batches = [[trade_json(1, 100), trade_json(2, 103)], [trade_json(3, 100), trade_json(4, 100)]]
    land_batches(spark, batches, f"{workdir}/src", f"{workdir}/stage")
    alerts = VersionedTable(spark, f"{workdir}/alerts")
    q = jobs.start_anomaly_alerts(landed_log_stream(spark, f"{workdir}/src"), None, alerts,
                                  f"{workdir}/ck1", state_partitions=4)
    q.awaitTermination()
    # 103 vs 100 is 3 % wide in the first batch; after the second the range is still
    # above 0.3 %, so the alerts remain, with the later values.
    got = {r.row_key: r.trade_count for r in alerts.read().collect()}
    assert set(got.values()) == {4}
    counts = VersionedTable(spark, f"{workdir}/counts", SYMBOL_COUNTS_SCHEMA, key="symbol")
    q = jobs.start_symbol_counts(landed_log_stream(spark, f"{workdir}/src"), counts,
                                 f"{workdir}/ck2", state_partitions=4)
    q.awaitTermination()
    assert [(r.symbol, r.trades) for r in counts.read().collect()] == [("AAA", 4)]


def test_tombstones_remove_keys_until_written_again(spark, workdir):
    schema = "symbol string, trades bigint"
    table = VersionedTable(spark, f"{workdir}/t", schema, key="symbol")
    rows = spark.createDataFrame([("A", 1, False), ("B", 2, False)],
                                 "symbol string, trades bigint, gone boolean")
    table.upsert(rows, 0, "gone")
    table.upsert(spark.createDataFrame([("A", 5, True)], "symbol string, trades bigint, gone boolean"),
                 1, "gone")
    assert [(r.symbol, r.trades) for r in table.read().collect()] == [("B", 2)]
    table.upsert(spark.createDataFrame([("A", 7, False)], "symbol string, trades bigint, gone boolean"),
                 2, "gone")
    assert sorted((r.symbol, r.trades) for r in table.read().collect()) == [("A", 7), ("B", 2)]


def test_drift_against_batch(spark, workdir):
    from tickstream.operators.drift import stream_drift
    land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    flat = [v for b in BATCHES for v in values(b)]
    batch = window_metrics(clean_trades(records(spark, flat)))
    got = {(r.window_end_ms - T0) // 1000: (r.status, r.lost_trades)
           for r in stream_drift(table.read(), batch).collect()}
    # The trade at 2 s is lost to windows 10, 20, 30; the one at 25 s to windows 30, 40.
    assert got[10] == ("partial", 1) and got[20] == ("partial", 1)
    assert got[30] == ("partial", 2) and got[40] == ("partial", 1)
    assert got[50] == ("equal", 0) and got[170] == ("equal", 0)


@pytest.fixture()
def reports(spark, workdir):
    listener = ProgressReports(spark, f"{workdir}/reports")
    spark.streams.addListener(listener)
    yield listener
    spark.streams.removeListener(listener)


def test_batch_progress_reports_late_rows(spark, workdir, reports):
    land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    q = run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    rows = reports.of(q).orderBy("batch_id").collect()
    data = [r for r in rows if r.input_rows]
    assert [r.input_rows for r in data] == [3, 2, 1, 3]
    assert [r.changed_rows for r in data] == [4, 6, 3, 3]
    # In the last batch the trade at 2 s is late for the windows ending at 10, 20 and 30 s,
    # the one at 25 s for 30 and 40 s; rows are counted after map-side combining, so the
    # two late rows of the window ending at 30 s count once.
    assert data[-1].dropped_by_watermark == 4


def test_a_new_checkpoint_overwrites_nothing(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")
    land_batches(spark, [values(BATCHES[0])], f"{workdir}/one", f"{workdir}/stage1")
    land_batches(spark, [[trade_json(1, 5, "BBB")]], f"{workdir}/two", f"{workdir}/stage2")
    run_metrics(spark, f"{workdir}/one", table, f"{workdir}/ck1")
    first = table.history().count()
    run_metrics(spark, f"{workdir}/two", table, f"{workdir}/ck2")
    assert table.history().count() == first + 3
    assert {r.symbol for r in table.read().collect()} == {"AAA", "BBB"}


def test_alert_table_holds_alerts_only_and_drops_cleared_ones(spark, workdir):
    # The range is measured against the average, which later trades at the top raise.
    top = 100.3006
    batches = [[trade_json(1, 100), trade_json(2, top), trade_json(3, 5, "BBB")],
               [trade_json(4, top)] * 10 + [trade_json(5, 5, "BBB")]]
    land_batches(spark, batches[:1], f"{workdir}/src", f"{workdir}/stage")
    alerts = VersionedTable(spark, f"{workdir}/alerts")

    def run():
        jobs.start_anomaly_alerts(landed_log_stream(spark, f"{workdir}/src"), None, alerts,
                                  f"{workdir}/ck", state_partitions=4).awaitTermination()
    run()
    assert {r.symbol for r in alerts.read().collect()} == {"AAA"}
    land_batches(spark, batches[1:], f"{workdir}/src", f"{workdir}/stage", start=1)
    run()
    assert alerts.read().isEmpty()
    assert alerts.history().where("symbol = 'BBB'").isEmpty()


def test_every_dashboard_view_is_refreshed_per_batch(spark, workdir):
    land_batches(spark, [values(b) for b in BATCHES[:2]], f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    now = F.timestamp_millis(F.lit(T0 + 60_000))
    refresher = jobs.ViewRefresher(table, f"{workdir}/views", now)
    jobs.start_stream_metrics(landed_log_stream(spark, f"{workdir}/src"), None, table,
                              f"{workdir}/ck", after=refresher, state_partitions=4
                              ).awaitTermination()
    first = lambda view, col: [r[col] for r in refresher.read(spark, view)
                               .where("batch_id = 0").collect()]
    assert first("health", "loaded_rows") == [4]
    assert sorted(first("trend", "avg_price")) == [100.5, 101.0, 101.0, 102.0]
    assert sorted(first("delta", "price_change")) == [0.0, 0.5, 0.5, 1.5]
    assert first("distribution", "count") == [4]
    assert refresher.read(spark).select("batch_id").distinct().count() == 2


def test_stream_is_configured_by_settings(spark, workdir):
    from tickstream.streaming.__main__ import start
    land_batches(spark, [values(BATCHES[0])], f"{workdir}/src", f"{workdir}/stage")
    settings = {"WINDOW_DURATION": "1 minute", "WINDOW_SLIDE": "20 seconds",
                "ANOMALY_THRESHOLD_PCT": "5", "SKIP_METADATA_JOIN": "true", "WATERMARK_DELAY": " ",
                "TRADE_LOG_DIR": f"{workdir}/src", "CHECKPOINT_DIR": f"{workdir}/ck",
                "SERVING_TABLE": f"{workdir}/serving"}
    start(spark, settings, state_partitions=4).awaitTermination()
    table = VersionedTable(spark, f"{workdir}/serving")
    assert final_table(table) == {20: (101.0, 3), 40: (101.0, 3), 60: (101.0, 3)}
    assert not any(r.anomaly for r in table.read().collect())


def land_frames(workdir, name, frames):
    os.makedirs(f"{workdir}/frames", exist_ok=True)
    with open(f"{workdir}/frames/{name}", "w") as f:
        f.write("".join(frame + FRAME_END for frame in frames))


def test_frames_reach_the_serving_table_once_over_restarts(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")

    def run():
        jobs.start_frame_log(frame_text_stream(spark, f"{workdir}/frames"), f"{workdir}/log",
                             f"{workdir}/ck1").awaitTermination()
        jobs.start_stream_metrics(landed_log_stream(spark, f"{workdir}/log", None), None, table,
                                  f"{workdir}/ck2", state_partitions=4).awaitTermination()

    # Made-up frames: one with line breaks between its parts, two equal ones, and noise.
    broken = trade_json(1, 100).replace(",", ",\n")
    land_frames(workdir, "a", [broken, "PONG", f"[{trade_json(2, 102)},\n{trade_json(3, 5, 'BBB')}]"])
    run()
    run()
    land_frames(workdir, "b", [trade_json(4, 104), trade_json(4, 104)])
    run()
    log = spark.read.parquet(f"{workdir}/log")
    assert sorted(bytes(r.key) for r in log.collect()) == [b"AAA"] * 4 + [b"BBB"]
    assert log.where("timestamp is null or partition is null").isEmpty()
    got = {r.row_key: r.trade_count for r in table.read().collect()}
    assert got == {f"{s}#{T0 + t * 1000}": n for s, n in (("AAA", 4), ("BBB", 1)) for t in (10, 20, 30)}


def test_repair_writes_only_lost_windows_and_only_once(spark, workdir):
    # A trade dated years ahead closes every window, so that the stream loses the next batch.
    ahead = [(400_000_000, 1)]
    batches = [BATCHES[0], ahead, [(500, 7)], [(13, 103), (600, 8)]]
    land_batches(spark, [values(b) for b in batches], f"{workdir}/src", f"{workdir}/stage")
    table = VersionedTable(spark, f"{workdir}/serving")
    run_metrics(spark, f"{workdir}/src", table, f"{workdir}/ck")
    full = window_metrics(clean_trades(records(spark, [v for b in batches for v in values(b)])))
    before = {r.row_key: r.trade_count for r in table.read().collect()}
    want = {r.row_key: r.trade_count for r in full.collect()}
    repaired = repair_windows(table, full, f"{workdir}/repairs").collect()
    assert {r.row_key: (r.old_trade_count, r.trade_count) for r in repaired} == {
        k: (before.get(k), n) for k, n in want.items() if before.get(k) != n}
    assert 0 < len(repaired) < len(want) and len(before) < len(want)
    columns = full.columns
    assert sorted(table.read().select(columns).collect()) == sorted(full.collect())
    rows = table.history().count()
    assert repair_windows(table, full, f"{workdir}/repairs2").isEmpty()
    assert table.history().count() == rows


class FileConnection:
    """A made-up store: every connection writes its puts to a file of its own."""

    def __init__(self, path, batch_id, partition_id):
        self.file = open(f"{path}/{batch_id}-{partition_id}", "w")

    def put(self, row_key, cells):
        self.file.write(json.dumps([row_key, cells]) + "\n")

    def close(self):
        self.file.write("closed\n")
        self.file.close()


def test_puts_go_to_a_store_and_to_a_history_alike(spark, workdir):
    land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
    os.makedirs(f"{workdir}/store")
    history = PutHistory(f"{workdir}/history")
    for name, puts in {"a": PartitionPutWriter(partial(FileConnection, f"{workdir}/store")),
                       "b": history}.items():
        jobs.start_put_writer(landed_log_stream(spark, f"{workdir}/src"), None, puts,
                              f"{workdir}/{name}", state_partitions=4).awaitTermination()
    stored = []
    for file in Path(f"{workdir}/store").iterdir():
        *puts, last = file.read_text().splitlines()
        assert last == "closed"
        stored += [(int(file.name.split("-")[0]), *json.loads(p)) for p in puts]
    assert len(stored) == 16
    by_key = lambda p: p[:2]
    assert sorted(stored, key=by_key) == sorted(
        ((r.batch_id, r.row_key, r.cells) for r in history.read(spark).collect()), key=by_key)
    prices = {(int(r.window_end_ms) - T0) // 1000: (float(r.avg_price), int(r.trade_count))
              for r in serving_current(history.read(spark)).collect()}
    assert prices == FINAL


def timed_records(spark, trades):
    """Records of (value, arrival in seconds after T0) pairs."""
    at = F.timestamp_millis(F.lit(T0) + F.get(F.lit([int(t * 1000) for _, t in trades]),
                                              F.col("offset").cast("int")))
    return records(spark, [v for v, _ in trades]).withColumn("timestamp", at)


def test_copies_count_once_and_future_trades_wait_for_their_time(spark, workdir):
    table, trades = VersionedTable(spark, f"{workdir}/serving"), GuardedTrades(f"{workdir}/guarded")
    ahead, never = trade_json(400, 9), trade_json(9e8, 1)
    batches = [
        [(trade_json(1, 100), 2), (trade_json(1, 100), 3), (ahead, 4), (never, 5), ("oops", 6)],
        # The trade at 12 s would be lost if one dated ahead had moved the watermark.
        [(trade_json(12, 102), 20), (trade_json(1, 100), 21), (trade_json(110, 4), 22)],
        [(trade_json(401, 11), 402), (ahead, 403)],
    ]

    def run():
        start_guarded_trades(landed_log_stream(spark, f"{workdir}/log", None), trades,
                             f"{workdir}/ck1", state_partitions=4).awaitTermination()
        jobs.start_stream_metrics(trades.stream(spark), None, table, f"{workdir}/ck2",
                                  state_partitions=4).awaitTermination()

    held = []
    for batch in batches:
        timed_records(spark, batch).write.mode("append").parquet(f"{workdir}/log")
        run()
        held.append(sorted(r.price for r in trades.held(spark).collect()))
    assert held == [[1.0, 9.0], [1.0, 9.0], [1.0]]
    run()
    # A replay of the last batch after a crash writes nothing that a stream would read again.
    files = spark.read.parquet(f"{workdir}/guarded/trades").inputFiles()
    trades(spark.createDataFrame([], TRADES_SCHEMA).drop("batch_id"), 0)
    assert sorted(spark.read.parquet(f"{workdir}/guarded/trades").inputFiles()) == sorted(files)
    assert final_table(table) == {
        10: (100.0, 1), 20: (101.0, 2), 30: (101.0, 2), 40: (102.0, 1),
        120: (4.0, 1), 130: (4.0, 1), 140: (4.0, 1), 410: (10.0, 2), 420: (10.0, 2), 430: (10.0, 2)}


def test_the_guard_runs_no_batch_without_records(spark, workdir):
    trades = GuardedTrades(f"{workdir}/guarded")
    two_days = 2 * 86_400
    for batch in ([(trade_json(1, 100), 2), (trade_json(two_days, 101), two_days)],
                  [(trade_json(two_days, 101), two_days + 1), (trade_json(two_days + 2, 102), two_days + 2)]):
        timed_records(spark, batch).write.mode("append").parquet(f"{workdir}/log")
        q = start_guarded_trades(landed_log_stream(spark, f"{workdir}/log", None), trades,
                                 f"{workdir}/ck", state_partitions=4)
        q.awaitTermination()
        assert [p.numInputRows for p in q.recentProgress if "addBatch" in p.durationMs] == [2]
    # The copy is still recognised after the watermark has passed the first trade.
    assert sorted(r.price for r in spark.read.parquet(f"{workdir}/guarded/trades").collect()) == [
        100, 101, 102]


def test_reports_outlast_those_that_spark_keeps(spark, workdir, reports):
    key = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, 2)
    try:
        land_batches(spark, [values(b) for b in BATCHES], f"{workdir}/src", f"{workdir}/stage")
        q = run_metrics(spark, f"{workdir}/src", VersionedTable(spark, f"{workdir}/t"), f"{workdir}/ck")
    finally:
        spark.conf.unset(key)
    assert len(q.recentProgress) < 4
    assert [r.input_rows for r in reports.of(q).orderBy("batch_id").collect()][:4] == [3, 2, 1, 3]


def test_open_windows_are_read_from_the_checkpoint(spark, workdir):
    land_batches(spark, [values(BATCHES[0]), values([(14, 103)])], f"{workdir}/src", f"{workdir}/stage")
    run_metrics(spark, f"{workdir}/src", VersionedTable(spark, f"{workdir}/t"), f"{workdir}/ck")
    rows = open_windows(spark, f"{workdir}/ck").collect()
    assert {((r.window_end_ms - T0) // 1000, r.symbol): (r.trade_count, r.avg_price, r.min_price, r.max_price)
            for r in rows} == {
        (10, "AAA"): (2, 100.5, 100, 101), (20, "AAA"): (4, 101.5, 100, 103),
        (30, "AAA"): (4, 101.5, 100, 103), (40, "AAA"): (2, 102.5, 102, 103)}
    assert {r.partition for r in rows} <= set(range(4))
