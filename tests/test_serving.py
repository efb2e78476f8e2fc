"""The serving table: put history, upserts, compaction, audit and dashboard views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tickstream.functions.cells import encode_cells
from tickstream.operators import serving, views
from tickstream.sinks.serving_table import VersionedTable
from tickstream.sources.log import landed_puts_stream
from tickstream.streaming.live_board import DayTotals, read_live_board, start_live_board
from tickstream.streaming.live_puts import read_live_puts, start_live_puts

from tests.helpers import T0

UTC = dt.timezone.utc
PUTS_SCHEMA = "row_key string, put_ts timestamp, batch_id long, cells map<string,string>"

# (symbol, window end in seconds after T0, avg_price cell)
VIEW_ROWS = [("AAA", 70, "10"), ("AAA", 80, "11"), ("AAA", 90, "13"), ("AAA", 220, "12"),
             ("BBB", 90, "50"), ("BBB", 100, "oops"), ("BBB", 110, "47.5")]


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 / 1000 + seconds, UTC)


def put(symbol, end_s, avg, ts_s=0.0, batch=0, **extra):
    end_ms = T0 + end_s * 1000
    cells = {"m:symbol": symbol, "m:window_end_ms": str(end_ms), "m:avg_price": avg,
             "m:trade_count": "1", "m:min_price": avg, "m:max_price": avg,
             "m:price_range_pct": "0.0", "m:anomaly": "false"}
    cells.update({f"m:{k}": v for k, v in extra.items()})
    return (f"{symbol}#{end_ms}", at(ts_s), batch, cells)


@pytest.fixture()
def view_puts(spark):
    return spark.createDataFrame([put(*r) for r in VIEW_ROWS], PUTS_SCHEMA)


def snapshot_of(puts):
    return serving.serving_snapshot(serving.serving_current(puts))


def test_price_trend(view_puts):
    rows = views.price_trend(snapshot_of(view_puts), F.lit(at(200))).collect()
    got = [(r.symbol, int((r.event_time.replace(tzinfo=UTC).timestamp() * 1000 - T0) / 1000), r.avg_price)
           for r in rows]
    assert got == [("AAA", 80, 11.0), ("AAA", 90, 13.0), ("BBB", 90, 50.0),
                   ("BBB", 110, 47.5), ("AAA", 220, 12.0)]


def test_price_delta(view_puts):
    rows = views.price_delta(snapshot_of(view_puts), F.lit(at(200))).collect()
    got = [(r.symbol, r.price_change) for r in rows]
    assert got == [("AAA", 0.0), ("AAA", 2.0), ("BBB", 0.0), ("BBB", -2.5), ("AAA", 1.0)]


def test_pivot_round_trip(view_puts):
    trend = views.price_trend(snapshot_of(view_puts), F.lit(at(200)))
    wide = views.pivot_series(trend, "avg_price", ["AAA", "BBB"])
    rows = wide.collect()
    assert len(rows) == 4
    assert sum(v is None for r in rows for v in (r.AAA, r.BBB)) == 3
    back = views.unpivot_series(wide, "avg_price")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, trend.collect()))


def test_health_status(view_puts):
    snap = snapshot_of(view_puts)
    r = views.health_status(snap, F.lit(at(200))).first()
    assert (r.loaded_rows, r.tracked_symbols, r.age_s, r.age_shown_s, r.freshness) == (
        7, 2, -20, 0, None)
    r = views.health_status(snap, F.lit(at(250))).first()
    assert (r.age_s, r.freshness) == (30, 70)
    assert r.refresh_clock == at(250).strftime("%H:%M:%S")


def test_health_status_without_chart_rows(spark):
    puts = spark.createDataFrame([put("AAA", 10, "oops")], PUTS_SCHEMA)
    r = views.health_status(snapshot_of(puts), F.lit(at(500))).first()
    assert (r.age_s, r.freshness, r.loaded_rows) == (0, 100, 1)


def test_symbol_distribution(view_puts):
    rows = views.symbol_distribution(snapshot_of(view_puts)).collect()
    assert [(r.symbol, r["count"], r.pct, r.bar_pct) for r in rows] == [
        ("AAA", 4, 57, 57), ("BBB", 3, 42, 42)]


def test_share_divides_before_truncating(spark):
    puts = [put("AAA", i * 10, "1") for i in range(29)] + [
        put("BBB", i * 10, "1") for i in range(71)]
    rows = views.symbol_distribution(snapshot_of(spark.createDataFrame(puts, PUTS_SCHEMA)))
    assert {r.symbol: r.pct for r in rows.collect()}["AAA"] == 28


def test_reverse_key_scan_prefers_last_symbols(view_puts):
    rows = serving.reverse_key_scan(serving.serving_current(view_puts), 3).collect()
    assert {r.symbol for r in rows} == {"BBB"}


def test_current_merges_cells_and_ignores_copies(spark):
    puts = spark.createDataFrame([
        put("AAA", 10, "1", ts_s=1, batch=1, risk_tier="High", asset_name="Alpha"),
        put("AAA", 10, "2", ts_s=2, batch=2),
        put("AAA", 10, "2", ts_s=2, batch=2),
    ], PUTS_SCHEMA)
    rows = serving.serving_current(puts).collect()
    assert len(rows) == 1
    assert (rows[0].avg_price, rows[0].risk_tier, rows[0].asset_name) == ("2", "High", "Alpha")
    compacted = serving.compact_puts(puts)
    assert serving.serving_current(compacted).collect() == rows
    assert compacted.first().put_ts.replace(tzinfo=UTC) == at(2)


def test_versioned_upsert_keeps_earlier_metadata_and_replays_idempotently(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")
    assert table.read().count() == 0
    base = dict(row_key="AAA#1", symbol="AAA", window_end_ms=1, min_price=1.0, max_price=1.0,
                trade_count=1, price_range_pct=0.0, anomaly=False, asset_name=None)
    schema = ("row_key string, symbol string, window_end_ms long, min_price double, "
              "max_price double, trade_count long, price_range_pct double, anomaly boolean, "
              "asset_name string, avg_price double, risk_tier string")
    first = spark.createDataFrame([dict(base, avg_price=1.0, risk_tier="High")], schema)
    second = spark.createDataFrame([dict(base, avg_price=2.0, risk_tier=None)], schema)
    table.upsert(first, 0)
    table.upsert(second, 1)
    r = table.read().first()
    assert (r.avg_price, r.risk_tier) == (2.0, "High")
    table.upsert(second, 1)
    assert [tuple(x) for x in table.read().collect()] == [tuple(r)]


def test_encoded_cells_decode_back(spark):
    metrics = spark.createDataFrame(
        [("AAA#10", "AAA", 10, 5e-4, 1.2e7, float("nan"), 3, 0.1, True, "Alpha", None)],
        "row_key string, symbol string, window_end_ms long, avg_price double, min_price double, "
        "max_price double, trade_count long, price_range_pct double, anomaly boolean, "
        "asset_name string, risk_tier string")
    cells = encode_cells(metrics).first().cells
    assert "m:risk_tier" not in cells
    assert cells["m:anomaly"] == "true" and cells["m:trade_count"] == "3"
    assert float(cells["m:avg_price"]) == 5e-4 and float(cells["m:min_price"]) == 1.2e7
    assert cells["m:max_price"] == "NaN"


def test_audit_finds_each_problem(spark):
    bad_key = put("AAA", 10, "1")
    bad_key = ("ZZZ#" + bad_key[0].split("#")[1], *bad_key[1:])
    no_symbol = put("AAA", 20, "1")
    no_symbol[3].pop("m:symbol")
    puts = spark.createDataFrame([
        put("AAA", 30, "oops"), put("AAA", 40, "Infinity"), bad_key, no_symbol,
        put("AAA", 50, "1", anomaly="yes", trade_count="0"), put("AAA", 60, "1"),
    ], PUTS_SCHEMA)
    got = sorted((r.row_key.split("#")[0], (int(r.row_key.split("#")[1]) - T0) // 1000, r.problem)
                 for r in serving.serving_table_audit(serving.serving_current(puts)).collect())
    assert got == [("AAA", 20, "no_symbol"), ("AAA", 30, "bad_avg"), ("AAA", 40, "bad_avg"),
                   ("AAA", 50, "bad_count"), ("AAA", 50, "bad_flag"),
                   ("ZZZ", 10, "symbol_mismatch")]


def test_display_labels_ignore_absent_columns(view_puts):
    shown = views.display_labels(snapshot_of(view_puts).select("symbol", "avg_price"))
    assert shown.columns == ["Symbol", "Avg Price"]


def row(spark, key, avg_price, risk_tier=None):
    return spark.createDataFrame([(key, avg_price, risk_tier)],
                                 "row_key string, avg_price double, risk_tier string")


def current(table):
    return {r.row_key: (r.avg_price, r.risk_tier) for r in table.read().collect()}


def test_writers_share_a_table_and_a_repeated_batch_changes_nothing(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")
    table.upsert(row(spark, "A", 1.0, "High"), 0, writer="stream")
    table.upsert(row(spark, "B", 2.0), 0, writer="stream after a new start")
    table.upsert(row(spark, "A", 3.0))
    table.upsert(row(spark, "A", 9.0), 0, writer="stream")
    assert current(table) == {"A": (3.0, "High"), "B": (2.0, None)}


def test_a_compacted_copy_has_the_current_rows(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/serving")
    for i in range(3):
        table.upsert(row(spark, "A", float(i), "High" if i == 1 else None))
    table.upsert(row(spark, "B", 5.0))
    table.upsert(row(spark, "B", 5.0), deleted=True)
    copy = table.compact_to(f"{workdir}/copy")
    assert current(copy) == current(table) == {"A": (2.0, "High")} and copy.history().count() == 1


def test_newest_rows_are_merged_without_the_other_keys(spark, workdir):
    # One key has most of the puts, and sorts into the middle of those asked for.
    keys = [f"K{i:04d}" for i in range(300)] + ["K0297"] * 2000
    puts = spark.createDataFrame([(k, at(i % 50), i % 50, {"m:avg_price": str(i)})
                                  for i, k in enumerate(keys)], PUTS_SCHEMA)
    path = f"{workdir}/puts"
    puts.repartitionByRange(4, "row_key").sortWithinPartitions("row_key").write.parquet(path)
    stored = spark.read.parquet(path)
    newest = serving.rows_up_to(stored, 5)
    assert serving.serving_current(newest).count() == 5
    assert sorted(r.row_key for r in newest.select("row_key").distinct().collect()) == keys[295:300]
    assert "GreaterThanOrEqual(row_key,K0295)" in newest._jdf.queryExecution().executedPlan().toString()
    assert serving.key_bound(stored, 3, smallest=True) == "K0002"
    assert serving.key_bound(stored, 1000) == "K0000" and serving.key_bound(stored.limit(0), 5) is None
    assert serving.rows_up_to(stored.limit(0), 5).isEmpty()


def test_absent_columns_have_defaults(spark):
    bare = spark.createDataFrame([("A#1",)], "row_key string")
    for snapshot in (serving.coerce_snapshot(bare), serving.typed_snapshot(bare)):
        assert snapshot.columns == serving.SNAPSHOT_COLUMNS
        row = snapshot.first().asDict()
        assert (row.pop("row_key"), row.pop("symbol")) == ("A#1", "UNKNOWN")
        assert set(row.values()) == {None}
        assert views.chart_rows(snapshot).isEmpty()


def test_live_table_is_the_same_for_any_order_of_arrival(spark, workdir):
    puts = [put("AAA", 10, "1", ts_s=1, batch=1, risk_tier="High"), put("AAA", 10, "2", ts_s=3, batch=2),
            put("AAA", 10, "9", ts_s=2, batch=3, asset_name="Alpha"), put("BBB", 10, "5", ts_s=1, batch=1),
            ("CCC#1", at(4), 1, {})]
    want = {r.row_key: (r.put_ts, r.cells)
            for r in serving.compact_puts(spark.createDataFrame(puts, PUTS_SCHEMA)).collect()}
    assert want[puts[0][0]][1]["m:avg_price"] == "2" and len(want) == 3
    for name, order in {"a": [0, 1, 2, 3, 4], "b": [1, 4, 0, 0, 3, 2]}.items():
        folder = f"{workdir}/{name}"
        # Each put is a batch of its own, after a restart.
        for i in order:
            (spark.createDataFrame([puts[i]], PUTS_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{folder}/puts"))
            start_live_puts(landed_puts_stream(spark, f"{folder}/puts"), f"{folder}/table",
                            state_partitions=2).awaitTermination()
        got = read_live_puts(spark, f"{folder}/table")
        assert {r.row_key: (r.put_ts, r.cells) for r in got.collect()} == want


def test_live_board_takes_back_what_a_put_revises(spark, workdir):
    first, last = put("AAA", 10, "1", ts_s=1), put("AAA", 30, "3", ts_s=1, anomaly="true")
    moved = (last[0], at(5), 2, {"m:symbol": "BBB"})
    unpriced = (first[0], at(6), 3, {"m:avg_price": "oops"})
    batches = [[first, put("AAA", 20, "2", ts_s=1), last], [first, moved], [unpriced],
               [(last[0], at(4), 1, {"m:symbol": "CCC", "m:anomaly": "false"})]]
    boards = []
    for batch in batches:
        (spark.createDataFrame(batch, PUTS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{workdir}/puts"))
        start_live_board(landed_puts_stream(spark, f"{workdir}/puts"), f"{workdir}/board",
                         state_partitions=2).awaitTermination()
        boards.append({r.symbol: (r.windows, r.anomalies, r.first_price, r.latest_price,
                                  r.price_change)
                       for r in read_live_board(spark, f"{workdir}/board").collect()})
    assert boards == [{"AAA": (3, 1, 1.0, 3.0, 2.0)},
                      {"AAA": (2, 0, 1.0, 2.0, 1.0), "BBB": (1, 1, 3.0, 3.0, 0.0)},
                      {"AAA": (2, 0, 2.0, 2.0, 0.0), "BBB": (1, 1, 3.0, 3.0, 0.0)},
                      {"AAA": (2, 0, 2.0, 2.0, 0.0), "BBB": (1, 0, 3.0, 3.0, 0.0)}]


class CountedState:
    """A list or a value held in memory that counts how often it is called."""

    def __init__(self):
        self.held, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.held

    def update(self, value):
        self.calls += 1
        self.held = value

    def appendList(self, values):
        self.update([*(self.held or []), *values])

    put = update


def test_a_batch_reaches_a_day_of_prices_in_a_few_calls():
    made = []

    class Handle:
        def getValueState(self, *_):
            made.append(CountedState())
            return made[-1]

        getListState = getMapState = getValueState

    day, change = DayTotals(), Row("row_key", "added", "at_us", "price", "anomalous")
    day.init(Handle())
    for batch in range(6):
        before = sum(s.calls for s in made)
        revised = [change(f"k{i}", False, i, 1.0 + batch, 0) for i in range(500) if batch]
        day.handleInputRows(None, revised + [change(f"k{i}", True, i, 2.0 + batch, 0)
                                             for i in range(500)], None)
        assert sum(s.calls for s in made) - before <= 5
    day.handleInputRows(None, [change("k499", False, 499, 7.0, 0)], None)
    prices, totals = (s.held for s in made)
    assert totals == (499, 0, (0, "k0", 7.0), (498, "k498", 7.0), 499) and len(prices) == 499
