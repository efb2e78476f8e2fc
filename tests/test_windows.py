"""Sliding-window aggregation, range percentage and anomaly flag."""

from __future__ import annotations

import math

import pytest

from tickstream.config import DEFAULT_METRICS, MetricsConfig
from tickstream.operators.trades import clean_trades
from tickstream.operators.windows import window_metrics

from tests.helpers import T0, records, trade_json


def one_window(spark, prices, threshold):
    # All trades at t=31 s: the window ending at 40 s holds exactly these.
    df = clean_trades(records(spark, [trade_json(31, p) for p in prices]))
    cfg = DEFAULT_METRICS.with_(threshold_pct=threshold)
    rows = window_metrics(df, cfg).where(f"window_end_ms = {T0 + 40_000}").collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("prices,threshold,avg,rng,anomaly", [
    ([100], 0.3, 100.0, 0.0, False),
    ([0, 0], 0.3, 0.0, 0.0, False),
    ([99, 100, 101], 0.3, 100.0, 2.0, True),
    ([75, 125], 50, 100.0, 50.0, False),
    (["1", "NaN"], 0.3, float("nan"), float("nan"), True),
])
def test_one_window(spark, prices, threshold, avg, rng, anomaly):
    r = one_window(spark, prices, threshold)
    if math.isnan(avg):
        assert math.isnan(r.avg_price) and math.isnan(r.price_range_pct)
        assert math.isnan(r.max_price) and r.min_price == 1.0
    else:
        assert r.avg_price == pytest.approx(avg)
        assert r.price_range_pct == pytest.approx(rng)
    assert r.anomaly is anomaly
    assert r.trade_count == len(prices)
    assert r.row_key == f"AAA#{T0 + 40_000}"


def test_trade_on_a_boundary_belongs_to_the_later_windows(spark):
    df = clean_trades(records(spark, [trade_json(30, 5)]))
    ends = sorted(r.window_end_ms - T0 for r in window_metrics(df).collect())
    assert ends == [40_000, 50_000, 60_000]


def test_every_trade_counts_in_three_windows_and_repeats_count(spark):
    values = [trade_json(t, 10 + t) for t in (0.5, 7, 7, 19.999, 65)]
    df = clean_trades(records(spark, values))
    m = window_metrics(df)
    assert m.agg({"trade_count": "sum"}).first()[0] == 3 * len(values)
    assert m.select("row_key").distinct().count() == m.count()


def test_tumbling_windows_count_each_trade_once(spark):
    values = [trade_json(t, 1) for t in (0, 59.999, 60, 61, 3600)]
    cfg = MetricsConfig(duration_ms=60_000, slide_ms=60_000)
    m = window_metrics(clean_trades(records(spark, values)), cfg)
    got = {r.window_end_ms - T0: r.trade_count for r in m.collect()}
    assert got == {60_000: 2, 120_000: 2, 3_660_000: 1}


def test_slide_longer_than_duration_is_rejected():
    with pytest.raises(ValueError):
        MetricsConfig(duration_ms=10_000, slide_ms=30_000)


@pytest.mark.parametrize("duration_ms,slide_ms", [(30_000, 10_000), (25_000, 10_000),
                                                  (60_000, 60_000), (10_800_000, 3_600_000)])
def test_slot_partials_equal_native_windows(spark, duration_ms, slide_ms):
    from tickstream.operators.windows import finish_metrics, window_aggregates
    import random
    rng = random.Random(7)
    values = [trade_json(rng.uniform(-50, 20_000), rng.choice([1, 2.5, 99.99, 1e-6, 7e5]),
                         symbol=rng.choice("AB")) for _ in range(400)]
    values += [trade_json(12, "NaN"), trade_json(40_000, "Infinity", symbol="C")]
    trades = clean_trades(records(spark, values))
    cfg = MetricsConfig(duration_ms=duration_ms, slide_ms=slide_ms)
    native = finish_metrics(window_aggregates(trades, cfg), cfg.threshold_pct)
    slots = window_metrics(trades, cfg)
    a = {r.row_key: r for r in native.collect()}
    b = {r.row_key: r for r in slots.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("avg_price", "min_price", "max_price", "price_range_pct"):
            x, y = getattr(a[k], c), getattr(b[k], c)
            assert (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, rel=1e-12)
        assert (a[k].trade_count, a[k].anomaly) == (b[k].trade_count, b[k].anomaly)
