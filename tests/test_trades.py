"""Decoding and validation of trade-log records, with ANSI mode on."""

from __future__ import annotations

import math

from tickstream.operators.trades import clean_trades, trade_rejects

from tests.helpers import records

# Made-up trade values covering each validation rule.
CASES = [
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1.5","q":"2","t":9}', 1.5, None),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":1.5,"q":"x"}', 1.5, None),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"0"}', 0.0, None),
    ('{"e":"trade","E":1704067201000,"s":"","p":" 1e3 "}', 1000.0, None),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"NaN"}', float("nan"), None),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"Infinity"}', float("inf"), None),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"-1"}', None, "bad_price"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"abc"}', None, "bad_price"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":""}', None, "bad_price"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1d"}', None, "bad_price"),
    ('{"e":"trade","E":1704067201000,"s":"AAA"}', None, "bad_price"),
    ('{"e":"trade","E":"1704067201000","s":"AAA","p":"1"}', None, "bad_time"),
    ('{"e":"trade","E":1704067201000.5,"s":"AAA","p":"1"}', None, "bad_time"),
    ('{"e":"trade","E":1704067201000000,"s":"AAA","p":"1"}', None, "bad_time"),
    ('{"e":"trade","s":"AAA","p":"1"}', None, "bad_time"),
    ('{"e":"trade","E":1704067201000,"p":"1"}', None, "no_symbol"),
    ('{"e":"trade","E":1704067201000,"s":null,"p":"1"}', None, "no_symbol"),
    ('{"e":"TRADE","E":1704067201000,"s":"AAA","p":"1"}', None, "not_trade"),
    ('{"E":1704067201000,"s":"AAA","p":"1"}', None, "not_trade"),
    ('{"E":"1704067201000"}', None, "not_trade"),
    ('{"e":"tr', None, "not_object"),
    ('[{"e":"trade","E":1704067201000,"s":"AAA","p":"1"}]', None, "not_object"),
    ('plain words', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"} more', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"}{"e":"trade"}', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"}} more', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"},{}', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"},"x":1', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1"}],[{}', None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":"AAA","p":"1","whole":1}', 1.0, None),
    ('17', None, "not_object"),
    ("{'e':'trade','E':1704067201000,'s':'AAA','p':'1'}", None, "not_object"),
    ('{"e":"trade","E":1704067201000,"s":true,"p":"1"}', None, "no_symbol"),
    ('{"e":"trade","E":1704067201000,"s":{"a":1},"p":"1"}', None, "no_symbol"),
    ('{"e":"trade","E":1704067201000,"s":["A"],"p":"1"}', None, "no_symbol"),
    ('{"e":"trade","E":1704067201000,"s":"true","p":"1"}', 1.0, None),
    (' {"e":"trade","E":1704067201000,"s":7,"p":"1"} \n', 1.0, None),
    ('{"e":"x","e":"trade","E":1704067201000,"s":"AAA","p":"1"}', 1.0, None),
    ('', None, "not_object"),
    (None, None, "null_value"),
]


def test_clean_trades_keeps_exactly_the_valid_records(spark):
    df = records(spark, [c[0] for c in CASES])
    got = clean_trades(df, keep=["offset"]).collect()
    by_offset = {r.offset: r for r in got}
    for i, (_, price, reason) in enumerate(CASES):
        if reason is None:
            assert i in by_offset, CASES[i]
            p = by_offset[i].price
            assert (math.isnan(p) and math.isnan(price)) or p == price
        else:
            assert i not in by_offset, CASES[i]


def test_clean_trades_types_and_quantity(spark):
    df = records(spark, [CASES[0][0], CASES[1][0]])
    rows = clean_trades(df).collect()
    assert [r.qty for r in rows] == [2.0, None]
    assert rows[0].event_ms == 1704067201000
    assert rows[0].event_time.year == 2024
    assert rows[0].event_type == "trade"


def test_trade_rejects_give_first_reason_and_cover_every_row(spark):
    df = records(spark, [c[0] for c in CASES])
    rejects = {r.offset: r for r in trade_rejects(df).collect()}
    for i, (value, _, reason) in enumerate(CASES):
        if reason is None:
            assert i not in rejects
        else:
            assert rejects[i].reason == reason, (value, rejects[i].reason)
            assert rejects[i].value == value
    kept = clean_trades(df).count()
    assert kept + len(rejects) == len(CASES)


def test_e_and_upper_e_are_distinct_fields(spark):
    df = records(spark, ['{"E":"trade","e":"x","s":"AAA","p":"1"}'])
    assert clean_trades(df).count() == 0


def test_json_is_parsed_once(spark):
    plan = clean_trades(records(spark, [CASES[0][0]]))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("from_json") == 1
    assert plan.toString().count("get_json_object") == 1


def test_numeric_symbols_keep_their_text(spark):
    values = ['{"e":"trade","E":1,"x":{"s":2.0},"s": %s,"p":"1"}' % s
              for s in ("7.50", "1e3", "12", '"007"', '"7.50"', '"1INCH"')]
    assert [r.symbol for r in clean_trades(records(spark, values)).collect()] == [
        "7.50", "1e3", "12", "007", "7.50", "1INCH"]
