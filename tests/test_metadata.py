"""The asset dimension, its checks and the producer's subscription list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickstream.operators.enrich import enrich
from tickstream.operators.metadata import (load_metadata, metadata_duplicates,
                                           subscription_url, symbol_universe,
                                           unmatched_symbols)

LINES_SCHEMA = "symbol string, asset_name string, category string, risk_tier string, line_no long"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture()
def asset_list(spark):
    # Made-up asset list: a blank tier, a padded symbol, a repeated symbol, a copied
    # line, a blank line and a case variant.
    return lines(spark, [
        ("BBB", "Beta", "Utility", None, 2),
        ("AAA", "Alpha", "Base", "Medium", 3),
        ("ZZZ", "Zeta", "Base", "High", 4),
        (" DDD\t", "Delta", "Base", "Low", 5),
        ("EEE", "Eps", "Base", "Low", 6),
        ("EEE", "Eps 2", "Base", "High", 7),
        ("FFF", "Phi", None, "Low", 8),
        ("FFF", "Phi", None, "Low", 8),
        (None, None, None, None, 9),
        ("aaa", "alpha", "Base", "low", 10),
        ("007", "Bond", "Spy", "High", 11),
    ])


def test_load_metadata_rejects_ambiguous_and_keeps_text(asset_list):
    dim = load_metadata(asset_list)
    got = {r.symbol: (r.asset_name, r.risk_tier) for r in dim.table.collect()}
    assert "EEE" not in got
    assert got["FFF"] == ("Phi", "Low")
    assert got["BBB"] == ("Beta", None)
    assert got[" DDD\t"] == ("Delta", "Low")
    assert got["007"] == ("Bond", "High")
    assert "aaa" in got and "AAA" in got
    assert dim.rows == len(got) == 7
    assert [r.symbol for r in dim.ambiguous.collect()] == ["EEE"]


def test_enrich_left_join(spark, asset_list):
    dim = load_metadata(asset_list)
    metrics = spark.createDataFrame(
        [("AAA#1", "AAA"), ("BBB#1", "BBB"), ("CCC#1", "CCC"), ("EEE#1", "EEE")],
        "row_key string, symbol string")
    for c, t in [("window_end_ms", "bigint"), ("avg_price", "double"), ("min_price", "double"),
                 ("max_price", "double"), ("trade_count", "bigint"),
                 ("price_range_pct", "double"), ("anomaly", "boolean")]:
        metrics = metrics.withColumn(c, F.lit(None).cast(t))
    got = {r.symbol: (r.asset_name, r.risk_tier) for r in enrich(metrics, dim.table, dim.bytes).collect()}
    assert got == {"AAA": ("Alpha", "Medium"), "BBB": ("Beta", None), "CCC": (None, None),
                   "EEE": (None, None)}
    assert "asset_name" not in enrich(metrics, None).columns


def test_metadata_duplicates(asset_list):
    rows = metadata_duplicates(asset_list).collect()
    assert [(r.symbol, r.lines, list(r.line_nos), r.differing) for r in rows] == [
        ("EEE", 2, [6, 7], True)]


def test_symbol_universe_and_url(spark, asset_list):
    uni = symbol_universe(asset_list).orderBy("position").collect()
    assert [r.symbol for r in uni] == ["BBB", "AAA", "ZZZ", "DDD", "EEE", "FFF", "aaa", "007"]
    assert [r.position for r in uni] == list(range(1, 9))
    url = subscription_url(symbol_universe(asset_list), "wss://x/stream?streams=").first()
    assert url.url == ("wss://x/stream?streams=bbb@trade/aaa@trade/zzz@trade/ddd@trade/"
                       "eee@trade/fff@trade/aaa@trade/007@trade")
    assert url.symbols == 8


def test_empty_universe_is_an_error(spark):
    with pytest.raises(ValueError):
        symbol_universe(lines(spark, [("  ", "x", "y", "z", 2), (None, None, None, None, 3)]))


def test_unmatched_symbols(spark, asset_list):
    trades = spark.createDataFrame(
        [("AAA",), ("DDD",), ("DDD",), ("ddd ",), ("QQQ",), ("EEE",)], "symbol string")
    got = {r.symbol: (r.trades, r.listed_as)
           for r in unmatched_symbols(trades, load_metadata(asset_list), asset_list).collect()}
    assert got == {"DDD": (2, " DDD\t"), "ddd ": (1, " DDD\t"), "QQQ": (1, None),
                   "EEE": (1, "EEE")}


def test_dimension_is_broadcast_only_within_its_measured_size(spark, asset_list):
    dim = load_metadata(asset_list)
    assert 0 < dim.bytes < 10_000
    metrics = spark.createDataFrame([("AAA#1", "AAA")], "row_key string, symbol string")
    for c, t in [("window_end_ms", "bigint"), ("avg_price", "double"), ("min_price", "double"),
                 ("max_price", "double"), ("trade_count", "bigint"),
                 ("price_range_pct", "double"), ("anomaly", "boolean")]:
        metrics = metrics.withColumn(c, F.lit(None).cast(t))
    small = enrich(metrics, dim.table, dim.bytes)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    unknown = enrich(metrics, dim.table, None)
    assert unknown.count() == 1


def test_read_asset_csv_keeps_text_and_file_order(spark, workdir):
    from tickstream.sources.tables import read_asset_csv
    path = f"{workdir}/assets.csv"
    with open(path, "w", encoding="utf-8") as f:
        # Made-up asset list with a numeric-looking symbol and a quoted comma.
        f.write("symbol,asset_name,category,risk_tier\n"
                "BBB,Beta,Utility,\n"
                "007,\"Bond, James\",Spy,High\n"
                "AAA,Alpha,Base,Medium\n")
    rows = read_asset_csv(spark, path).orderBy("line_no").collect()
    assert [r.symbol for r in rows] == ["BBB", "007", "AAA"]
    assert rows[1].asset_name == "Bond, James"
    assert rows[0].risk_tier is None
    uni = symbol_universe(read_asset_csv(spark, path)).orderBy("position").collect()
    assert [r.symbol for r in uni] == ["BBB", "007", "AAA"]


def test_every_ambiguous_symbol_is_reported(spark):
    lines = spark.range(3000).selectExpr(
        "concat('S', id % 1500) AS symbol", "'n' AS asset_name", "'c' AS category",
        "'Low' AS risk_tier", "id AS line_no")
    dim = load_metadata(lines)
    assert dim.rows == 0 and dim.ambiguous.count() == 1500
