"""Running DuckDB SQL over the test tables and comparing its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["trade_records", "feed_frames", "asset_metadata", "metric_puts"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    """Comparable form: timestamps as UTC epoch microseconds, decimals as floats,
    bytes as text, lists as tuples."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8")
    if isinstance(v, list):
        return tuple(normalize(x) for x in v)
    return v


def as_dicts(cols, rows):
    return [{c: normalize(v) for c, v in zip(cols, r)} for r in rows]


def multiset(rows):
    """Rows as a sorted list, for comparing results that have no key."""
    return sorted(tuple((c, repr(r[c])) for c in sorted(r)) for r in rows)
