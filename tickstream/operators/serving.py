"""The serving table read from its put history, and checks over it.

Each put writes some cells of one row key; a later put overrides earlier cells, and a cell
a later put omits keeps its earlier value. Reading the current version is one
aggregation per row key that takes, for each cell, the value of the latest put holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.config import PREVIEW_LIMIT, SNAPSHOT_LIMIT
from tickstream.functions.cells import ALL_CELLS
from tickstream.functions.epoch import millis_to_timestamp
from tickstream.functions.numbers import parse_decimal, parse_integer

CURRENT_COLUMNS = ["row_key"] + ALL_CELLS
SNAPSHOT_COLUMNS = ["row_key", "symbol", "window_end_ms", "event_time", "avg_price",
                    "trade_count", "min_price", "max_price", "price_range_pct", "anomaly",
                    "asset_name", "risk_tier"]


def put_cells(puts: DataFrame, names: list[str]) -> DataFrame:
    """``puts`` with the named cells as text columns: row_key, put_ts, one column per cell, NULL
    where the put has none. The family before a cell's name does not matter."""
    # Families are cut off once per put; the generator of one row keeps it that way.
    named = F.transform(F.map_entries("cells"), lambda e: F.struct(
        F.regexp_replace(e["key"], "^[^:]*:", "").alias("name"), e["value"].alias("value")))
    entries = puts.select("row_key", "put_ts", F.explode(F.array(named)).alias("entries"))
    cell = lambda q: F.get(F.filter("entries", lambda e: e["name"] == q), F.lit(0))["value"]
    return entries.select("row_key", "put_ts", *[cell(q).alias(q) for q in names])


def serving_current(puts: DataFrame) -> DataFrame:
    """Current version of every row key: row_key plus one text column per cell.

    For each cell, the value comes from the put with the greatest ``put_ts`` holding it.
    One shuffle on row_key, with partial aggregation before it; repeated identical puts
    change nothing. An empty history gives no rows.
    """
    cells = put_cells(puts, ALL_CELLS)
    latest = [F.max_by(q, F.when(F.col(q).isNotNull(), F.col("put_ts"))).alias(q)
              for q in ALL_CELLS]
    return cells.groupBy("row_key").agg(*latest).select(*CURRENT_COLUMNS)


def compact_puts(puts: DataFrame) -> DataFrame:
    """One current put per row key: row_key, put_ts (the key's latest), cells.

    Each qualified cell name (family kept) takes the value of the latest put holding it.
    Cells are first reduced per (row_key, cell), which bounds every group by the key's
    number of cell names, however often the key was revised.
    """
    exploded = puts.select("row_key", "put_ts", F.explode_outer("cells").alias("name", "value"))
    per_cell = (exploded.groupBy("row_key", "name")
                .agg(F.max_by("value", "put_ts").alias("value"),
                     F.max("put_ts").alias("put_ts")))
    return cells_by_key(per_cell)


def cells_by_key(per_cell: DataFrame) -> DataFrame:
    """One put per row key from one row per cell (row_key, name, value, put_ts). A NULL name
    stands for a put without cells."""
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "value"))
    return (per_cell.groupBy("row_key")
            .agg(F.max("put_ts").alias("put_ts"),
                 F.map_from_entries(F.collect_list(entry)).alias("cells")))


def default_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with every cell of the serving table as a column. A table may lack some: its
    symbol is then ``UNKNOWN`` and everything else NULL, the time included."""
    missing = {c: F.lit("UNKNOWN" if c == "symbol" else None).cast("string")
               for c in ALL_CELLS if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def coerce_snapshot(current: DataFrame) -> DataFrame:
    """Coerce decoded rows for charts: window_end_ms as an integer after trimming, the
    window end as ``event_time``, avg_price as a double (NaN and Infinity accepted);
    NULL on failure. Other cells stay text. Columns may be absent, see ``default_columns``."""
    current = default_columns(current)
    end_ms = parse_integer(F.col("window_end_ms"))
    return current.select(
        "row_key", "symbol",
        end_ms.alias("window_end_ms"),
        millis_to_timestamp(end_ms).alias("event_time"),
        parse_decimal(F.col("avg_price")).alias("avg_price"),
        "trade_count", "min_price", "max_price", "price_range_pct", "anomaly",
        "asset_name", "risk_tier")


def key_bound(rows: DataFrame, limit: int, smallest: bool = False, key: str = "row_key"
              ) -> str | None:
    """The last of the ``limit`` greatest keys (or smallest ones), in UTF-8 byte order; the
    last of all if there are fewer, and None without any.

    Only the key column is read and nothing is shuffled. A key may have any number of rows: a
    few thousand keys are looked at, then those beyond the last one found, until enough differ.
    """
    keys, found = rows.select(key).where(F.col(key).isNotNull()), []
    while len(found) < limit:
        beyond = keys
        if found:
            beyond = keys.where(F.col(key) > found[-1] if smallest else F.col(key) < found[-1])
        order = F.asc(key) if smallest else F.desc(key)
        more = {r[0] for r in beyond.orderBy(order).limit(4 * limit).collect()}
        if not more:
            break
        found += sorted(more, reverse=not smallest)
    return found[:limit][-1] if found else None


def rows_up_to(rows: DataFrame, limit: int, smallest: bool = False, key: str = "row_key"
               ) -> DataFrame:
    """All rows of the ``limit`` greatest keys, or smallest ones.

    The bound is a constant in the plan, so Parquet skips the files and row groups without
    such keys: in a table sorted by key, all but the last."""
    bound = key_bound(rows, limit, smallest, key)
    return rows.where(F.col(key) <= bound if smallest else F.col(key) >= bound)


def reverse_key_scan(current: DataFrame, limit: int = SNAPSHOT_LIMIT) -> DataFrame:
    """The ``limit`` greatest row keys (UTF-8 byte order), as a reverse table scan
    returns them. Spark keeps a top-``limit`` per partition and merges those."""
    return current.orderBy(F.desc("row_key")).limit(limit)


def serving_snapshot(current: DataFrame, limit: int = SNAPSHOT_LIMIT) -> DataFrame:
    """The dashboard's snapshot: the ``limit`` greatest row keys, coerced for charts."""
    return coerce_snapshot(reverse_key_scan(current, limit))


def preview_rows(current: DataFrame, limit: int = PREVIEW_LIMIT) -> DataFrame:
    """The ``limit`` smallest row keys with every cell as stored text."""
    return current.orderBy("row_key").limit(limit).select(*CURRENT_COLUMNS)


AUDIT_PROBLEMS = ["no_symbol", "symbol_mismatch", "bad_end", "bad_avg", "bad_count", "bad_flag"]


def serving_table_audit(current: DataFrame) -> DataFrame:
    """Current rows whose cells are missing, unparseable or disagree with their key:
    one row per (row_key, problem)."""
    has_hash = F.instr("row_key", "#") > 0
    key_symbol = F.when(has_hash, F.regexp_extract("row_key", r"^(.*)#[^#]*$", 1))
    key_end = F.when(has_hash, parse_integer(F.substring_index("row_key", "#", -1)))
    end = parse_integer(F.col("window_end_ms"))
    avg = parse_decimal(F.col("avg_price"))
    count = parse_integer(F.col("trade_count"))
    checks = {
        "no_symbol": F.col("symbol").isNull(),
        "symbol_mismatch": F.col("symbol").isNotNull()
        & ~F.coalesce(F.col("symbol") == key_symbol, F.lit(False)),
        "bad_end": ~F.coalesce(end == key_end, F.lit(False)),
        "bad_avg": F.isnull(avg) | F.isnan(avg) | (F.abs(avg) == F.lit(float("inf"))),
        "bad_count": ~F.coalesce(count > 0, F.lit(False)),
        "bad_flag": ~F.coalesce(F.col("anomaly").isin("true", "false"), F.lit(False)),
    }
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]),
                        lambda p: p.isNotNull())
    return current.select("row_key", F.explode(problems).alias("problem"))


def serving_symbol_summary(current: DataFrame) -> DataFrame:
    """Per symbol cell value (rows without one form a NULL group): windows, anomalies
    (anomaly cell exactly 'true'), first_end_ms and last_end_ms among parseable ends."""
    end = parse_integer(F.col("window_end_ms"))
    return (current.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("anomaly") == F.lit("true")).alias("anomalies"),
                 F.min(end).alias("first_end_ms"),
                 F.max(end).alias("last_end_ms")))


def typed_snapshot(current: DataFrame) -> DataFrame:
    """Snapshot columns from a typed serving table (window metrics per row key): the
    window end as ``event_time``; cells other than the chart columns as text. Columns may be
    absent, see ``default_columns``."""
    current = default_columns(current)
    as_text = ["trade_count", "min_price", "max_price", "price_range_pct", "anomaly",
               "asset_name", "risk_tier"]
    end_ms = F.col("window_end_ms").cast("bigint")
    return current.select(
        "row_key", "symbol", end_ms.alias("window_end_ms"),
        millis_to_timestamp(end_ms).alias("event_time"),
        F.col("avg_price").cast("double").alias("avg_price"),
        *[F.col(c).cast("string").alias(c) for c in as_text])
