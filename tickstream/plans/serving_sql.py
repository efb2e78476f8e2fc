"""DuckDB SQL stating what the serving-table jobs compute, over ``metric_puts``. Used as
an independent check of the Spark jobs; each constant is named for what it computes."""

from __future__ import annotations

_CELLS = ["symbol", "window_end_ms", "avg_price", "trade_count", "min_price", "max_price",
          "price_range_pct", "anomaly", "asset_name", "risk_tier"]

_CURRENT = """
kv AS (SELECT row_key, put_ts, unnest(map_entries(cells)) AS e FROM metric_puts),
cell AS (
  SELECT row_key, regexp_replace(e.key, '^[^:]*:', '') AS q, arg_max(e.value, put_ts) AS v
  FROM kv GROUP BY ALL),
keys AS (SELECT DISTINCT row_key FROM metric_puts),
current AS (
  SELECT k.row_key, """ + ", ".join(
    f"max(v) FILTER (WHERE q = '{c}') AS {c}" for c in _CELLS) + """
  FROM keys k LEFT JOIN cell c USING (row_key) GROUP BY k.row_key),
now_t AS (SELECT epoch_us(max(put_ts)) AS now_us FROM metric_puts)"""

_INT = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _coerced(source: str, name: str) -> str:
    end = _INT.format(c="window_end_ms")
    avg = _INT.format(c="avg_price")
    return rf""",
{name} AS (
  SELECT row_key, symbol,
    CASE WHEN regexp_full_match({end}, '[+-]?[0-9]+') THEN TRY_CAST({end} AS BIGINT) END
      AS window_end_ms,
    CASE WHEN regexp_full_match({avg},
      '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
      THEN TRY_CAST({avg} AS DOUBLE) END AS avg_price,
    trade_count, min_price, max_price, price_range_pct, anomaly, asset_name, risk_tier
  FROM {source}),
{name}_t AS (
  SELECT *, window_end_ms * 1000 AS event_us, make_timestamp(window_end_ms * 1000) AS event_time
  FROM {name})"""


_TOP = ",\ntop AS (SELECT * FROM current ORDER BY row_key DESC LIMIT 500)"
_SNAPSHOT = "WITH " + _CURRENT + _TOP + _coerced("top", "snap")
_WHOLE = "WITH " + _CURRENT + _coerced("current", "snap")

SERVING_CURRENT_SQL = "WITH " + _CURRENT + " SELECT * FROM current"

PREVIEW_ROWS_SQL = "WITH " + _CURRENT + " SELECT * FROM current ORDER BY row_key LIMIT 5"

SERVING_SNAPSHOT_SQL = _SNAPSHOT + """
SELECT row_key, symbol, window_end_ms, event_time, avg_price, trade_count, min_price,
       max_price, price_range_pct, anomaly, asset_name, risk_tier FROM snap_t"""

SERVING_SYMBOL_SUMMARY_SQL = _WHOLE + """
SELECT symbol, count(*) AS windows, count(*) FILTER (WHERE anomaly = 'true') AS anomalies,
       min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms
FROM snap GROUP BY symbol"""

_CHART = "event_time IS NOT NULL AND avg_price IS NOT NULL AND NOT isnan(avg_price)"

_POINT = "(event_time, row_key)"

SYMBOL_BOARD_SQL = _WHOLE + f""",
prices AS (SELECT symbol, arg_min(avg_price, {_POINT}) AS first_price,
                  arg_max(avg_price, {_POINT}) AS latest_price, max(event_time) AS latest_event
           FROM snap_t WHERE {_CHART} GROUP BY symbol),
counts AS (SELECT symbol, count(*) AS windows, count(*) FILTER (WHERE anomaly = 'true') AS anomalies
           FROM snap WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, windows, anomalies, latest_event, latest_price, first_price,
       latest_price - first_price AS price_change
FROM counts LEFT JOIN prices USING (symbol)"""


def _trend(base: str, horizon: bool) -> str:
    cond = _CHART + (" AND event_us >= (SELECT now_us FROM now_t) - 120000000" if horizon else "")
    return base + f""",
kept AS (SELECT * FROM snap_t WHERE {cond})
SELECT event_time, symbol, arg_max(avg_price, row_key) AS avg_price
FROM kept GROUP BY event_time, symbol ORDER BY event_time, symbol"""


def _delta(base: str, horizon: bool) -> str:
    cond = _CHART + (" AND event_us >= (SELECT now_us FROM now_t) - 120000000" if horizon else "")
    return base + f""",
kept AS (SELECT * FROM snap_t WHERE {cond}),
base AS (SELECT symbol, arg_min(avg_price, (event_time, row_key)) AS base_price
         FROM kept GROUP BY symbol),
changed AS (SELECT k.*, k.avg_price - b.base_price AS price_change
            FROM kept k JOIN base b ON k.symbol IS NOT DISTINCT FROM b.symbol),
last AS (SELECT event_time, symbol, arg_max(price_change, row_key) AS price_change
         FROM changed GROUP BY event_time, symbol)
SELECT * FROM last WHERE NOT isnan(price_change) ORDER BY event_time, symbol"""


PRICE_TREND_SQL = _trend(_SNAPSHOT, True)
PRICE_DELTA_SQL = _delta(_SNAPSHOT, True)
PRICE_TREND_FULL_SQL = _trend(_WHOLE, False)
PRICE_DELTA_FULL_SQL = _delta(_WHOLE, False)


def _health(base: str) -> str:
    return base + f""",
s AS (
  SELECT max(event_us) FILTER (WHERE {_CHART}) AS latest_us,
         count(DISTINCT symbol) AS tracked_symbols, count(*) AS loaded_rows FROM snap_t),
h AS (SELECT now_us, coalesce(latest_us, now_us) AS latest_us, tracked_symbols, loaded_rows
      FROM s, now_t),
a AS (SELECT *, CAST(trunc((now_us - latest_us) / 1000000.0) AS BIGINT) AS age_s FROM h)
SELECT make_timestamp(now_us) AS now, make_timestamp(latest_us) AS latest_event, age_s,
       greatest(age_s, 0) AS age_shown_s,
       CASE WHEN age_s >= 0 THEN CAST(100 - least(age_s, 100) AS INTEGER) END AS freshness,
       tracked_symbols, loaded_rows, strftime(make_timestamp(now_us), '%H:%M:%S') AS refresh_clock
FROM a"""


HEALTH_STATUS_SQL = _health(_SNAPSHOT)
HEALTH_STATUS_FULL_SQL = _health(_WHOLE)


def _distribution(base: str) -> str:
    return base + """,
c AS (SELECT symbol, count(*) AS count FROM snap WHERE symbol IS NOT NULL GROUP BY symbol),
t AS (SELECT greatest(count(*), 1) AS total FROM snap),
ranked AS (SELECT * FROM c ORDER BY count DESC, symbol LIMIT 5)
SELECT symbol, count, CAST(trunc(count / total * 100.0) AS INTEGER) AS pct,
       greatest(CAST(trunc(count / total * 100.0) AS INTEGER), 6) AS bar_pct
FROM ranked, t"""


SYMBOL_DISTRIBUTION_SQL = _distribution(_SNAPSHOT)
SYMBOL_DISTRIBUTION_FULL_SQL = _distribution(_WHOLE)

SYMBOL_FRESHNESS_SQL = _WHOLE + f""",
l AS (SELECT symbol, max(event_us) AS latest_us FROM snap_t
      WHERE {_CHART} AND symbol IS NOT NULL GROUP BY symbol),
a AS (SELECT *, CAST(trunc(((SELECT now_us FROM now_t) - latest_us) / 1000000.0) AS BIGINT)
        AS age_s FROM l)
SELECT symbol, make_timestamp(latest_us) AS latest_event, age_s,
       CASE WHEN age_s >= 0 THEN CAST(100 - least(age_s, 100) AS INTEGER) END AS freshness
FROM a"""

# Cells that the asset list changes in stored rows.
CHANGED_METADATA_SQL = "WITH " + _CURRENT + """,
lines AS (SELECT DISTINCT ON (line_no) * FROM asset_metadata),
listed AS (
  SELECT symbol, any_value(asset_name) AS name, any_value(risk_tier) AS tier
  FROM lines WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) = 1),
changed AS (
  SELECT row_key, CASE WHEN name IS DISTINCT FROM asset_name THEN name END AS asset_name,
         CASE WHEN tier IS DISTINCT FROM risk_tier THEN tier END AS risk_tier
  FROM current JOIN listed USING (symbol))
SELECT * FROM changed WHERE asset_name IS NOT NULL OR risk_tier IS NOT NULL"""

# The whole price trend of the symbols drawn in the wide charts.
PRICE_CHART_POINTS_SQL = ("SELECT * FROM (" + PRICE_TREND_FULL_SQL + ") "
                          "WHERE symbol IN ('KORVXQ', 'ZELTXQ', 'MIRAXQ')")

LATEST_ROWS_TABLE_SQL = """
SELECT row_key AS "Row Key", symbol AS "Symbol", window_end_ms AS "Window End (ms)",
       event_time AS "Event Time (UTC)", avg_price AS "Avg Price", trade_count AS "Trade Count",
       min_price AS "Min Price", max_price AS "Max Price", price_range_pct AS "Price Range (%)",
       anomaly AS "Anomaly", asset_name AS "Asset Name", risk_tier AS "Risk Tier"
FROM (""" + SERVING_SNAPSHOT_SQL + ")"
