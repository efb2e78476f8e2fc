"""DuckDB SQL stating what the trade and window-metrics jobs compute, over the landed
tables registered as views under their names. Used as an independent check of the Spark
jobs; each constant is named for what it computes."""

from __future__ import annotations

# Decoded trade fields and validity of every landed record.
_DECODED = r"""
decoded AS (
  SELECT r.topic, r."partition" AS part, r."offset" AS off, r."timestamp" AS arrival, d.*
  FROM trade_records r,
  LATERAL (SELECT
      decode(r.value) AS txt,
      CASE WHEN json_valid(decode(r.value)) THEN json_type(decode(r.value)) = 'OBJECT'
           ELSE false END AS is_obj) d
),
fields AS (
  SELECT *,
    json_extract_string(obj, '$.e') AS e,
    CASE WHEN json_type(obj, '$.E') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.E') AS BIGINT) END AS e_ms,
    CASE WHEN json_type(obj, '$.s') <> 'NULL' THEN json_extract_string(obj, '$.s') END AS s,
    regexp_replace(json_extract_string(obj, '$.p'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      AS p_txt,
    regexp_replace(json_extract_string(obj, '$.q'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
      AS q_txt
  FROM (SELECT *, CASE WHEN is_obj THEN txt END AS obj FROM decoded)
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p_txt, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
         THEN TRY_CAST(p_txt AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(q_txt, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
         THEN TRY_CAST(q_txt AS DOUBLE) END AS qty,
    e_ms BETWEEN -62135596800000 AND 253402300799999 AS time_ok
  FROM fields
),
checked AS (
  SELECT *, coalesce(is_obj AND e = 'trade' AND s IS NOT NULL AND price >= 0 AND time_ok,
                     false) AS ok
  FROM typed
),
valid AS (
  SELECT part, off, arrival, e AS event_type, e_ms AS event_ms, s AS symbol, price, qty,
         make_timestamp(e_ms * 1000) AS event_time
  FROM checked WHERE ok
)"""

# The asset dimension: one row per symbol listed on exactly one line.
_METADATA = r"""
lines AS (SELECT DISTINCT ON (line_no) * FROM asset_metadata),
meta AS (
  SELECT symbol, any_value(asset_name) AS asset_name, any_value(risk_tier) AS risk_tier
  FROM lines WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) = 1
)"""


def _windows(duration_ms: int, slide_ms: int, threshold: float) -> str:
    n = duration_ms // slide_ms
    return rf"""
win AS (
  SELECT symbol, (CAST(floor(event_ms / {slide_ms}) AS BIGINT) + 1 + k) * {slide_ms}
         AS window_end_ms, price
  FROM valid, range({n}) r(k)
),
agg AS (
  SELECT symbol, window_end_ms, avg(price) AS avg_price, min(price) AS min_price,
         max(price) AS max_price, count(*) AS trade_count
  FROM win GROUP BY symbol, window_end_ms
),
metrics AS (
  SELECT symbol || '#' || CAST(window_end_ms AS VARCHAR) AS row_key, symbol, window_end_ms,
         avg_price, min_price, max_price, trade_count,
         CASE WHEN avg_price > 0 THEN (max_price - min_price) / avg_price * 100.0 ELSE 0.0 END
           AS price_range_pct
  FROM agg
),
flagged AS (SELECT *, price_range_pct > {threshold} AS anomaly FROM metrics),
enriched AS (
  SELECT f.*, m.asset_name, m.risk_tier FROM flagged f LEFT JOIN meta m USING (symbol)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


VALID_TRADES_SQL = _with(_DECODED) + """
SELECT event_type, event_ms, symbol, price, qty, event_time FROM valid"""

TRADE_REJECTS_SQL = _with(_DECODED) + """
SELECT part AS "partition", off AS "offset", CASE
    WHEN txt IS NULL THEN 'null_value'
    WHEN NOT is_obj THEN 'not_object'
    WHEN e IS NULL OR e <> 'trade' THEN 'not_trade'
    WHEN s IS NULL THEN 'no_symbol'
    WHEN price IS NULL OR NOT price >= 0 THEN 'bad_price'
    ELSE 'bad_time' END AS reason,
  txt AS value
FROM checked WHERE NOT ok"""

ASSET_DIMENSION_SQL = _with(_METADATA) + " SELECT symbol, asset_name, risk_tier FROM meta"

_COLS = ("row_key, symbol, window_end_ms, avg_price, min_price, max_price, trade_count, "
         "price_range_pct, anomaly")

ENRICHED_WINDOW_METRICS_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + f"""
SELECT {_COLS}, asset_name, risk_tier FROM enriched"""

WINDOW_METRICS_UNENRICHED_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + f"""
SELECT {_COLS} FROM flagged"""

HOURLY_WINDOW_METRICS_SQL = _with(_DECODED, _METADATA, _windows(10_800_000, 3_600_000, 0.3)
                                  ) + f" SELECT {_COLS}, asset_name, risk_tier FROM enriched"

MINUTE_WINDOW_METRICS_SQL = _with(_DECODED, _METADATA, _windows(60_000, 60_000, 0.3)
                                  ) + f" SELECT {_COLS}, asset_name, risk_tier FROM enriched"

ANOMALOUS_WINDOWS_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + f"""
SELECT {_COLS}, asset_name, risk_tier FROM enriched WHERE anomaly"""

DAILY_ANOMALY_SUMMARY_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + """
SELECT symbol, CAST(make_timestamp(window_end_ms * 1000) AS DATE) AS day,
       count(*) AS windows, count(*) FILTER (WHERE anomaly) AS anomalies,
       count(*) FILTER (WHERE anomaly) / count(*) AS anomaly_rate,
       max(price_range_pct) AS max_range_pct
FROM enriched GROUP BY ALL"""

ANOMALIES_BY_RISK_TIER_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + """
SELECT risk_tier, CAST(make_timestamp(window_end_ms * 1000) AS DATE) AS day,
       count(*) AS windows, count(*) FILTER (WHERE anomaly) AS anomalies,
       count(DISTINCT symbol) AS symbols
FROM enriched GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + """
SELECT symbol, t.threshold, count(*) AS windows,
       count(*) FILTER (WHERE price_range_pct > t.threshold) AS flagged
FROM flagged, (VALUES (0.1), (0.3), (0.5), (1.0), (2.0)) t(threshold)
GROUP BY ALL"""

ANOMALY_STREAKS_SQL = _with(_DECODED, _METADATA, _windows(30_000, 10_000, 0.3)) + """,
a AS (SELECT symbol, window_end_ms, price_range_pct FROM flagged WHERE anomaly),
g AS (SELECT *, window_end_ms - 10000 * row_number() OVER (PARTITION BY symbol
        ORDER BY window_end_ms) AS grp FROM a)
SELECT symbol, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS windows, max(price_range_pct) AS max_range_pct
FROM g GROUP BY symbol, grp HAVING count(*) >= 2"""

SYMBOL_DAILY_ACTIVITY_SQL = _with(_DECODED) + """
SELECT symbol, CAST(event_time AS DATE) AS day, count(*) AS trades,
       min(event_time) AS first_trade, max(event_time) AS last_trade,
       min(price) AS low_price, max(price) AS high_price
FROM valid GROUP BY ALL"""

_LAG = "(floor((epoch_us(arrival) - event_ms * 1000) / 1000.0))::BIGINT"

LATE_ARRIVALS_SQL = _with(_DECODED) + f"""
SELECT symbol, count(*) AS valid_trades, count(*) FILTER (WHERE {_LAG} > 120000) AS late_trades,
       max({_LAG}) AS max_lag_ms
FROM valid GROUP BY symbol"""

ARRIVAL_THROUGHPUT_SQL = _with(_DECODED) + f"""
SELECT make_timestamp(epoch_us(arrival) - epoch_us(arrival) % 60000000) AS minute,
       count(*) AS records, count(*) FILTER (WHERE ok) AS valid_trades,
       count(*) FILTER (WHERE ok AND {_LAG.replace("event_ms", "e_ms")} > 120000) AS late_trades
FROM checked GROUP BY 1"""

TOP_TRADED_SYMBOLS_SQL = _with(_DECODED) + """
SELECT symbol, count(*) AS est_trades FROM valid GROUP BY symbol
ORDER BY est_trades DESC, symbol LIMIT 10"""

DISTINCT_SYMBOLS_SQL = _with(_DECODED) + """
SELECT count(DISTINCT symbol) AS symbols, count(*) AS exact_trades FROM valid"""

PARTITION_SKEW_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS keys,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM trade_records GROUP BY ALL"""

REDELIVERY_SQL = """
WITH per_value AS (
  SELECT decode(key) AS record_key, value, count(*) AS n
  FROM trade_records WHERE value IS NOT NULL GROUP BY ALL)
SELECT record_key, sum(n)::BIGINT AS records, count(*) AS distinct_values,
       (sum(n) - count(*))::BIGINT AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS copied_values
FROM per_value GROUP BY record_key"""

METADATA_DUPLICATES_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_no) * FROM asset_metadata WHERE symbol IS NOT NULL)
SELECT symbol, count(*) AS lines, list_sort(list(line_no)) AS line_nos,
       count(DISTINCT (asset_name, category, risk_tier)) > 1 AS differing
FROM lines GROUP BY symbol HAVING count(*) >= 2"""

SYMBOL_UNIVERSE_SQL = r"""
WITH s AS (
  SELECT regexp_replace(symbol, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol, line_no
  FROM asset_metadata),
f AS (SELECT symbol, min(line_no) AS first_line_no FROM s
      WHERE symbol IS NOT NULL AND length(symbol) > 0 GROUP BY symbol)
SELECT symbol, CAST(row_number() OVER (ORDER BY first_line_no, symbol) AS INTEGER) AS position,
       first_line_no
FROM f"""

UNMATCHED_SYMBOLS_SQL = _with(_DECODED, _METADATA) + r""",
counts AS (SELECT symbol, count(*) AS trades FROM valid GROUP BY symbol),
spell AS (
  SELECT upper(regexp_replace(symbol, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS norm,
         min(symbol) AS listed_as
  FROM asset_metadata WHERE symbol IS NOT NULL GROUP BY 1)
SELECT c.symbol, c.trades, sp.listed_as
FROM counts c
LEFT JOIN spell sp ON upper(regexp_replace(c.symbol, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = sp.norm
WHERE c.symbol NOT IN (SELECT symbol FROM meta)"""

_ARCHIVE = _DECODED + """,
copies AS (
  SELECT *, count(*) OVER (PARTITION BY txt) AS copies,
         row_number() OVER (PARTITION BY txt ORDER BY arrival, topic, part, off) AS n
  FROM checked WHERE ok),
archive AS (
  SELECT topic, part AS "partition", off AS "offset", arrival AS first_arrival, copies,
         CAST(make_timestamp(e_ms * 1000) AS DATE) AS day, e_ms AS event_ms, s AS symbol,
         price, qty, make_timestamp(e_ms * 1000) AS event_time
  FROM copies WHERE n = 1)"""

TRADE_ARCHIVE_SQL = "WITH " + _ARCHIVE + " SELECT * FROM archive"

PRICE_CANDLES_SQL = "WITH " + _ARCHIVE + """,
spans AS (SELECT * FROM (VALUES ('1m', 'minute'), ('1h', 'hour'), ('1d', 'day')) v(span, unit)),
trades AS (
  SELECT span, symbol, CAST(date_trunc(unit, event_time) AS TIMESTAMP) AS start, price,
         CASE WHEN isfinite(qty) AND qty > 0 THEN qty END AS traded,
         row(event_ms, first_arrival, topic, "partition", "offset") AS place
  FROM archive, spans WHERE isfinite(price))
SELECT span, symbol, start, arg_min(price, place) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, place) AS close, count(*) AS trades,
       coalesce(sum(traded), 0) AS volume, sum(price * traded) / sum(traded) AS vwap
FROM trades GROUP BY span, symbol, start"""

# Entries of the dashboard's views over the serving table of the whole log.
DASHBOARD_ENTRIES_SQL = f"""
WITH stored AS ({ENRICHED_WINDOW_METRICS_SQL}),
price AS (
  SELECT symbol, make_timestamp(window_end_ms * 1000) AS event_time, avg_price AS value,
         first_value(avg_price) OVER (PARTITION BY symbol ORDER BY window_end_ms) AS base
  FROM stored WHERE NOT isnan(avg_price)),
top AS (SELECT symbol, count(*) AS n FROM stored GROUP BY symbol ORDER BY n DESC, symbol LIMIT 5)
SELECT 'price' AS view, symbol, event_time, value, base FROM price
UNION ALL
SELECT 'health', NULL, coalesce((SELECT max(event_time) FROM price),
                                (SELECT max("timestamp") AT TIME ZONE 'UTC' FROM trade_records)),
       (SELECT count(DISTINCT symbol) FROM stored), NULL
UNION ALL
SELECT 'distribution', symbol, NULL, trunc(n / (SELECT count(*) FROM stored) * 100.0), NULL
FROM top"""
