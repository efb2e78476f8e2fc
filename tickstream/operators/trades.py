"""Decode landed trade-log records and keep the valid trades.

A record's value is trade JSON with one-letter, case-sensitive fields: ``e`` (event type),
``E`` (event time, epoch ms), ``s`` (symbol), ``p`` (price) and ``q`` (quantity). The JSON is
parsed once with a fixed schema; the parsed struct is then cast positionally to distinct
descriptive names so nothing downstream depends on the session's case sensitivity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.epoch import millis_to_timestamp
from tickstream.functions.numbers import parse_decimal
from tickstream.functions.symbols import quote_numeric_symbols

# A value is parsed as the first of two array elements. Text after the value's own JSON breaks
# the array or gives it other elements, so a value is whole if the second one is the mark.
# ``e`` and ``E`` differ only in case.
WIRE_SCHEMA = "array<struct<e:string,E:bigint,s:string,p:string,q:string,whole:int>>"
DECODED_TYPE = ("array<struct<event_type:string,event_ms:bigint,symbol:string,"
                "price_text:string,qty_text:string,whole:int>>")
# A symbol that is no text, number or NULL. Quotes inside JSON strings are escaped.
_ODD_SYMBOL = r'"s"\s*:\s*(true|false|[\[{])'

TRADE_COLUMNS = ["event_type", "event_ms", "symbol", "price", "qty", "event_time"]

# Reasons a record is rejected, in the order they are checked.
REJECT_REASONS = ["null_value", "not_object", "not_trade", "no_symbol", "bad_price", "bad_time"]


def decode_json(text: Column) -> Column:
    """Parse trade JSON text into the decoded elements (see ``DECODED_TYPE``)."""
    wrapped = F.concat(F.lit("["), text, F.lit(',{"whole":1}]'))
    return F.from_json(wrapped, WIRE_SCHEMA, {"allowSingleQuotes": "false"}).cast(DECODED_TYPE)


def _symbol(text: Column, symbol: Column) -> Column:
    """``symbol``, with a number as it is written in the record; NULL if it is a boolean, an
    object or an array. Only symbols that look like one of these are looked up in the record
    again."""
    looks_odd = symbol.rlike(r"^(true$|false$|[\[{])")
    written = F.get_json_object(quote_numeric_symbols(text), "$.s")
    return (F.when(looks_odd, F.when(~text.rlike(_ODD_SYMBOL), symbol))
            .when(symbol.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), written).otherwise(symbol))


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record with the decoded wire fields, typed price, qty and event time.

    The parse and the symbol are materialised through a one-element generator so that
    Catalyst cannot copy them into each of the later validity filters.
    """
    text = F.col("value").cast("string")
    whole = lambda w: ((F.size(w) == 2) & F.get(w, F.lit(1))["whole"].isNotNull()
                       & F.get(w, F.lit(0)).isNotNull())
    decoded = lambda w: F.struct(
        whole(w).alias("is_object"), F.get(w, F.lit(0)).alias("trade"),
        _symbol(text, F.get(w, F.lit(0))["symbol"]).alias("symbol"))
    parsed = records.select(*keep, text.isNull().alias("value_is_null"),
                            F.inline(F.transform(F.array(decode_json(text)), decoded)))
    trade = F.col("trade")
    return parsed.select(
        *keep, "value_is_null", "is_object", trade["event_type"].alias("event_type"),
        trade["event_ms"].alias("event_ms"), "symbol",
        trade["price_text"].alias("price_text"), trade["qty_text"].alias("qty_text"),
        parse_decimal(trade["price_text"]).alias("price"),
        parse_decimal(trade["qty_text"]).alias("qty"),
        millis_to_timestamp(trade["event_ms"]).alias("event_time"),
    )


def is_valid_trade() -> Column:
    """Validity of a decoded record: a whole JSON object with e exactly 'trade', a symbol,
    a price that parses and is >= 0 (NaN passes), and an event time within years 1-9999."""
    return (
        F.col("is_object")
        & (F.col("event_type") == F.lit("trade"))
        & F.col("symbol").isNotNull()
        & (F.col("price") >= F.lit(0.0))
        & F.col("event_time").isNotNull()
    )


def clean_trades(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid trades, typed: event_type, event_ms, symbol, price, qty, event_time.

    ``keep`` names record columns (such as the arrival ``timestamp``) to carry along.
    Repeated records give repeated rows; no input row makes the job fail.
    """
    decoded = decode_records(records, keep)
    return decoded.where(is_valid_trade()).select(*keep, *TRADE_COLUMNS)


def reject_reason() -> Column:
    """First failed check of a decoded record, NULL for a valid trade."""
    return (
        F.when(F.col("value_is_null"), F.lit("null_value"))
        .when(~F.coalesce("is_object", F.lit(False)), F.lit("not_object"))
        .when(F.col("event_type").isNull() | (F.col("event_type") != F.lit("trade")),
              F.lit("not_trade"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("price").isNull() | ~(F.col("price") >= F.lit(0.0)), F.lit("bad_price"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def trade_rejects(records: DataFrame) -> DataFrame:
    """Every record that is not a valid trade, with the first reason it fails.

    Columns: partition, offset, reason, value (UTF-8 text, NULL for a NULL value).
    Together with ``clean_trades`` this accounts for every input row.
    """
    decoded = decode_records(
        records.withColumn("value_text", F.col("value").cast("string")),
        keep=["partition", "offset", "value_text"],
    )
    return (decoded.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", F.col("value_text").alias("value")))
