"""The asset dimension: loading, ambiguity checks and the producer's symbol list.

The asset list arrives as headed CSV lines kept as text (``symbol, asset_name, category,
risk_tier``) plus the line's position in the file, ``line_no``. Values are never trimmed,
case-folded or type-inferred for the join, so a symbol such as ``007`` keeps its text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.numbers import strip_controls
from tickstream.operators.enrich import fits_broadcast, row_bytes

log = logging.getLogger(__name__)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Dimension:
    """The loaded asset dimension, cached for the run.

    ``table``: symbol, asset_name, risk_tier, one row per unambiguous symbol.
    ``lines``: distinct asset-list lines with a symbol; ``line_bytes``: their size.
    ``rows``: rows of ``table``; ``bytes``: its measured size, which decides broadcasts.
    ``ambiguous``: symbol, line_nos for symbols listed on more than one line.
    """

    table: DataFrame
    lines: int
    rows: int
    ambiguous: DataFrame
    bytes: int = 0
    line_bytes: int = 0


def distinct_lines(asset_lines: DataFrame) -> DataFrame:
    """Asset-list lines with copies of the same line (same ``line_no``) removed."""
    return asset_lines.dropDuplicates(["line_no"])


def load_metadata(asset_lines: DataFrame) -> Dimension:
    """Load the asset list for the join: keep symbol, asset_name, risk_tier as given.

    Lines with a NULL symbol are dropped. A symbol on more than one line is ambiguous and
    none of its lines is used, so the left join can never fan a window out or pick a
    winner arbitrarily. The per-symbol table is cached by one job that also yields the
    counts and sizes, which are logged; ``ambiguous`` lists all ambiguous symbols.
    """
    lines = distinct_lines(asset_lines).where(F.col("symbol").isNotNull())
    per_symbol = (lines.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.array_sort(F.collect_list("line_no")).alias("line_nos"),
                       F.any_value("asset_name").alias("asset_name"),
                       F.any_value("risk_tier").alias("risk_tier"),
                       F.sum(row_bytes("symbol", "asset_name", "category", "risk_tier"))
                       .alias("_line_bytes"))
                  .cache())
    usable = F.col("lines") == 1
    table = per_symbol.where(usable).select("symbol", "asset_name", "risk_tier")
    ambiguous = per_symbol.where(~usable).select("symbol", "line_nos")
    # One job materialises the cache and yields every figure the load reports.
    stats = per_symbol.agg(
        F.sum("lines").alias("lines"),
        F.sum("_line_bytes").alias("line_bytes"),
        F.count_if(usable).alias("rows"),
        F.sum(F.when(usable, row_bytes("symbol", "asset_name", "risk_tier"))).alias("bytes"),
        F.count_if(~usable).alias("ambiguous")).first()
    n_lines, line_bytes, n_rows, table_bytes = (
        stats["lines"] or 0, stats["line_bytes"] or 0, stats["rows"], stats["bytes"] or 0)
    log.info("asset list: %d lines with a symbol loaded, %d symbols usable (%d bytes)",
             n_lines, n_rows, table_bytes)
    if stats["ambiguous"]:
        log.warning("%d ambiguous symbols are not used; the dimension's table of ambiguous "
                    "symbols lists them with their lines", stats["ambiguous"])
    return Dimension(table=table, lines=n_lines, rows=n_rows, ambiguous=ambiguous,
                     bytes=table_bytes or 0, line_bytes=line_bytes or 0)


def metadata_duplicates(asset_lines: DataFrame) -> DataFrame:
    """Symbols on two or more lines: symbol, lines, line_nos (ascending), differing.

    ``differing`` is true when the lines disagree in asset_name, category or risk_tier,
    NULL counting equal only to NULL.
    """
    lines = distinct_lines(asset_lines).where(F.col("symbol").isNotNull())
    return (lines.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.array_sort(F.collect_list("line_no")).alias("line_nos"),
                 F.collect_set(F.struct("asset_name", "category", "risk_tier")).alias("_v"))
            .where(F.col("lines") >= 2)
            .select("symbol", "lines", "line_nos", (F.size("_v") > 1).alias("differing")))


def symbol_universe(asset_lines: DataFrame) -> DataFrame:
    """The producer's subscription list: symbol, position, first_line_no.

    Symbols are stripped of leading and trailing characters with code point 32 or below;
    NULL and empty results are dropped; case is kept. ``position`` ranks symbols by the
    first line they appear on. Raises ``ValueError`` when no symbol remains.

    The ranking is one ordered pass over the distinct symbols, a dimension-sized set.
    """
    stripped = (asset_lines
                .select(strip_controls(F.col("symbol")).alias("symbol"), "line_no")
                .where(F.col("symbol").isNotNull() & (F.length("symbol") > 0)))
    firsts = stripped.groupBy("symbol").agg(F.min("line_no").alias("first_line_no"))
    ranked = firsts.withColumn(
        "position",
        F.row_number().over(Window.orderBy("first_line_no", "symbol")).cast("int"))
    ranked = ranked.select("symbol", "position", "first_line_no").cache()
    if ranked.isEmpty():
        raise ValueError("no symbol found in the asset list")
    return ranked


def lower_ascii(c: Column) -> Column:
    """Lower-case ASCII letters only, independent of any locale."""
    return F.translate(c, _UPPER, _LOWER)


def subscription_url(universe: DataFrame, prefix: str) -> DataFrame:
    """One row: url (prefix + ``sym@trade`` entries joined by '/'), symbols (int).

    Symbols are lower-cased by ASCII rules and taken in position order. Raises
    ``ValueError`` when the list is empty.
    """
    entries = F.array_sort(F.collect_list(F.struct("position", "symbol")))
    url = F.concat(F.lit(prefix), F.array_join(
        F.transform(entries, lambda e: F.concat(lower_ascii(e["symbol"]), F.lit("@trade"))),
        "/"))
    out = universe.agg(url.alias("url"), F.count(F.lit(1)).cast("int").alias("symbols"))
    if out.where(F.col("symbols") > 0).isEmpty():
        raise ValueError("no symbol to subscribe to")
    return out


def normalized_symbol(c: Column) -> Column:
    """Symbol with edge controls stripped and upper-cased, to match near-miss spellings."""
    return F.upper(strip_controls(c))


def unmatched_symbols(trades: DataFrame, dimension: Dimension, asset_lines: DataFrame
                      ) -> DataFrame:
    """Traded symbols that get no asset details: symbol, trades, listed_as.

    ``listed_as`` is the least listed symbol (any line, ambiguous ones included) equal to
    the traded one after both are stripped and upper-cased; NULL when none. Trades are
    pre-aggregated per symbol before any join, so the joins see one row per symbol.
    """
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    listed = dimension.table.select("symbol")
    if fits_broadcast(dimension.bytes):
        listed = F.broadcast(listed)
    unmatched = counts.join(listed, on="symbol", how="left_anti")
    spellings = (asset_lines.where(F.col("symbol").isNotNull())
                 .groupBy(normalized_symbol(F.col("symbol")).alias("_norm"))
                 .agg(F.min("symbol").alias("listed_as")))
    if fits_broadcast(dimension.line_bytes):
        spellings = F.broadcast(spellings)
    return (unmatched.withColumn("_norm", normalized_symbol(F.col("symbol")))
            .join(spellings, on="_norm", how="left")
            .select("symbol", "trades", "listed_as"))
