"""A board of every stored symbol, kept up to date while puts arrive.

Two stateful steps follow each other in one stream. The first holds each row's current cells
and passes on what a batch changed: the row as it was, to be taken back, and the row as it is.
The second holds counts and the first and latest price per symbol and day. A batch thus costs
what it changes, and a busy symbol is spread over its days.

The board is the state itself: Spark commits it batch by batch, so readers always find one whole
version, and takes it up again from the checkpoint after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickstream.functions.epoch import millis_to_timestamp
from tickstream.functions.numbers import parse_decimal, parse_integer
from tickstream.operators.serving import put_cells
from tickstream.session import ship_package
from tickstream.streaming.jobs import run

#: The cells that the board depends on.
CELLS = ["symbol", "window_end_ms", "avg_price", "anomaly"]
_DAY_US = 86_400_000_000

#: Rows are looked up in so many groups, as every group of a batch has a cost of its own.
_GROUPS = 4096
#: A day's list of changed prices is cleaned up when it is twice as long as the day, and this long.
_LEAST_CLEANED = 1000

Change = Row("row_key", "added", *CELLS)
_CHANGE = "row_key string, added boolean, " + ", ".join(f"{c} string" for c in CELLS)
#: A price with its place in the order of time, where row keys decide between equal times.
_POINT = "struct<at_us:bigint,row_key:string,price:double>"
_TOTALS = (f"windows bigint, anomalies bigint, first {_POINT}, latest {_POINT}, "
           "listed bigint")


def _later(a: tuple | None, b: tuple | None) -> tuple | None:
    return max(a, b) if a and b else a or b


class RowChanges(StatefulProcessor):
    """Per row key: each cell's latest value and its time. Gives the row before a batch, not
    ``added``, and after it, if they differ. Without a symbol there is no row to give."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.cells = handle.getMapState("cells", "row_key string", ", ".join(
            f"{c}_us bigint, {c} string" for c in CELLS))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        latest = {}
        for _, row_key, put_us, *values in rows:
            puts = [None if v is None else (put_us, v) for v in values]
            latest[row_key] = [*map(_later, latest[row_key], puts)] if row_key in latest else puts
        for row_key, puts in latest.items():
            held = self.cells.getValue((row_key,)) or (None,) * (2 * len(CELLS))
            before = [None if us is None else (us, v) for us, v in zip(held[::2], held[1::2])]
            after = [*map(_later, before, puts)]
            if after == before:
                continue
            self.cells.updateValue((row_key,), tuple(
                x for put in after for x in put or (None, None)))
            shown, now = ([put and put[1] for put in cells] for cells in (before, after))
            if shown != now:
                for added, values in ((False, shown), (True, now)):
                    if values[0] is not None:
                        yield Change(row_key, added, *values)

    def close(self) -> None:
        pass


def _stays(pick: Callable, old: tuple | None, changed: dict) -> bool:
    """Whether no other old price can have taken the place of ``old``."""
    now = old and changed.get(old[1], old)
    return not old or bool(now) and pick(now[:2], old[:2]) == now[:2]


class DayTotals(StatefulProcessor):
    """Per symbol and day: the number of rows and anomalies, the first and the latest price, and
    a list of all changes of the prices they are chosen from. A batch adds to the list in one
    go. It is read only if a batch takes the first or latest price back, or to clean it up."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prices = handle.getListState("prices", "at_us bigint, row_key string, price double")
        self.totals = handle.getValueState("totals", _TOTALS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Plain tuples can be written back, unlike nested rows.
        windows, anomalies, first, latest, listed = (
            tuple(x) if isinstance(x, Row) else x
            for x in self.totals.get() or (0, 0, None, None, 0))
        changed = {}
        for row in rows:
            sign = 1 if row["added"] else -1
            windows += sign
            anomalies += sign * row["anomalous"]
            if row["at_us"] is not None:
                if row["added"]:
                    changed[row["row_key"]] = (row["at_us"], row["row_key"], row["price"])
                else:
                    changed.setdefault(row["row_key"], None)
        if changed:
            self.prices.appendList([point or (None, row_key, None)
                                    for row_key, point in changed.items()])
            listed += len(changed)
        if (listed > max(2 * windows, _LEAST_CLEANED) or not _stays(min, first, changed)
                or not _stays(max, latest, changed)):
            points = self._cleaned_up()
            listed = len(points)
        else:
            points = [point for point in changed.values() if point]
            points += [changed.get(old[1], old) for old in (first, latest) if old]
        self.totals.update((windows, anomalies, *(
            pick(points, key=lambda point: point[:2], default=None) for pick in (min, max)), listed))
        return iter(())

    def _cleaned_up(self) -> list[tuple]:
        """The day's current prices, which then are all that the list holds."""
        latest = {row_key: (at_us, row_key, price) for at_us, row_key, price in self.prices.get()}
        points = [point for point in latest.values() if point[0] is not None]
        if points:
            self.prices.put(points)
        else:
            self.prices.clear()
        return points

    def close(self) -> None:
        pass


def start_live_board(puts: DataFrame, checkpoint: str, **run_options) -> StreamingQuery:
    """Keep the board at ``checkpoint`` up to date with a stream of puts (row_key, put_ts,
    cells).

    Per cell the value with the greatest ``put_ts`` counts, in whatever order and batches puts
    arrive; repeated puts change nothing. A row without a symbol is on no board, and one whose
    time or price is missing, unreadable or NaN is counted but has no price. Puts without a row
    key or a time are left out.
    """
    spark = puts.sparkSession
    ship_package(spark)
    changes = (put_cells(puts, CELLS).where("row_key IS NOT NULL AND put_ts IS NOT NULL")
               .select(F.pmod(F.xxhash64("row_key"), F.lit(_GROUPS)).alias("part"), "row_key",
                       F.unix_micros("put_ts").alias("put_us"), *CELLS)
               .groupBy("part").transformWithState(RowChanges(), _CHANGE, "Append", "None"))
    price = parse_decimal(F.col("avg_price"))
    at_us = F.unix_micros(millis_to_timestamp(parse_integer(F.col("window_end_ms"))))
    rows = (changes
            .select("row_key", "added", "symbol", price.alias("price"),
                    F.when(price.isNotNull() & ~F.isnan(price), at_us).alias("at_us"),
                    F.coalesce(F.col("anomaly") == "true", F.lit(False)).cast("int")
                    .alias("anomalous"))
            .withColumn("day", F.floor(F.col("at_us") / _DAY_US)))
    totals = rows.groupBy("symbol", "day").transformWithState(
        DayTotals(), "symbol string", "Append", "None")
    return run(totals.writeStream.outputMode("append").format("noop"), spark, "live_board",
               checkpoint, many_states=True, **run_options)


def read_live_board(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The board as of the last finished batch, one row per symbol: windows, anomalies,
    latest_event, latest_price, first_price and price_change, the last four NULL without
    prices. The stream may be running."""
    # Spark numbers the steps from the last one back.
    days = (spark.read.format("statestore").option("operatorId", 0)
            .option("stateVarName", "totals").load(checkpoint).select("key.symbol", "value.*"))
    board = days.groupBy("symbol").agg(
        F.sum("windows").alias("windows"), F.sum("anomalies").alias("anomalies"),
        F.min("first").alias("first"), F.max("latest").alias("latest"))
    return board.where("windows > 0").select(
        "symbol", "windows", "anomalies", F.timestamp_micros("latest.at_us").alias("latest_event"),
        F.col("latest.price").alias("latest_price"), F.col("first.price").alias("first_price"),
        (F.col("latest.price") - F.col("first.price")).alias("price_change"))
