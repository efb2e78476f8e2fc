"""A keyed table upserted write by write, for stores that cannot update in place.

Every write (a micro-batch, a backfill) is a partition of its own, which Spark puts in place as
a whole. Reading merges them per key: each column takes its value from the latest write in
which it is non-NULL, so a NULL (such as unknown asset metadata) never erases an earlier value,
the semantics of a cell-wise put.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sinks.tables import read_if_written, write_partition

METRICS_SCHEMA = ("row_key string, symbol string, window_end_ms bigint, avg_price double, "
                  "min_price double, max_price double, trade_count bigint, "
                  "price_range_pct double, anomaly boolean, asset_name string, "
                  "risk_tier string")
DELETED = "deleted"
_WRITE = "written_at timestamp, writer string, batch bigint"
# Writes of the same moment are told apart by their names.
_ORDER = ["written_at", "writer", "batch"]


class VersionedTable:
    """A table of rows keyed by ``key`` at ``path``, upserted one write at a time.

    ``schema`` (DDL) gives the value columns; rows flagged ``deleted`` are tombstones that
    remove the key from the current view until a later write brings it back.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = METRICS_SCHEMA,
                 key: str = "row_key"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.struct = spark.createDataFrame([], schema).schema
        self.columns = self.struct.fieldNames()

    def upsert(self, rows: DataFrame, batch: int = 0, deleted: bool | str = False,
               writer: str | None = None) -> None:
        """Write ``rows`` as the latest version, in the order of their keys.

        A ``writer`` that may repeat a ``batch``, as a restarted stream does, names itself: a
        batch it has written before is then left alone. Without a name, every call is a new
        write. ``deleted`` is a constant or the name of a boolean column marking tombstones.
        Columns of the schema that ``rows`` lacks are written as NULL.
        """
        cols = [F.col(f.name) if f.name in rows.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in self.struct.fields]
        flag = F.col(deleted) if isinstance(deleted, str) else F.lit(bool(deleted))
        write_partition(
            rows.select(*cols, flag.alias(DELETED), F.current_timestamp().alias("written_at"))
            .sortWithinPartitions(self.key),
            self.path, writer=writer or uuid.uuid4().hex, batch=int(batch))

    def history(self) -> DataFrame:
        """Every row ever written, with its write and its ``deleted`` flag."""
        schema = f"{self.schema}, {DELETED} boolean, {_WRITE}"
        found = read_if_written(self.spark, self.path, schema)
        return found if found is not None else self.spark.createDataFrame([], schema)

    def merged(self, history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """The current row of every live key of ``history``: one shuffle on the key, partial
        merge first."""
        cols = [c for c in (columns or self.columns) if c != self.key]
        order = F.struct(*_ORDER)
        latest = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
        rows = history.groupBy(self.key).agg(*latest, F.max_by(DELETED, order).alias(DELETED))
        return rows.where(~F.col(DELETED)).select(self.key, *cols)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current row of every live key."""
        return self.merged(self.history(), columns)

    def compact_to(self, path: str) -> "VersionedTable":
        """Write the current rows as the first version of a new table at ``path``, sorted by
        key over all files; this table is left unchanged."""
        target = VersionedTable(self.spark, path, self.schema, self.key)
        target.upsert(self.read().repartitionByRange(self.key))
        return target
