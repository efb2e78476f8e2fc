"""Running a Python function over whole texts, in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.session import ship_package

#: A word: a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
          "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
          "array<double>": pa.list_(pa.float64())}


def map_texts(docs: DataFrame, keep: list[str], text_col: str, columns: dict[str, str],
              start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``columns`` (name to SQL type) computed per text.

    ``start`` runs once per task and returns the function of one text, so that models and
    vocabularies are loaded once. A NULL text counts as empty. Other columns of ``docs``
    are not read.
    """
    ship_package(docs.sparkSession)
    picked = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    made = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    schema = StructType([*picked.schema[:-1], *made])
    names = [*keep, *columns]
    types = [_ARROW[t] for t in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            rows = [of_text(t.as_py()) for t in batch.column(len(keep))]
            made = zip(*rows) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(c, t) for c, t in zip(made, types)],
                names=names)

    return picked.mapInArrow(run, schema)
