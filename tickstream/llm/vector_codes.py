"""Vector compression: every vector becomes a short code, one index for each of its parts.

Components are rounded down to whole steps, and vectors are cut into equal parts. Each part
has a codebook, which some rounds improve: parts go to their nearest entry, and an entry
moves to the mean of its parts. All of this is exact, so codes do not depend on how Spark
deals out the rows: integers are split into limbs so small that BLAS adds up their products
without rounding, and the sums are put together as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickstream.session import ship_package

#: Whole steps of a component; the squared distances of 1,000 of them still fit 64 bits.
MOST_STEPS = 2 ** 25


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of ``bits`` bits, lowest first, each at most half of ``2 ** bits`` from zero."""
    half, digits = 1 << bits - 1, []
    while True:
        low = ((values + half) & (2 * half - 1)) - half
        digits.append(low.astype(np.float64))
        values = (values - low) >> bits
        if not values.any():
            return digits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers by floating-point products, without any rounding."""
    terms = a.shape[1]
    bits = (55 - (terms - 1).bit_length()) // 2  # terms * (2 ** (bits - 1)) ** 2 <= 2 ** 53
    total = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the index of each part's nearest entry, the first of equals, and the squared
    distances summed over parts. ``books`` is indexed by part, entry and position."""
    codes = np.empty((len(vectors), len(books)), np.int64)
    error = (vectors ** 2).sum(1)
    for part, (values, book) in enumerate(zip(np.split(vectors, len(books), axis=1), books)):
        distance = (book ** 2).sum(1) - 2 * exact_products(values, book)
        codes[:, part] = distance.argmin(1)
        error += distance[np.arange(len(values)), codes[:, part]]
    return codes, error


def _steps(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(values * scale).astype(np.int64)


def _improved(good: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """``books`` with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros(books.shape, np.int64)
        for batch in batches:
            vectors = _steps(batch.column(0), scale)
            codes, _ = nearest_entries(vectors, books)
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                for d in range(width):
                    total[p, :, d] += np.bincount(codes[:, p], vectors[:, p * width + d],
                                                  entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(books.size)), pa.array(np.repeat(count.ravel(), width)),
             pa.array(total.ravel())], names=["place", "n", "total"])

    # One row for each number of the codebooks, however many vectors there are.
    rows = (good.select("vector").mapInArrow(sums, "place bigint, n bigint, total bigint")
            .groupBy("place").agg(F.sum("n").alias("n"),
                                  F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            .where("n > 0").collect())
    better = books.copy()
    for place, n, total in rows:
        better.flat[place] = int(total) // n
    return better


def code_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64,
                 rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Coded vectors, and the codebooks as integers by part, entry and position.

    A row has its id, the ``keep`` columns, ``__code`` (an index for each part, as two hex
    digits) and ``__error`` (the squared distance to the coded vector, in steps of
    ``1 / scale``). Codebooks start as the parts of the vectors with the ``entries`` smallest
    ids; NULL ids count as largest, and equal ids go by their vectors. Fewer vectors make
    smaller codebooks.

    Rows whose vector is NULL or holds NULL, NaN or infinite components are left out. Others
    that cannot be coded have a NULL code and error: vectors whose length differs from that
    of the smallest id's or is no positive multiple of ``parts``, and those with a component
    of over ``MOST_STEPS`` steps. Repeated rows count each.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    ship_package(vectors.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.struct(id_col, *keep).alias("row"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(finite)
    fits = ((F.size("vector") > 0) & (F.size("vector") % parts == 0)
            & F.forall("vector", lambda x: F.abs(x) < MOST_STEPS / scale))
    by_id = [F.col("id").asc_nulls_last(), "vector"]
    first = rows.where(fits).orderBy(*by_id).select("vector").first()
    length = len(first.vector) if first else 0
    fits &= F.size("vector") == length
    good = rows.where(fits)
    start = [r.vector for r in good.orderBy(*by_id).select("vector").limit(entries).collect()]
    books = np.floor(np.array(start, float).reshape(len(start), length) * scale).astype(np.int64)
    books = books.reshape(len(start), parts, -1).transpose(1, 0, 2) if start else \
        np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if start else 0):
        books = _improved(good, books, scale)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            codes, errors = np.full((2, len(fit)), None, object)
            if fit.any():
                found, error = nearest_entries(
                    _steps(batch.column(1).filter(batch.column(2)), scale), books)
                codes[fit] = [c.tobytes().hex() for c in found.astype(np.uint8)]
                errors[fit] = error
            yield pa.RecordBatch.from_arrays(
                [*batch.column(0).flatten(), pa.array(codes, pa.string()),
                 pa.array(errors, pa.int64())], names=schema.names)

    schema = StructType([*rows.schema["row"].dataType, StructField("__code", StringType()),
                         StructField("__error", LongType())])
    return rows.select("row", "vector", fits.alias("fits")).mapInArrow(code, schema), books
