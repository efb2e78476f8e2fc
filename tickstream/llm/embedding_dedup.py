"""Embedding near-dedup by Euclidean p-stable hashing.

A vector's projections on random normal directions, shifted at random and cut into steps of
equal width, are close for close vectors. Several of them make a table's bucket, and
vectors that share a bucket in any table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.buckets import paired_blocks, spanning_links
from tickstream.llm.components import connected_components
from tickstream.llm.lineage import written_out
from tickstream.session import ship_package

_SEED = 11


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float)


def bucket_codes(units: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """A 64-bit code per vector (row) and table (column)."""
    rng = np.random.default_rng([_SEED, units.shape[1]])
    directions = rng.standard_normal((units.shape[1], tables * projections))
    shifts = rng.uniform(0, width, tables * projections)
    mixers = rng.integers(1, 2 ** 62, projections) * 2 + 1
    steps = np.floor((units @ directions + shifts) / width).astype(np.int64)
    return (steps.reshape(len(units), tables, projections) * mixers).sum(2)


def _compare(cell: pa.Table, threshold: float) -> pa.Table:
    """Per vector of a cell: the weight of those it links with, not counting pairs that an
    earlier table has too, and links that span the cell's groups."""
    ids, weights = cell.column("id").to_numpy(), cell.column("weight").to_numpy()
    units, codes = _unit(_matrix(cell.column("vector"))), np.array(cell.column("codes").to_pylist())
    table, block = cell.column("table_no")[0].as_py(), cell.column("block").to_numpy()
    within = cell.column("block_a")[0] == cell.column("block_b")[0]
    n, linked = len(ids), np.zeros((len(ids), len(ids)), bool)
    total = np.zeros(n, np.int64)
    for at in range(0, n, 256):
        rows = slice(at, min(at + 256, n))
        near = units[rows] @ units.T >= threshold
        near[np.arange(near.shape[0]), np.arange(rows.start, rows.stop)] = False
        linked[rows] = near
        fresh = near if within else near & (block[rows, None] != block)
        for t in range(table):
            fresh = fresh & (codes[rows, None, t] != codes[:, t])
        total[rows] = fresh @ weights
    pairs = spanning_links(n, lambda i, others: linked[i, others])
    some = np.flatnonzero(total)
    return pa.table({"a": np.concatenate([ids[pairs[:, 0]], ids[some]]),
                     "b": np.concatenate([ids[pairs[:, 1]], ids[some]]),
                     "links": np.concatenate([np.zeros(len(pairs), np.int64), total[some]])})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93, tables: int = 16,
                 projections: int = 8, width: float = 2.0) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link from a cosine of ``threshold``. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable, and that row alone
    is ``kept``. Rows without a label, id or usable vector (NULL, empty, zero, or with NULL
    or non-finite components) link with nothing. Vectors of different length do not link.

    A pair at the threshold shares a bucket of the 16 tables with a chance of 0.99, one at
    a cosine of 0.97 with more than 0.9999. More rows per label want more ``projections``,
    and these more ``tables``.
    """
    ship_package(vectors.sparkSession)
    values = F.col("vector")
    usable = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.size(values) > 0)
              & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(values, lambda x: x != 0))
    rows = vectors.select(id_col, label_col,
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable).select(F.col(id_col).cast("bigint").alias("id"),
                                     F.col(label_col).alias("label"), "vector")
    # Equal vectors are one member with a weight, however many rows share them.
    members = written_out(good.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                codes = bucket_codes(_unit(_matrix(part.column("vector"))), tables,
                                     projections, width)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    names=[*part.schema.names, "codes"])

    label_type = dict(members.dtypes)["label"]
    coded = written_out(members.mapInArrow(
        code, f"label {label_type}, vector array<double>, id bigint, weight bigint, "
              "codes array<bigint>"))
    entries = coded.select("id", "weight", "vector", "codes", "label",
                           F.size("vector").alias("length"), F.posexplode("codes")) \
        .withColumnsRenamed({"pos": "table_no", "col": "code"})
    bucket = ["label", "length", "table_no", "code"]
    found = written_out(
        paired_blocks(entries, bucket, "id").groupBy(*bucket, "block_a", "block_b")
        .applyInArrow(lambda cell: _compare(cell, threshold), "a bigint, b bigint, links bigint"))
    components = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = written_out(
        coded.select("label", "vector", "id", "weight").join(links, "id", "left")
        .join(components, "id", "left")
        .select("label", "vector",
                (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")))
    linked = good.join(known, ["label", "vector"]).select(
        F.col("id").alias(id_col), "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
