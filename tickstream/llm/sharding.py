"""Sharding by a uniform shuffle with exact shard sizes.

How many rows each partition sends to each shard is drawn first: all counts together follow
the law that a uniform shuffle of the rows gives them, and every shard gets the exact number
it is to hold. Then each partition's rows are put in random order and sent out by those
counts, and each shard puts what arrives in random order again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.enrich import broadcast_if_small
from tickstream.session import run_folder

_NUMPY_MOST = 10 ** 9  # numpy draws from populations below this
_ROW_BITS = 33  # of a row number, those that count within its partition


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int,
                    most: int = _NUMPY_MOST) -> int:
    """How many of ``drawn`` rows, out of ``good`` and ``bad`` ones, are good."""
    if good + bad < most:
        return int(rng.hypergeometric(good, bad, drawn))
    # Chances of all counts within 12 standard deviations, each from the one before.
    share = good / (good + bad)
    spread = 12 * (drawn * share * (1 - share) * (1 - drawn / (good + bad))) ** 0.5 + 12
    low = max(0, drawn - bad, int(drawn * share - spread))
    k = np.arange(low, min(good, drawn, int(drawn * share + spread)) + 1, dtype=float)
    steps = np.log((good - k[:-1]) / k[1:] * ((drawn - k[:-1]) / (bad - drawn + k[1:])))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(rows: np.ndarray, room: np.ndarray, rng: np.random.Generator
                         ) -> np.ndarray:
    """Rows that each partition (of ``rows`` rows) sends to each shard (with ``room`` for so
    many), as a uniform shuffle of all rows gives them.

    The partitions are halved again and again, so that all but the first draws are from
    small populations.
    """
    if len(rows) < 2:
        return room.reshape(len(rows), -1) if len(rows) else np.zeros((0, len(room)), np.int64)
    half = len(rows) // 2
    left, taken, others = np.zeros_like(room), int(rows[:half].sum()), int(rows.sum())
    for shard, places in enumerate(room.tolist()):
        others -= places
        left[shard] = _hypergeometric(rng, places, others, taken)
        taken -= left[shard]
    return np.concatenate([communication_matrix(rows[:half], left, rng),
                           communication_matrix(rows[half:], room - left, rng)])


def shard_rows(rows: DataFrame, shards: int = 16, seed: int = 7, block_rows: int = 10_000
               ) -> DataFrame:
    """``rows`` with ``__shard``, from 0 to ``shards - 1``, and ``__slot``, the place in the
    shard, from 0 without gaps.

    Every arrangement of the rows is equally likely, and shards differ by one row at most,
    the first ones being larger. Columns may hold anything, NULLs and repeated rows included;
    an empty table gives an empty one. With fewer rows than shards, the last shards are
    empty. A shard is put in order in blocks of about ``block_rows`` rows, so that no task
    holds a whole one. To write the shards as files, partition them by ``__shard``.
    """
    spark = rows.sparkSession
    # In random order within partitions, and written, so that row numbers stay what they are.
    mixed = (rows.withColumn("__key", F.rand(seed)).sortWithinPartitions("__key").drop("__key")
             .withColumn("__row", F.monotonically_increasing_id()))
    path = f"{run_folder(spark, 'shards')}/rows"
    mixed.write.parquet(path)
    mixed = spark.read.schema(mixed.schema).parquet(path)

    part = F.shiftright("__row", _ROW_BITS).cast("int")
    # A number for each partition and shard: these sizes do not grow with the rows.
    sizes = mixed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    counts = np.array([r.n for r in sizes], np.int64)
    total = int(counts.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = communication_matrix(counts, room, np.random.default_rng(seed))
    sent = spark.createDataFrame(pa.table({
        "__part": pa.array([r.part for r in sizes], pa.int32()),
        "__ends": pa.array(matrix.cumsum(1).tolist(), pa.list_(pa.int64()))}))

    place = F.col("__row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    key = F.xxhash64("__row", F.lit(seed))
    blocks = max(1, total // shards // block_rows)
    dealt = (mixed.withColumn("__part", part)
             .join(broadcast_if_small(sent, fixed_bytes_per_row=8 * shards), "__part")
             .withColumn("__shard", F.size(F.filter("__ends", lambda end: end <= place)))
             .withColumn("__key", key).withColumn("__block", F.pmod(key, F.lit(blocks)))
             .drop("__part", "__ends"))
    before = Window.partitionBy("__shard").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("__shard", "__block").agg(F.count("*").alias("n"))
              .select("__shard", "__block",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy("__shard", "__block").orderBy("__key", "__row")
    return (dealt.join(broadcast_if_small(starts), ["__shard", "__block"])
            .withColumn("__slot", F.col("__start") + F.row_number().over(within) - 1)
            .select(*[F.col(f"`{c}`") for c in rows.columns], "__shard", "__slot"))
