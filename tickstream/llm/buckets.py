"""Comparing the members of hash buckets with each other, however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.lineage import written_out


def paired_blocks(rows: DataFrame, bucket: list[str], item: str,
                  block_rows: int = 2000) -> DataFrame:
    """``rows`` of buckets with two rows or more, dealt to cells of bounded size.

    A bucket is split into blocks of about ``block_rows`` rows by a hash of ``item``, and
    every pair of blocks, and each block with itself, makes a cell: two rows of a bucket
    meet in at least one cell. New columns: ``block_a <= block_b`` name the cell, ``block``
    is the row's own. Only block pairs that are equal hold pairs within a block.
    """
    # Written out, so that Spark can split the join where one bucket holds very many rows.
    sizes = written_out(rows.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(item), blocks).cast("int")
    return (rows.join(sizes, bucket)
            .withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_a", F.least("block", "other"))
            .withColumn("block_b", F.greatest("block", "other"))
            .drop("n", "other"))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links, as pairs of row numbers, that join rows 0 to ``n - 1`` as all links would.

    ``near(i, others)`` says which of ``others`` row ``i`` links with. At most ``n - 1``
    links come back, where a dense group has about ``n * n / 2``.
    """
    found, left, queue = [], np.arange(n), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        i = queue.pop()
        hit = near(i, left)
        if hit.any():
            reached = left[hit]
            found.append(np.column_stack([np.full(len(reached), i), reached]))
            queue.extend(reached)
            left = left[~hit]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)
