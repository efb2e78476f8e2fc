"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.lineage import written_out


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest of each ``a`` and its ``b``, written out so that Spark can split the
    join with a hub's links."""
    return written_out(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    Each round first links all larger neighbours of an id to the smallest one near it, then
    all smaller ones. Both keep the components and flatten them towards stars around their
    smallest id, in a number of rounds that grows with the logarithm of the input.
    """
    links = written_out(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.union(links.select("b", "a"))
        larger = written_out(both.join(_smallest(both), "a").where("b > a")
                             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _smallest(larger)
        links = written_out(
            larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least")).where("a <> b").distinct())
    return (links.groupBy("a").agg(F.min("b").alias("component"))
            .union(links.select("b", "b").distinct()).toDF("id", "component"))
