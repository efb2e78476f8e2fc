"""Shards against the law of a uniform shuffle, and on odd tables."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tickstream.llm import sharding


@pytest.mark.parametrize("rows,shards", [(1003, 16), (5, 16), (0, 4), (64, 1)])
def test_every_row_has_one_slot_and_shards_differ_by_one(spark, rows, shards):
    # Repeated and NULL rows, and columns named like those that are added to other tables.
    made = [(i // 3 or None, None if i % 5 == 0 else "text", i) for i in range(rows)]
    table = spark.createDataFrame(made, "shard int, slot string, `n.o` int").repartition(7)
    got = sharding.shard_rows(table, shards, block_rows=10)
    assert got.columns == ["shard", "slot", "n.o", "__shard", "__slot"]
    got = got.collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter(made)
    sizes = Counter(r["__shard"] for r in got)
    assert [sizes[s] for s in range(shards)] == [
        rows // shards + (s < rows % shards) for s in range(shards)]
    assert {(r["__shard"], r["__slot"]) for r in got} == {
        (s, i) for s, n in sizes.items() for i in range(n)}


def test_rows_near_each_other_are_spread(spark):
    got = sharding.shard_rows(spark.range(20_000).coalesce(4), 4, block_rows=500).orderBy(
        "__shard", "__slot").toPandas()
    for of_shard in np.split(got["id"].to_numpy(), 4):
        assert abs(of_shard.mean() - 10_000) < 400
        assert abs(np.corrcoef(of_shard, np.arange(5000))[0, 1]) < 0.06


def test_counts_follow_a_uniform_shuffle():
    rows, room, rounds = np.array([3, 2, 1]), np.array([2, 4]), 20_000
    rng = np.random.default_rng(1)
    drawn = Counter(tuple(sharding.communication_matrix(rows, room, rng)[:, 0])
                    for _ in range(rounds))
    # All ways to choose the two of six rows that the first shard gets.
    senders = [0, 0, 0, 1, 1, 2]
    ways = Counter(tuple(np.bincount([senders[i], senders[j]], minlength=3).tolist())
                   for i, j in product(range(6), repeat=2) if i < j)
    for counts, n in ways.items():
        assert abs(drawn.pop(counts) / rounds - n / 15) < 0.015
    assert not drawn


def test_draws_from_large_populations_equal_those_from_small_ones():
    rng = np.random.default_rng(2)
    for good, bad, taken in [(50, 30, 20), (500, 9500, 4000), (3, 2, 5), (4, 0, 3), (0, 4, 3)]:
        ours = [sharding._hypergeometric(rng, good, bad, taken, most=0) for _ in range(4000)]
        plain = rng.hypergeometric(good, bad, taken, 4000)
        assert abs(np.mean(ours) - plain.mean()) < 0.1 * plain.std() + 1e-9
        assert abs(np.std(ours) - plain.std()) < 0.1 * plain.std() + 1e-9
    huge = sharding._hypergeometric(rng, 10 ** 10, 9 * 10 ** 10, 5 * 10 ** 10)
    assert abs(huge - 5 * 10 ** 9) < 10 ** 6
