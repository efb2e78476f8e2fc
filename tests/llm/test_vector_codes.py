"""Vector codes against the same steps in plain Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tickstream.llm import vector_codes


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(0)
    for terms, most in [(1, 2 ** 30), (4, 2 ** 29), (7, 3), (100, 2 ** 27), (5000, 2 ** 24)]:
        a, b = rng.integers(-most, most + 1, (9, terms)), rng.integers(-most, most + 1, (5, terms))
        a[0], b[0] = most, -most
        want = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
        assert vector_codes.exact_products(a, b).tolist() == want


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows by plain loops."""
    cut = lambda v: [v[i * len(v) // parts:(i + 1) * len(v) // parts] for i in range(parts)]
    vectors = {i: cut([math.floor(256 * x) for x in v]) for i, v in sorted(rows)}
    books = [[v[p] for v in list(vectors.values())[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in vectors.values():
                groups.setdefault(nearest(v[p], book), []).append(v[p])
            books[p] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else old
                        for e, old in enumerate(book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: (bytes(c).hex(), sum(far(vectors[i][p], books[p][e]) for p, e in enumerate(c)))
            for i, c in codes.items()}, books


@pytest.mark.parametrize("n,entries", [(300, 16), (5, 16), (1, 4)])
def test_codes_equal_plain_integers(spark, n, entries):
    rng = np.random.default_rng(n)
    made = (rng.integers(-9, 9, (n, 8)) / 100 * rng.choice([1, 3000], (n, 1))).tolist()
    made[n // 2] = made[0]  # ties and repeated vectors
    rows = list(enumerate(made))
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [math.nan] * 8, None),
           (903, [math.inf] * 8, 2), (904, [1.0] * 4, 3), (905, [], 3), (906, [1e30] * 8, 3)]
    table = spark.createDataFrame([(i, v, i % 3) for i, v in rows] + odd,
                                  "vec_id bigint, embedding array<double>, `a label` int").repartition(5)
    coded, books = vector_codes.code_vectors(table, keep=("a label",), parts=4, entries=entries)
    got = {r.vec_id: (r["__code"], r["__error"]) for r in coded.collect()}
    assert [got.pop(i) for i in (904, 905, 906)] == [(None, None)] * 3
    want, want_books = plain_codes(rows, 4, entries, 2)
    assert got == want and books.tolist() == want_books


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    for rows in (table, table.limit(0)):
        coded, books = vector_codes.code_vectors(rows)
        assert coded.count() == 0 and books.size == 0
