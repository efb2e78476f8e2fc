"""Operators that compare rows with each other, against brute force on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickstream.llm import embedding_dedup, line_dedup, mixing, simhash, url_filter
from tickstream.llm.buckets import paired_blocks
from tickstream.llm.components import connected_components
from tickstream.llm.reference_sql import URL_VERDICTS_SQL
from tickstream.session import shared_dir
from tickstream.sources.tables import read_table

DOCS = "doc_id bigint, text string, source string"


def components_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_random_graphs_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)]
    links += links[:5] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    want = components_of({x for link in links for x in link}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert all(n in got for a, b in links if a != b for n in (a, b))
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_every_pair_of_a_bucket_meets_in_a_cell(spark):
    rows = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 0)], "bucket int, item int")
    cells = {}
    for r in paired_blocks(rows, ["bucket"], "item", block_rows=10).collect():
        cells.setdefault((r.bucket, r.block_a, r.block_b), set()).add(r.item)
    met = {p for c in cells.values() for p in combinations(sorted(c), 2)}
    assert met == set(combinations(range(60), 2)) and all(k[0] == 1 for k in cells)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42)
              for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(n=160, seed=9):
    """Made-up texts, many of them copies with a few words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeÉ", k=5))
    bases = [[word() for _ in range(200)] for _ in range(12)]
    texts = []
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 40])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + [None, "", " \n", "One", "one", "two Words"]


def test_simhash_groups_equal_comparing_all_pairs(spark):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    prints = {i: brute_fingerprint(t or "") for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(prints[a] != prints[b] for a, b in links)
    want = components_of(prints, links)
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_simhash_of_odd_rows(spark):
    odd = spark.createDataFrame([(None, "a b c", ""), (5, "a b c", ""), (5, "a b c", ""),
                                 (None, "d e f", "")], DOCS)
    rows = simhash.near_duplicates(odd).collect()
    assert sorted((r.component_id or 0) for r in rows) == [0, 5, 5, 5]
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in "abcd")
    rows = [(None, a, "s"), (7, b, "s"), (3, b, "s"), (3, b, "t"), (None, b, "s"), (None, c, "s"),
            (None, c, "s"), (3, d, "s")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (3, b), (None, c), (3, d)])


def test_vector_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for c in range(12):
        base = rng.standard_normal(32)
        for _ in range(15):
            noise = rng.standard_normal(32) * rng.choice([0, .1, .2, .3])
            rows.append(((base + noise).tolist(), int(c % 3)))
    rows += [(rows[0][0], None), (None, 1), ([0.0] * 32, 1), ([1.0, None], 1),
             ([float("nan")] * 32, 1), ([], 1), ([1e200, 1e200], 1), ([1e-200, 1e-200], 1)]
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(rows)],
                                  "vec_id bigint, embedding array<double>, label int")
    usable = {i: np.array(v, float) / np.abs(np.array(v, float)).max() for i, (v, k) in enumerate(rows)
              if v and k is not None and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a, b in combinations(unit, 2) if rows[a][1] == rows[b][1]
             and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    degree = Counter(x for link in links for x in link)
    want = components_of(range(len(rows)), links)
    # More tables than usual, so that no pair is missed by chance.
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table, tables=40).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
        i: (degree[i], want[i], want[i] == i) for i in range(len(rows))}
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def brute_line_dedup(docs, least_chars=40):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        lines, closing = line_pieces(text)
        keys = [x.rstrip(" \t\n\r\x0b\x0c") for x in lines]
        covered = [False] * (len(lines) + 1)
        for i in range(len(lines) - 2):
            window = tuple(keys[i:i + 3])
            if window in seen:
                covered[i:i + 3] = [True] * 3
            seen.add(window)
        cut, first = set(), None
        for i, c in enumerate(covered):
            if c and first is None:
                first = i
            elif not c and first is not None:
                part = "".join(lines[first:i])
                ends = [k for k in range(first - 1, i) if k < 0 or closing[k]]
                if len(part.split()) >= 25 or (len(ends) > 3 and len(part) >= least_chars):
                    cut.update(range(first, i))
                first = None
        out[doc_id] = ("".join(x for i, x in enumerate(lines) if i not in cut), len(cut))
    return out


def line_pieces(text):
    """Lines, and whether each closes a sentence. They end at a line break, after a word with a
    sentence mark, and after the word with the smallest hash of 12 in a row within a sentence."""
    words = re.findall(r"\s*\S+\s*", text)
    closing = [bool(re.search(r"[.!?]\s*$|\n\s*$", w)) for w in words]
    closing[-1:] = [True] * bool(words)
    # The hash's low 32 bits, as a signed number.
    order = [(xxhash.xxh64_intdigest(w.encode(), 42) + 2**31) % 2**32 for w in words]
    ends, start = set(), 0
    for stop in [i for i, c in enumerate(closing) if c]:
        ends.add(stop)
        for a in range(start, stop - 11):
            ends.add(min(range(a, a + 12), key=lambda i: (order[i], i)))
        start = stop + 1
    ends = sorted(ends)
    return (["".join(words[a + 1:b + 1]) for a, b in zip([-1, *ends], ends)],
            [closing[e] for e in ends])


def test_line_dedup_equals_going_through_the_documents_in_order(spark):
    rng = random.Random(8)
    sentences = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "x"], k=rng.randrange(1, 40)))
                 + rng.choice([".", "", "!\n", "\n", " ;\n\n"]) for _ in range(60)]
    docs = []
    for i in range(150):
        a = rng.randrange(50)
        docs.append((i, " ".join(rng.choice([sentences[a:a + 6], rng.choices(sentences, k=7)]))))
    docs.append((500, docs[0][1] + "\n" + docs[0][1]))
    table = spark.createDataFrame([(i, t, "") for i, t in docs], DOCS)
    got = {r.doc_id: (r.text, r["__removed"])
           for r in line_dedup.drop_repeated_lines(table).collect()}
    assert got == brute_line_dedup(docs) and any(n for _, n in got.values())


def test_a_passage_of_fifty_words_goes_wherever_it_stands(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = " ".join(word() for _ in range(51)) + "."
    texts = [f"First {word()}. {passage} End {word()}.", f"{word()}\n{passage}\n{word()}", word()]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1] == texts[1].replace(passage + "\n", "")


def test_a_long_passage_goes_from_the_middle_of_sentences(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passages = [words(50) for _ in range(40)]
    docs = [(i, f"{words(rng.randrange(1, 30))} {p} {words(rng.randrange(1, 30))}", "")
            for i, p in enumerate(passages * 2)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(docs, DOCS)).collect()}
    for i, text, _ in docs:
        left = set(got[i].split())
        if i < 40:
            assert got[i] == text
        else:
            assert sum(w not in left for w in passages[i - 40].split()) >= 25
            assert left >= set(text.split()) - set(passages[i - 40].split())


def test_passages_of_short_lines_go_and_short_phrases_stay(spark):
    menu = "".join(f"- item {i}\n" for i in range(60))
    verse = " ".join(f"W{i}." for i in range(60))
    phrase = "at the end of a long day by the quiet river"
    texts = [f"Menu\n{menu}{verse} Once {phrase} they met.",
             f"Dishes\n{menu}Other\n{verse} Nobody was {phrase} when it rained."]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: f"Dishes\nOther\nNobody was {phrase} when it rained."}


def test_line_dedup_keeps_nothing_on_disk_for_texts_without_repeats(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "array_join(transform(sequence(1, 1000), "
                                       "i -> concat('w', id, 'x', i, '.')), ' ') as text").cache()
    assert docs.count() == 200
    context = spark.sparkContext
    folder = Path(shared_dir(spark).removeprefix("file:"))
    kept = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before, cached = kept(), context._jsc.getPersistentRDDs().size()
    out = line_dedup.drop_repeated_lines(docs)
    # 200,000 lines would take 8 bytes each.
    assert kept() - before < 200_000 and context._jsc.getPersistentRDDs().size() == cached
    assert out.where("__removed > 0").count() == 0
    docs.unpersist()


def test_line_dedup_of_odd_rows(spark):
    long = "A line that is repeated very often.\n" * 5000
    rows = [(None, "x" * 90, "s"), (1, None, None), (2, "", "s"), (3, long, "s"), (4, long, "s"),
            (4, long, "s")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as runs", "2 as id", "3 as window")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert len(got) == 6 and sorted(len(r.text or "") for r in got) == [0, 0, 0, 0, 36, 90]
    assert {r.runs for r in got} == {1}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def brute_targets(sizes):
    """Share by weight, cap, and share the excess again until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    goal, capped = dict.fromkeys(order, 0.0), set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        goal = {s: 2 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in free)
                for s in order}
        over = {s for s in free if goal[s] > 2 * sizes[s]}
        if not over:
            return goal
        capped |= over


def test_the_mix_takes_each_source_to_its_target(spark):
    rng = random.Random(12)
    rows = [(i, "w " * rng.choice([0, 1, 50, 300, 3000]), rng.choice(["b", "a", "é", "Z", None, "c"]))
            for i in range(120)] + [(200, None, "empty"), (None, "x y z", "a"), (5, "x", "a"), (5, "x", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    for block in (7, 1000):
        sizes, mix = mixing.mix_sources(docs, block_words=block)
        taken = mixing.taken_words(sizes, mix).collect()
        assert len(taken) == len(rows)
        by_source = Counter()
        for r in taken:
            by_source[r.source] += r.size
        want = brute_targets(dict(by_source))
        for s in by_source:
            mine = [r for r in taken if r.source == s]
            assert mine[0].target == pytest.approx(want[s]) and mine[0].source_size == by_source[s]
            assert sum(r.taken for r in mine) == pytest.approx(want[s], abs=0.5)
        assert all(r.taken <= 2 * r.size for r in taken)
    # Any stretch of the order holds a source in proportion to its share.
    slots = sorted(mix.join(sizes, "row").select("slot", "source").distinct().collect())
    half = [s for _, s in slots[:len(slots) // 2]]
    for s, n in Counter(s for _, s in slots).items():
        assert abs(half.count(s) - n / 2) <= 3
    copies = {r.id: r.slots for r in mixing.whole_copies(sizes, mix).collect() if r.slots}
    words, size, first = Counter(), Counter(), {}
    for r in taken:
        words[r.id] += r.taken
        size[r.id] += r.size
    for r in mix.where("pass = 0").join(sizes, "row").collect():
        first[r.id] = min(r.slot, first.get(r.id, r.slot))
    for i in size:
        slots = copies.get(i, [])
        assert abs(len(slots) * size[i] - words[i]) <= size[i] / 2
        assert slots[:1] == ([first[i]] if slots else []) and None not in slots
    mixed = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    rows_of = Counter(i for i, *_ in rows)
    assert Counter(mixed) == Counter({i: len(slots) * rows_of[i] for i, slots in copies.items()})
    firsts = [min(copies[i]) for i in dict.fromkeys(mixed)]
    assert firsts == sorted(firsts)
    empty, none = mixing.mix_sources(docs.limit(0))
    assert mixing.taken_words(empty, none).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_url_verdicts_equal_a_join_with_the_rules(spark, sf001):
    odd = [(1, None), (2, ""), (3, "no scheme/es/"), (4, "HTTP://WWW.Example.ORG/es/x?y#z"),
           (5, "x://org"), (6, "x://myexample.org/es/"), (7, "x://org/a://b/c"), (8, "x://a.com?/de/"),
           (9, "x://com/de/"), (9, "x://com/de/"), (10, "x://É.com/fr/\n?"), (None, "x://example.org/en/12")]
    pages = read_table(spark, sf001, "pages").select("page_id", "url").union(
        spark.createDataFrame(odd, "page_id bigint, url string"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.filter_urls(pages, rules).toPandas()
    con = duckdb.connect()
    con.register("pages", pages.toPandas())
    con.register("rules", rules.toPandas())
    key = lambda r: tuple("" if x is None or x != x else str(x) for x in r)
    number = lambda df: df.astype({"page_id": "Int64"}).astype(object).where(df.notna(), None)
    want = number(con.sql(URL_VERDICTS_SQL).df())
    assert sorted(map(key, number(got).itertuples(index=False))) == \
        sorted(map(key, want.itertuples(index=False)))
    assert set(got.verdict) == {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0
    assert set(url_filter.filter_urls(pages, rules.limit(0)).toPandas().verdict) == {"allow"}


def test_a_cascade_is_exact_for_every_key_of_the_corpus(spark):
    corpus = spark.range(20_000).selectExpr("concat('k', id) as key")
    cascade = url_filter.BloomCascade(corpus.where("hash(key) % 50 = 0"), corpus)
    assert len(cascade.levels) > 1
    assert corpus.where(cascade.has(corpus.key) != F.expr("hash(key) % 50 = 0")).count() == 0
