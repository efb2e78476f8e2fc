"""Aligned tokens against a plain comparison of both tokenizers' byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickstream.llm import alignment

# Made-up texts with odd white space, marks that stand for spaces, and strings of special tokens.
PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "don't", "12", "é", "é", "中文", "\xa0", "!",
         "...", "🙂", "\r\n", "});\r\n", "ab" * 30, "　", "x y", "<s>", "<|endoftext|>", ""]


def made_texts(n=250):
    rng = random.Random(6)
    return ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(n)] + [
        "", " ", "   ", "a ", " a", "\n", "▁", "a▁b", "x" * 3000, "word " * 3000, None]


@pytest.fixture(scope="module")
def plain():
    """Ids and end bytes of a text's tokens by each tokenizer; None for texts without tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(f"{folder}/piece_bpe_32k.model")

    def ends(pieces):
        at = 0
        for p in pieces:
            at += len(p)
            yield at

    def of(text):
        if not text:
            return None
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        # A character of a byte-level token stands for one byte.
        a_bytes = [b"x" * len(first.id_to_token(i)) for i in a]
        b_bytes = [b"x" if second.is_byte(i) else
                   second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if "▁" in text:
            return None
        return a, list(ends(a_bytes)), b, list(ends(b_bytes))
    return of


def plain_groups(coded):
    a, ends_a, b, ends_b = coded
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(f"{','.join(map(str, a[i:to_i]))}|{','.join(map(str, b[j:to_j]))}")
        links.append((a[to_i - 1], b[to_j - 1]))
        i, j = to_i, to_j
    return ";".join(groups), links


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_groups_and_link_counts_equal_plain_counting(spark, plain, most):
    texts = made_texts() + ["the x y the"] * 30
    # Row numbers are no ids: they repeat, and one is missing.
    docs = spark.createDataFrame([(i // 2 if i else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, `my note: n` int")
    got = alignment.rate_links(alignment.align_texts(docs, ["doc_id", "my note: n"]), most=most)
    got = {r["my note: n"]: r for r in got.collect()}
    assert len(got) == len(texts)
    want = [plain_groups(c) if (c := plain(t)) else ("", []) for t in texts]
    counts = Counter(link for _, links in want for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, (text, (groups, links)) in enumerate(zip(texts, want)):
        row, coded = got[i], plain(text)
        assert row["__groups"] == groups, repr(text)
        assert [(x >> 32, x & 0xFFFFFFFF) for x in row["__links"]] == links
        assert (row["__n_a"], row["__n_b"]) == ((len(coded[0]), len(coded[2])) if coded else (0, 0))
        assert row["__count_sum"] == sum(counts[x] for x in links)
        assert row["__n_best"] == sum(counts[x] == highest[x[1]] for x in links)


def test_an_empty_table_aligns_to_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.rate_links(alignment.align_texts(docs, ["doc_id"])).count() == 0
