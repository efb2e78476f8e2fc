"""Operators on single texts against plain Python, and on odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tickstream.llm import byte_bpe, pii, quality_classifier, quality_rules, token_files
from tickstream.llm.text_stats import describe
from tickstream.sources.tables import read_table

DOCS = "doc_id bigint, text string, id string, score string"


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.load_encoding(byte_bpe.default_ranks_path())


def random_texts(n=300, seed=1):
    """Short made-up texts with unusual white space, marks and scripts."""
    rng = random.Random(seed)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "re", "don't", "12", "½", "é", "中文",
             "\xa0", " ", "\x1c", "!", "...", "🙂", "\r\n", "ab" * 30, "　", "x y"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(n)] + ["", " ", "a" * 5000]


def test_tree_encoding_equals_encoding_the_whole(encoding):
    for leaf in (1, 7, 100):
        codec = byte_bpe.TreeCodec(encoding, leaf)
        for text in random_texts():
            ids = codec.encode(text)
            assert ids == encoding.encode_ordinary(text), (leaf, text)
            assert codec.decode(ids).decode() == text


def test_unit_encoder_equals_the_tokenizer_and_the_ranks(encoding):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.UnitEncoder(path, most=50)
    texts = random_texts()
    for _ in range(2):
        for text, coded in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(coded, "<u4").tolist() == encoder.tokenizer.encode(
                text, add_special_tokens=False).ids == encoding.encode_ordinary(text), text


def test_new_words_are_encoded_together(workdir):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.n_texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.n_texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    def encode(path):
        encoder = token_files.UnitEncoder(path)
        counted = encoder.tokenizer = Counted(encoder.tokenizer)
        got = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert got == counted.tokenizer.encode(text, add_special_tokens=False).ids
        return counted.n_texts

    words = [f"w{i}é" for i in range(1000)]
    text = " ".join(words)
    assert encode(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) <= 10
    # Ids of whole words do not tell how many bytes they stand for.
    whole = tokenizers.Tokenizer(tokenizers.models.WordLevel(
        {w: i for i, w in enumerate(words)}, unk_token=words[0]))
    whole.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    whole.save(f"{workdir}/words.json")
    assert encode(f"{workdir}/words.json") > 999


def test_packed_ids_come_back_whole_and_one_by_one():
    rng = np.random.default_rng(3)
    for n in (0, 1, 511, 512, 513, 5000):
        for top in (200, 60_000, 2 ** 32 - 1):
            ids = rng.integers(0, top, n).astype(np.uint32)
            chunks, more, ranks = token_files.pack(ids)
            assert token_files.unpack(chunks, more).tolist() == ids.tolist()
            assert all(token_files.token_at(chunks, more, ranks, i) == ids[i]
                       for i in range(0, n, 37))


def test_token_files_hold_every_document_in_order(spark, sf001, workdir, encoding):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10 ** 6, None), (-1, "")], docs.schema))
    token_files.write_tokens(docs, f"{workdir}/tokens", segment_tokens=5000)
    got = {r.doc_id: r for r in token_files.read_documents(spark, f"{workdir}/tokens").collect()}
    start = 0
    for doc_id, text in sorted(docs.collect()):
        ids = np.array(encoding.encode_ordinary(text or "") + [0], "<u4")
        row = got.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not got


def brute_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w in set(windows) if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_rule_statistics_equal_counting_one_by_one():
    rng = random.Random(5)
    texts = random_texts() + [" ".join(rng.choices("abc", k=k)) for k in range(40)]
    texts += ["a b c d e f " * 3, "x\nx\n \nx", "one two three four five"]
    for text in texts:
        assert describe(text)[0] == brute_stats(text), text


BASE = {  # the forms as single patterns, without the search's shortcuts
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
              "card": lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s)),
              "phone": lambda s: 8 <= len(digits(s)) <= 15}
    return {k: [m.span() for m in re.finditer(p, text) if checks[k](m.group())]
            for k, p in BASE.items()}


def test_proven_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    # Made-up fragments that combine into near misses of personal data.
    parts = ["a", "x.y", "@", "@b.com", ".", "-", "_", " ", "1.2.3.4", "255", "256", "007", "+", "+1 (5",
             "55) 010-9999", "4111 1111 1111 1111", "4111111111111112", "9", "%", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = pii.find_spans(text)
        assert {k: found[k] for k in BASE} == brute_spans(text), text


def test_context_and_checksums_decide_on_other_spans():
    # Published example numbers, not real ones.
    found = pii.find_spans("IBAN DE89 3704 0044 0532 0130 00, call 555-010-9999, or 555-010-8888.")
    assert found["iban"] == [(5, 32)] and len(found["national_phone"]) == 2
    found = pii.find_spans("DE89 3704 0044 0532 0130 01 and 555-010-9999 and 078-05-1120")
    assert not any(found.values())
    assert pii.find_spans("SSN 078-05-1120")["national_id"] == [(4, 15)]


def test_account_numbers_end_where_their_country_says():
    # Published example numbers, not real accounts.
    for iban in ("AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO9386011117947",
                 "PL61 1090 1014 0000 0712 1981 2874", "MT84MALT011000012345MTLCAST001S"):
        for after in ("", " BIC OPSKATWW", " A", ", x"):
            assert pii.find_spans(f"to {iban}{after}")["iban"] == [(3, 3 + len(iban))], iban + after
    assert not pii.find_spans("AT61 1904 3002 3457 3202 and ZZ61 1904 3002 3457 3201")["iban"]


def test_context_decides_on_secrets_and_short_cards():
    # Made-up credentials and a published test card number.
    value = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    assert pii.find_spans(f'token = "{value}"')["secret"] == [(9, 49)]
    assert pii.find_spans(f"AWS_SECRET_KEY={value}, commit")["secret"] == [(15, 55)]
    assert not pii.find_spans(f"commit {value}")["secret"]
    assert not pii.find_spans("the token internationalisation")["secret"]
    assert pii.find_spans("-----BEGIN RSA PRIVATE KEY-----")["private_key"] == [(0, 31)]
    assert pii.find_spans("Amex 3782 822463 10005")["short_card"] == [(5, 22)]
    assert not pii.find_spans("no. 3782 822463 10005")["short_card"]


def test_scored_spans_never_touch_proven_ones():
    text = "key a1b2c3d4e5f6a7b8c9@mail.example, call 555-010-9999 " * 20_000
    started = time.monotonic()
    found = pii.find_spans(text)
    assert len(found["email"]) == len(found["national_phone"]) == 20_000 and not found["secret"]
    assert time.monotonic() - started < 20


def test_very_long_runs_take_linear_time():
    for text in ("a" * 10 ** 6, "1" * 10 ** 6, "1." * 10 ** 5, "+1" * 10 ** 5, "a@" * 10 ** 5):
        pii.find_spans(text)
        describe(text)


def odd_docs(spark):
    rows = [(1, None, "x", "y"), (None, "some words here", None, None), (2, "", "x", "y"),
            (3, "same text twice " * 9, "x", "y"), (3, "same text twice " * 9, "x", "y"),
            (4, "word " * 200_000, "x", "y")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("operator", [
    lambda d: pii.find_personal_data(d), lambda d: byte_bpe.round_trips(d),
    lambda d: byte_bpe.encode_texts(d, ["doc_id", "id"]),
    lambda d: quality_rules.apply_rules(d, None),
    lambda d: quality_classifier.score_quality(d, None, ["doc_id", "id"])])
def test_odd_rows_and_empty_tables(spark, operator):
    docs = odd_docs(spark)
    rows = operator(docs).collect()
    assert len(rows) == 6
    assert len({str(r) for r in rows if r.doc_id == 3}) == 1
    assert operator(docs.limit(0)).collect() == []


def test_round_trip_digests(spark, encoding):
    text = "Naïve text, twice.\n Naïve text, twice."
    row = byte_bpe.round_trips(spark.createDataFrame([(1, text, "", "")], DOCS)).first()
    ids = encoding.encode_ordinary(text)
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def held_out_rows(spark, data_root):
    from tickstream.llm.jobs import held_out
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    return read_table(spark, f"{data_root}/sf0.1", "documents"), labels, held_out("doc_id")


def test_classifier_and_rules_on_held_out_labels(spark, data_root):
    docs, labels, out = held_out_rows(spark, data_root)
    model = quality_classifier.fit_quality(docs.where(~out), labels.where(~out))
    scored = quality_classifier.score_quality(docs.where(out), model, ["doc_id"])
    right = scored.join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.98
    forest = quality_rules.fit_rules(docs.where(~out), labels.where(~out))
    judged = quality_rules.apply_rules(docs.where(out), forest).join(labels, "doc_id")
    shares = dict(judged.where("not base_failed").groupBy("quality")
                  .agg({"kept": "count"}).collect())
    kept = dict(judged.where("kept").groupBy("quality").count().collect())
    assert kept[1] > 0.97 * shares[1] and kept.get(0, 0) < 0.1 * shares[0]


def test_fitting_without_good_labels(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(3, None), (None, 1), (2, 0)], "doc_id bigint, quality int")
    assert quality_classifier.fit_quality(docs, labels) is None
    assert quality_rules.fit_rules(docs, labels) is None


def test_rules_learn_from_every_labelled_document(spark):
    ids = spark.range(21_000).select(F.col("id").alias("doc_id"))
    # Made-up texts. The few bad ones come last by the hash of their id, so that a part of the
    # labelled documents in that order would hold none of them.
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(40).collect()]
    bad = F.col("doc_id").isin(last)
    words = F.expr("concat_ws(' ', transform(sequence(1, 12 + doc_id % 9), i -> concat('w', i * doc_id)))")
    docs = ids.select("doc_id", F.when(bad, F.translate(words, "w", "#")).otherwise(words).alias("text"))
    forest = quality_rules.fit_rules(docs, ids.select("doc_id", (~bad).cast("int").alias("quality")))
    judged = quality_rules.apply_rules(docs, forest).groupBy(bad.alias("bad")).agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.bad: r.kept for r in judged.collect()}
    assert kept[True] == 0 and kept[False] > 0.98


def test_a_small_sample_of_unlabelled_text_fits_like_all_of_it():
    rng = np.random.default_rng(8)
    good, bad = rng.normal(0, 1, (500, 3)), rng.normal(1.5, 1, (3000, 3))
    web = np.concatenate([rng.normal(0, 1, (2000, 3)), bad])
    fit = quality_classifier.fit_positive_unlabelled

    def over_all(model):
        risk, slope = quality_classifier._risk_and_slope(model.inputs(web), model.weights)
        return risk / len(web), slope / len(web)

    whole, sample = fit(good, web, 0.4), web[rng.choice(len(web), 150, False)]
    far = lambda model: np.abs(model.score(web) - whole.score(web)).mean()
    assert far(fit(good, sample, 0.4, over_all)) < 0.5 * far(fit(good, sample, 0.4))
