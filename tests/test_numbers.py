"""The strict number parsers against a regular-expression statement of their grammar."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tickstream.functions.numbers import parse_decimal, parse_integer

DECIMAL = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)")
INTEGER = re.compile(r"[+-]?[0-9]+")
EDGES = "".join(chr(i) for i in range(33))


def samples(n=4000, seed=5):
    rng = random.Random(seed)
    alphabet = "0123456789+-.eE" * 3 + "xdfn _,"
    words = ["NaN", "Infinity", "-Infinity", "+NaN", "inf", "nan", "1d", "0x1p3", "1e", ".",
             "", "+", "-.5", "5.", "1e+5", "1E-5", "１２"]
    out = []
    for _ in range(n):
        body = (rng.choice(words) if rng.random() < 0.2 else
                "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
        pad = lambda: "".join(rng.choice(" \t\n\x00\x1f") for _ in range(rng.randint(0, 2)))
        out.append(pad() + body + pad())
    return out


def expected_decimal(text):
    t = text.strip(EDGES)
    if not DECIMAL.fullmatch(t):
        return None
    return float(t.replace("Infinity", "inf"))


def expected_integer(text):
    t = text.strip(EDGES)
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def test_parsers_accept_exactly_their_grammar(spark):
    texts = samples() + ["99999999999999999999", "-9223372036854775808", "1" * 400]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_decimal(F.col("t")).alias("d"),
                     parse_integer(F.col("t")).alias("i")).collect()
    for r in rows:
        want = expected_decimal(r.t)
        if want is None or r.d is None:
            assert want is None and r.d is None, repr(r.t)
        elif math.isnan(want):
            assert math.isnan(r.d), repr(r.t)
        else:
            assert r.d == want, repr(r.t)
        assert r.i == expected_integer(r.t), repr(r.t)
