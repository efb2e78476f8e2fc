"""Log analytics without DuckDB SQL, checked against brute force on small inputs."""

from __future__ import annotations

import datetime as dt
import random

from tickstream.config import DEFAULT_METRICS
from tickstream.operators.lateness import watermark_drops

from tests.helpers import T0, trade_json

UTC = dt.timezone.utc
SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
          "timestamp timestamp, timestampType int")


def made_up_log(spark, n=300, seed=3):
    """Trades arriving out of order: most within seconds, some minutes or hours late,
    one far in the future, plus copies and an invalid record."""
    rng = random.Random(seed)
    rows, truth = [], []
    for i in range(n):
        t = rng.uniform(0, 3_000)
        lag = rng.choice([0.05, 0.3, 1, 2, 90, 200, 1_000, 4_000])
        if i == n // 2:
            t = 400_000
        value = trade_json(t, 10 + i % 5, symbol=rng.choice(["AAA", "BBB", "CCC"]))
        arrival = dt.datetime.fromtimestamp(T0 / 1000 + t + lag, UTC)
        part = i % 3
        rows.append((b"k", value.encode(), "t", part, i, arrival, 0))
        truth.append((arrival, part, i, T0 + round(t * 1000), value))
    rows.append((b"k", b"{broken", "t", 0, n, dt.datetime.fromtimestamp(T0 / 1000, UTC), 0))
    rows.append(rows[5])
    truth.append(truth[5])
    return spark.createDataFrame(rows, SCHEMA), truth


def test_watermark_drops_match_brute_force(spark):
    df, truth = made_up_log(spark)
    got = {(r.partition, r.offset): r.dropped_windows
           for r in watermark_drops(df).collect()}
    # Brute force: walk records in arrival order keeping the greatest event time seen.
    expected, seen_max = {}, None
    ordered = sorted(truth, key=lambda x: (x[0], x[1], x[2]))
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][:3] == ordered[i][:3]:
            j += 1
        group = ordered[i:j]
        for k, (arrival, part, off, ms, _) in enumerate(group):
            prior = seen_max if k == 0 else max(filter(None, [seen_max, group[0][3]]))
            if prior is not None:
                wm = prior - DEFAULT_METRICS.watermark_ms
                first_end = (ms // 10_000 + 1) * 10_000
                dropped = sum(1 for e in (first_end, first_end + 10_000, first_end + 20_000)
                              if e <= wm)
                if dropped:
                    expected[(part, off)] = dropped
        seen_max = max(filter(None, [seen_max] + [g[3] for g in group]))
        i = j
    assert got == expected
