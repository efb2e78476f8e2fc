"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import math

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms


def records(spark, values):
    """A log-records DataFrame from value strings (None for a tombstone)."""
    rows = [(b"K", None if v is None else v.encode("utf-8"), "t", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def trade_json(t_s: float, price, symbol="AAA", e="trade"):
    """Wire JSON of one trade at ``t_s`` seconds after T0."""
    p = price if isinstance(price, str) else repr(float(price))
    return ('{"e":"%s","E":%d,"s":"%s","p":"%s","q":"1"}'
            % (e, T0 + int(round(t_s * 1000)), symbol, p))


def same(a, b, rel=1e-9):
    """Equality of values, with NaN equal to NaN and doubles within ``rel``."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_equal(left, right, key):
    """Compare two lists of dicts keyed by ``key``; returns a list of differences."""
    lk = {tuple(r[k] for k in key): r for r in left}
    rk = {tuple(r[k] for k in key): r for r in right}
    diffs = []
    for k in set(lk) | set(rk):
        if k not in lk or k not in rk:
            diffs.append(("missing", k, k in lk, k in rk))
            continue
        for c in lk[k]:
            if c in rk[k] and not same(lk[k][c], rk[k][c]):
                diffs.append((k, c, lk[k][c], rk[k][c]))
    return diffs


def land_batches(spark, batches, source: str, staging: str, start: int = 0):
    """Land each list of trade values as one Parquet file in ``source``, with increasing
    modification times, so a file stream reads them as consecutive micro-batches."""
    import glob
    import os
    import shutil
    import time

    os.makedirs(source, exist_ok=True)
    base = time.time() - 10_000
    for i, values in enumerate(batches, start=start):
        out = f"{staging}/b{i}"
        records(spark, values).coalesce(1).write.mode("overwrite").parquet(out)
        (part,) = glob.glob(f"{out}/part-*.parquet")
        dst = f"{source}/batch-{i:04d}.parquet"
        shutil.copyfile(part, dst)
        os.utime(dst, (base + i, base + i))
