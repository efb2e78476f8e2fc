"""Unwrapping feed frames into keyed trade records."""

from __future__ import annotations

import json

from tickstream.operators import frames as fr
from tickstream.operators.frames import (frame_rejects, frame_shape_counts, ingest_frames,
                                         unwrap_frames)

# Made-up feed frames: (frame, keys published, shape).
FRAMES = [
    ('{"e":"trade","s":"AAA"}', ["AAA"], "object"),
    ('{"stream":"x","data":{"e":"trade","s":"BBB"}}', ["BBB"], "envelope"),
    ('[{"e":"trade","s":"AAA"},5,null,{"e":"trade","s":"BBB"}]', ["AAA", "BBB"], "array"),
    ('[{"data":{"e":"trade","s":"AAA"}}]', [], "array"),
    ('{"e":"trade","s":"AAA","data":{"e":"ping"}}', [], "envelope"),
    ('{"e":"trade","s":"AAA","data":"{}"}', ["AAA"], "object"),
    ('{"e":"trade","s":7}', ["7"], "object"),
    ('{"e":"trade","s":7.50}', ["7.50"], "object"),
    ('[1,{"x":[2]},{"e":"trade","s":1e3}]', ["1e3"], "array"),
    ('{"data":{"s":-0.0,"e":"trade"}}', ["-0.0"], "envelope"),
    ('{"e":"trade","s":true}', ["true"], "object"),
    ('{"e":"trade","s":""}', [], "object"),
    ('{"e":"trade","s":null}', [], "object"),
    ('{"e":"trade","s":{"a":1}}', [], "object"),
    ('{"E":"trade","s":"AAA"}', [], "object"),
    ('[]', [], "array"),
    ('"just text"', [], "scalar"),
    ('not json', [], "unparseable"),
    ('{"e":"trade","s":"AAA"} more', [], "unparseable"),
    ('{"e":"trade","s":"AAA"}{}', [], "unparseable"),
    ('{"e":"trade","s":"AAA"},{}', [], "unparseable"),
    ('{"e":"trade","s":"AAA","m":{"x":1,"x":2}}', ["AAA"], "object"),
    ('', [], "unparseable"),
]


def frames_df(spark):
    rows = [(i, 0, None, f) for i, (f, _, _) in enumerate(FRAMES)]
    return spark.createDataFrame(rows, "frame_id long, conn_id long, received_at timestamp, "
                                       "frame string")


def test_ingest_frames_publishes_the_expected_keys(spark):
    got = {}
    for r in ingest_frames(frames_df(spark)).collect():
        got.setdefault(r.frame_id, []).append((r.position, r.record_key, r.record_value))
    for i, (frame, keys, _) in enumerate(FRAMES):
        published = sorted(got.get(i, []))
        assert [k for _, k, _ in published] == keys, frame
    # The value is the whole payload, extra fields included, compared as parsed JSON.
    env = got[1][0][2]
    assert json.loads(env) == {"e": "trade", "s": "BBB"}
    assert [p for p, _, _ in sorted(got[2])] == [0, 3]


def test_frame_rejects_and_shapes(spark):
    rejects = {r.frame_id: r.reason for r in frame_rejects(frames_df(spark)).collect()}
    for i, (frame, keys, shape) in enumerate(FRAMES):
        if keys:
            assert i not in rejects
        else:
            assert rejects[i] == ("unparseable" if shape == "unparseable" else "no_trade")
    shapes = {r.shape: (r.frames, r.records) for r in frame_shape_counts(frames_df(spark)).collect()}
    expected = {}
    for _, keys, shape in FRAMES:
        f, n = expected.get(shape, (0, 0))
        expected[shape] = (f + 1, n + len(keys))
    assert shapes == expected


def test_unwrap_frames_keeps_every_object_payload(spark):
    got = {(r.frame_id, r.position): r.event_type for r in unwrap_frames(frames_df(spark)).collect()}
    assert got[(2, 0)] == "trade" and got[(2, 3)] == "trade"
    assert (2, 1) not in got and (2, 2) not in got
    assert got[(4, 0)] == "ping"
    assert got[(14, 0)] is None
    assert (16, 0) not in got


def test_feed_replays_against_brute_force(spark):
    import datetime as dt
    # Made-up frames on two connections; connection 2 replays two texts after a reconnect.
    t = [dt.datetime(2025, 1, 1, 0, 0, s) for s in range(10)]
    rows = [
        (1, 1, t[0], '{"e":"trade","s":"AAA"}'),
        (2, 1, t[1], '[{"e":"trade","s":"AAA"},{"e":"trade","s":"BBB"}]'),
        (3, 1, t[2], "PONG"),
        (4, 2, t[3], '[{"e":"trade","s":"AAA"},{"e":"trade","s":"BBB"}]'),
        (5, 2, t[4], "PONG"),
        (6, 2, t[5], '{"e":"trade","s":"CCC"}'),
        (7, 1, t[6], "PONG"),
    ]
    df = spark.createDataFrame(rows, "frame_id long, conn_id long, received_at timestamp, "
                                     "frame string")
    got = {r.conn_id: (r.frames, r.records, r.replayed_frames, r.replayed_records)
           for r in fr.feed_replays(df).collect()}
    published = {1: 1, 2: 2, 3: 0, 4: 2, 5: 0, 6: 1, 7: 0}
    expected, seen = {}, set()
    for fid, conn, _, text in sorted(rows, key=lambda r: (r[2], r[0])):
        f, n, rf, rn = expected.get(conn, (0, 0, 0, 0))
        replay = text in seen
        seen.add(text)
        expected[conn] = (f + 1, n + published[fid], rf + replay, rn + published[fid] * replay)
    assert got == expected


def test_feed_connection_health_against_brute_force(spark):
    import datetime as dt
    import random
    rng = random.Random(11)
    # Made-up frames on three connections over several hours, one very busy.
    rows, fid = [], 0
    base = dt.datetime(2025, 1, 1)
    for conn, n in ((1, 300), (2, 5), (3, 1)):
        t = 0.0
        for _ in range(n):
            t += rng.choice([0.2, 1.5, 40, 3_000, 9_000])
            text = rng.choice(['{"e":"trade","s":"AAA"}', "PONG", '[{"e":"x"}]'])
            rows.append((fid, conn, base + dt.timedelta(seconds=t), text))
            fid += 1
    df = spark.createDataFrame(rows, "frame_id long, conn_id long, received_at timestamp, "
                                     "frame string")
    got = {r.conn_id: r for r in fr.feed_connection_health(df)
           .collect()}
    for conn in (1, 2, 3):
        mine = sorted(r for r in rows if r[1] == conn)
        times = sorted(r[2] for r in mine)
        gaps = [(b - a) // dt.timedelta(milliseconds=1) for a, b in zip(times, times[1:])]
        g = got[conn]
        assert g.frames == len(mine)
        assert g.unparseable_frames == sum(r[3] == "PONG" for r in mine)
        assert g.no_trade_frames == sum(r[3] == '[{"e":"x"}]' for r in mine)
        assert g.records == sum(r[3].startswith("{") for r in mine)
        assert g.max_gap_ms == (max(gaps) if gaps else None)


def test_frames_are_parsed_once(spark):
    plan = frame_rejects(frames_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
