"""Bucketed previous-row and sessions equal a plain per-key scan."""

from datetime import datetime, timedelta
import random

from fleetzones.operators.sequences import previous_in_order, sessionize


def _rows(seed=7):
    rnd = random.Random(seed)
    t0 = datetime(2024, 1, 1)
    rows = []
    for plate in ["hot", "a", "b", ""]:
        n = 400 if plate == "hot" else 30
        times = sorted({t0 + timedelta(seconds=rnd.randint(0, 5 * 3600)) for _ in range(n)})
        for t in times:
            rows.append((plate, t, rnd.random()))
    return rows


def test_previous_matches_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {(r["k"], r["t"]): r["prev_v"] for r in
           previous_in_order(df, ["k"], ["t"], ["v"], bucket_seconds=600).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted(r for r in rows if r[0] == k)
        for i, r in enumerate(seq):
            want[(k, r[1])] = seq[i - 1][2] if i else None
    assert got == want


def test_sessions_match_scan(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {(r["k"], r["t"]): r["session_start"] for r in
           sessionize(df, ["k"], ["t"], gap_seconds=300, bucket_seconds=900).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted(r for r in rows if r[0] == k)
        start = None
        for i, r in enumerate(seq):
            if i == 0 or (r[1] - seq[i - 1][1]).total_seconds() > 300:
                start = r[1]
            want[(k, r[1])] = start
    assert got == want
