"""Sessions split by time, checked against a direct per-user scan."""

from __future__ import annotations

import datetime as dt
import random

from postflow.operators.sessions import sessions


def plain_sessions(posts, gap_s):
    by_user = {}
    for u, t in posts:
        if u is not None and t is not None:
            by_user.setdefault(u, []).append(t)
    out = set()
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > gap_s:
                out.add((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((u, start, prev, n))
    return out


def test_hot_user_with_sessions_across_days(spark):
    # Posting times made up for this test: one account posts every 20 minutes
    # for three days (one long session across day boundaries), others sparsely,
    # with exact 30-minute gaps, repeated times and a null user.
    base = dt.datetime(2026, 3, 2, 22, 0, 0)
    posts = [("hot", base + dt.timedelta(minutes=20 * i)) for i in range(3 * 72)]
    posts += [("hot", base + dt.timedelta(days=5)), ("hot", base + dt.timedelta(days=5))]
    posts += [("edge", base), ("edge", base + dt.timedelta(minutes=30)), ("edge", base + dt.timedelta(minutes=60, seconds=1))]
    rnd = random.Random(3)
    posts += [(f"u{rnd.randint(0, 5)}", base + dt.timedelta(seconds=rnd.randint(0, 4 * 86400))) for _ in range(300)]
    posts += [(None, base)]
    df = spark.createDataFrame(posts, "user_name string, ts timestamp")
    got = {tuple(r) for r in sessions(df, "user_name", "ts", gap_s=1800).collect()}
    assert got == plain_sessions(posts, 1800)
