"""Burst scores, offset gaps and per-user labels against direct computation."""

from __future__ import annotations

import math
from collections import Counter

from postflow.operators.messages import offset_gaps
from postflow.plans import hashtag_analytics, sentiment_jobs, topic_reports
from tests.conftest import data_dir


def test_offset_gaps_match_a_scan(spark):
    # Offsets made up for this test: gaps inside and across buckets, a
    # repeated offset, a one-offset partition and a null partition.
    present = {0: [0, 1, 2, 5, 6, 9, 10, 11, 30, 30, 31, 55], 1: [7], 2: list(range(20)) + [26]}
    rows = [(p, o) for p, os in present.items() for o in os] + [(None, 3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = {tuple(r) for r in offset_gaps(df, bucket_size=10).collect()}
    want = set()
    for p, os in present.items():
        s = sorted(set(os))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    assert got == want


def test_topic_gaps_run_on_the_topic(spark):
    rows = topic_reports.topic_offset_gaps(spark, data_dir("sf0.01")).collect()
    assert all(r.n_missing > 0 and r.gap_end >= r.gap_start for r in rows)


def test_trend_zscores_match_direct_computation(spark):
    path = data_dir("sf0.01")
    hourly = {(r.hashtag, r.hour): r.n_posts for r in hashtag_analytics.hashtag_hourly_counts(spark, path).collect()}
    got = {(r.hashtag, r.hour): r for r in hashtag_analytics.hashtag_trend_zscore(spark, path).collect()}
    assert set(got) == set(hourly)
    import datetime as dt

    for (tag, hour), r in got.items():
        base = [hourly.get((tag, hour - dt.timedelta(hours=k)), 0) for k in range(1, 25)]
        mean = sum(base) / 24
        std = math.sqrt(max(sum(x * x for x in base) / 24 - mean * mean, 0.0))
        assert abs(r.baseline_mean - mean) < 1e-9 and abs(r.baseline_std - std) < 1e-9
        assert (r.z is None) == (std == 0)
        if r.z is not None:
            assert abs(r.z - (r.n_posts - mean) / std) < 1e-9


def test_sentiment_by_user_aggregates_labels(spark):
    path = data_dir("sf0.01")
    rows = sentiment_jobs.labelled_english(spark, path, keep=("user_name",)).collect()
    want = Counter((r.user_name, r.sentiment) for r in rows)
    got = {(r.user_name, r.sentiment): r.n for r in sentiment_jobs.sentiment_by_user(spark, path).collect()}
    assert got == dict(want)
