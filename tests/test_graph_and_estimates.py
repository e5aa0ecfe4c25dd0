"""Graph jobs against plain-Python versions; estimates against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from postflow.operators import tags as tag_ops
from postflow.operators.graph import connected_components, weighted_pagerank
from postflow.plans import hashtag_analytics, summary_jobs, topic_reports
from postflow.streaming import topic_jobs
from tests.conftest import data_dir


def store_rows(spark, path):
    return summary_jobs.merged_store(spark, path).collect()


def graph_of(rows):
    vertices, weights = set(), Counter()
    for r in rows:
        tags = sorted({h.hashtag for h in r.hashtags})
        vertices.update(tags)
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                weights[(a, b)] += 1
    return vertices, weights


def test_components_match_union_find(spark):
    path = data_dir("sf0.01")
    vertices, weights = graph_of(store_rows(spark, path))
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in weights:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[find(v)].append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    got = {r.hashtag: r.component for r in hashtag_analytics.hashtag_communities(spark, path).collect()}
    assert got == want


def test_components_of_a_chain(spark):
    # A made-up path graph a-b-c-d plus an isolated vertex e.
    v = spark.createDataFrame([(x,) for x in "abcde"], "vertex string")
    e = spark.createDataFrame([("c", "d"), ("b", "c"), ("a", "b")], "tag_a string, tag_b string")
    got = {r.vertex: r.component for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_pagerank_matches_power_iteration(spark):
    path = data_dir("sf0.01")
    vertices, weights = graph_of(store_rows(spark, path))
    n = len(vertices)
    adj = defaultdict(dict)
    for (a, b), w in weights.items():
        adj[a][b] = w
        adj[b][a] = w
    rank = {v: 1 / n for v in vertices}
    for _ in range(1000):
        dangling = sum(rank[v] for v in vertices if v not in adj)
        new = {}
        for v in vertices:
            s = sum(rank[u] * adj[u][v] / sum(adj[u].values()) for u in adj.get(v, {}))
            new[v] = 0.15 / n + 0.85 * (s + dangling / n)
        done = max(abs(new[v] - rank[v]) for v in vertices) < 1e-15
        rank = new
        if done:
            break
    got = {r.hashtag: r.rank for r in hashtag_analytics.hashtag_pagerank(spark, path).collect()}
    assert set(got) == vertices
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in vertices)


def test_pagerank_with_edgeless_vertices(spark):
    # A made-up graph: a triangle with one heavy edge and two isolated vertices.
    v = spark.createDataFrame([(x,) for x in "abcde"], "vertex string")
    e = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("a", "c", 1)], "tag_a string, tag_b string, n_posts long")
    got = {r.vertex: r.rank for r in weighted_pagerank(v, e).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert abs(got["d"] - got["e"]) < 1e-12
    assert got["a"] == max(got.values())


def test_distinct_users_estimate_within_bounds(spark):
    path = data_dir("sf0.01")
    users = defaultdict(set)
    for r in store_rows(spark, path):
        for h in {h.hashtag for h in r.hashtags}:
            if r.user_name is not None:
                users[h].add(r.user_name)
    got = {r.hashtag: r.n_users_est for r in hashtag_analytics.approx_distinct_users_per_hashtag(spark, path).collect()}
    for tag, est in got.items():
        true = len(users.get(tag, ()))
        assert abs(est - true) <= (2 if true <= 40 else 0.05 * true)


def test_heavy_hitters_rule(spark):
    path = data_dir("sf0.01")
    uses = Counter(h.hashtag for r in store_rows(spark, path) for h in r.hashtags)
    total = sum(uses.values())
    got = {r.hashtag: r.est_uses for r in hashtag_analytics.approx_top_hashtags(spark, path).collect()}
    assert {t for t, n in uses.items() if n >= 0.01 * total} <= set(got)
    assert all(uses[t] >= 0.005 * total for t in got)
    assert all(abs(got[t] - uses[t]) <= 0.001 * total for t in got)


def test_hourly_distinct_posts_estimate(spark):
    path = data_dir("sf0.01")
    valid = topic_reports.parse_tweets(spark, path).join(
        spark.read.parquet(f"{path}/topic_messages.parquet").select("partition", "offset", "timestamp"),
        ["partition", "offset"],
    ).collect()
    ids = defaultdict(set)
    for r in valid:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        ids[hour].add(r.id)
    got = {r.window_start: r.n_ids_est for r in topic_jobs.approx_distinct_posts_hourly(spark, path).collect()}
    assert set(got) == set(ids)
    for hour, est in got.items():
        true = len(ids[hour])
        assert abs(est - true) <= (2 if true <= 60 else 0.03 * true)
        assert not math.isnan(est)


def test_user_activity_counts_null_user_as_a_group(spark):
    # Summaries made up for this test, one of them without a user name.
    rows = [
        (1, "u", "l", "c", [("a",), ("b",), ("a",)]),
        (2, None, "l", "c", [("b",)]),
        (3, "u", "l", "c", [("b",), ("b",)]),
    ]
    df = spark.createDataFrame(rows, "_id long, user_name string, location string, created string, hashtags array<struct<hashtag:string>>")
    got = {r.user_name: tuple(r)[1:] for r in tag_ops.user_activity(df).collect()}
    assert got == {"u": (2, 5, 2, "b"), None: (1, 1, 1, "b")}
