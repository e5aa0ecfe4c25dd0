"""Graph algorithms over a vertex table and an undirected edge table.

Both run as iterated DataFrame joins and aggregations. Lineage is cut with a
reliable checkpoint in the session's checkpoint folder every few rounds
(``workspace.reliable_checkpoint``), so a lost executor recomputes at most
those rounds and query plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.workspace import reliable_checkpoint


def _both_directions(edges: DataFrame, a: str, b: str, *extra: str) -> DataFrame:
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    back = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(
    vertices: DataFrame, edges: DataFrame, a: str = "tag_a", b: str = "tag_b"
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Every edge points from its larger end to its smaller one. A round first
    links each vertex's larger neighbours, then its smaller ones, to the least
    vertex around it. Components shrink towards stars around their least vertex
    in a number of rounds that grows with the logarithm of their size, however
    long their paths are. It ends when a round changes nothing. Returns
    ``(vertex, component)``.
    """
    ends = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links, before = reliable_checkpoint(ends.distinct()), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = _both_directions(links, "u", "v")
        least = both.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("src", "m"))
        up = both.where("dst > src").join(least, "src").select(F.col("dst").alias("u"), F.col("m").alias("v")).distinct()
        root = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(root, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = reliable_checkpoint(down.unionByName(root.withColumnRenamed("m", "v")).distinct())
    stars = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return vertices.select("vertex").distinct().join(stars, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def weighted_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    a: str = "tag_a",
    b: str = "tag_b",
    weight: str = "n_posts",
    damping: float = 0.85,
    tol: float = 1e-11,
    rounds_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank over undirected weighted edges; returns ``(vertex, rank)``.

    rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u) w(u,v)/W(u)
    + sum of ranks of vertices without edges / N), with W(u) the total edge
    weight of u. Vertices without edges all hold the same rank, whose fixed
    point is closed-form, so each round is one join and one aggregation over
    the edges. Every ``rounds_per_checkpoint`` rounds the ranks are
    checkpointed and the largest change is measured; iteration stops when no
    rank moved by more than ``tol`` in a round, which bounds the remaining
    error by about ``tol * d / (1 - d)``.
    """
    vs = vertices.select("vertex").distinct()
    adj = _both_directions(edges, a, b, weight).groupBy("src", "dst").agg(F.sum(weight).alias("w"))
    out_w = adj.groupBy("src").agg(F.sum("w").alias("total_w"))
    adj = reliable_checkpoint(
        adj.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("share"))
    )
    connected = adj.select(F.col("src").alias("vertex")).distinct()
    n = vs.count()
    n_conn = connected.count()
    if n == 0:
        return vs.select("vertex", F.lit(None).cast("double").alias("rank"))
    n_dangling = n - n_conn
    teleport = (1.0 - damping) / n
    # Fixed point of the shared rank r of edgeless vertices: r = t + d*n_d*r/N.
    r_dangling = teleport / (1.0 - damping * n_dangling / n)
    base = teleport + damping * n_dangling * r_dangling / n
    ranks = reliable_checkpoint(connected.select("vertex", F.lit(1.0 / n).alias("rank")))
    while True:
        prev = ranks
        for _ in range(rounds_per_checkpoint):
            contrib = adj.join(ranks.withColumnRenamed("vertex", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("share")).alias("c")
            )
            ranks = contrib.select(
                F.col("dst").alias("vertex"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank")
            )
        ranks = reliable_checkpoint(ranks)
        delta = (
            ranks.join(prev.withColumnRenamed("rank", "old"), "vertex")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        if delta is None or delta <= tol:
            break
    dangling = vs.join(connected, "vertex", "left_anti").select(
        "vertex", F.lit(r_dangling).alias("rank")
    )
    return ranks.unionByName(dangling)
