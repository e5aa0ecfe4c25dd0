"""Nearest vectors by cosine, from one navigable small-world graph per shard.

Vectors of one direction are collapsed first. Shards of bounded size are built into
hierarchical graphs: every vector is on the ground layer, one in sixteen also on
the layer above, and so on. A layer's links are a flat array with a fixed number
of places for each node. Searches go down the layers with a set of best nodes
found so far, for a block of queries at once. A shard meets a large part of the
queries in one group, block by block, so that it is seldom sent more than once.
Results of all shards are merged, and scores computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import reliable_checkpoint

SHARD_VECTORS = 4096
#: Decimals to which vectors of one direction agree, relative to their largest component.
DECIMALS = 10
#: Queries searched at once, and queries that a shard meets in one group.
QUERY_BLOCK, QUERY_PART = 1024, 1 << 15
#: Nearest nodes considered for a node's links, links that it keeps itself, places for these and links back.
CONSIDERED, OWN_LINKS, LINKS = 48, 16, 32
#: One in so many nodes is also on the next layer.
THINNING = 16
#: Best nodes that a search keeps.
BREADTH = 96

_INDEX = "shard int, dim int, keys array<bigint>, vectors array<double>, nodes array<int>, starts array<int>, links array<int>"
_FOUND = pa.schema([("asked", pa.int64()), ("key", pa.int64()), ("score", pa.float64())])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def layer_links(unit: np.ndarray) -> np.ndarray:
    """Links between the rows of one layer; -1 marks free places.

    A node links to near ones that are nearer to it than to any node it already
    links to, so that links lead in all directions, and is linked back.
    """
    n = len(unit)
    near = unit @ unit.T
    np.fill_diagonal(near, -np.inf)
    count = min(CONSIDERED, n - 1)
    if count < 1:
        return np.full((n, LINKS), -1, np.int32)
    rows = np.arange(n)
    found = np.argpartition(-near, count - 1, axis=1)[:, :count]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)
    own, kept = np.full((n, OWN_LINKS), -1), np.zeros(n, int)
    for k in range(count):
        node = found[:, k]
        hidden = ((near[node[:, None], own] > near[rows, node][:, None]) & (own >= 0)).any(axis=1)
        take = ~hidden & (kept < OWN_LINKS)
        own[rows[take], kept[take]] = node[take]
        kept += take
    a, b = np.repeat(rows, OWN_LINKS)[own.ravel() >= 0], own.ravel()[own.ravel() >= 0]
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    a, b = pairs // n, pairs % n
    order = np.lexsort((-near[a, b], a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, LINKS), -1, np.int32)
    fits = place < LINKS
    links[a[fits], place[fits]] = b[fits]
    return links


def build(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and links of each layer, from the top down, and where each layer starts."""
    unit = _unit(vectors)
    order = np.argsort((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(1), kind="stable")
    sizes = [len(keys)]
    while sizes[-1] > 2 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    nodes, links = [], []
    for size in reversed(sizes):
        layer = order[:size]
        local = layer_links(unit[layer])
        nodes.append(layer)
        links.append(np.where(local >= 0, layer[local], -1))
    return np.concatenate(nodes), np.cumsum([0, *sizes[::-1]]), np.concatenate(links)


def search(unit: np.ndarray, queries: np.ndarray, nodes: np.ndarray, starts: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The best nodes found for each query, best first; -1 where there are fewer."""
    n, rows = len(unit), np.arange(len(queries))
    best = np.full((len(queries), BREADTH), -1)
    top = nodes[: starts[1]][:BREADTH]
    best[:, : len(top)] = top
    score = np.where(best >= 0, np.einsum("qd,qkd->qk", queries, unit[best]), -np.inf)
    for begin, end in zip(starts, starts[1:]):
        of_node = np.full((n, LINKS), -1)
        of_node[nodes[begin:end]] = links[begin:end]
        seen = np.zeros((len(queries), n + 1), bool)  # one more for free places
        seen[rows[:, None], best] = True
        seen[:, n] = True
        done = best < 0
        while len(active := np.flatnonzero(~done.all(axis=1))):
            turn = np.where(done[active], -np.inf, score[active]).argmax(axis=1)
            done[active, turn] = True
            new = of_node[best[active, turn]]
            new = np.where(seen[active[:, None], new], -1, new)
            seen[active[:, None], new] = True
            near = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[active], unit[new]), -np.inf)
            nodes_, scores = np.hstack([best[active], new]), np.hstack([score[active], near])
            over = np.hstack([done[active], new < 0])
            keep = np.argpartition(-scores, BREADTH - 1, axis=1)[:, :BREADTH]
            best[active], score[active], done[active] = (np.take_along_axis(x, keep, 1) for x in (nodes_, scores, over))
    return np.take_along_axis(best, np.argsort(-score, axis=1, kind="stable"), 1)


def _matrix(values: pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in values.chunks]).reshape(-1, dim)


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    shard, dim = (k.as_py() for k in key)
    keys, vectors = rows["key"].to_numpy(), _matrix(rows["v"], dim)
    nodes, starts, links = build(keys, vectors)
    types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()), *[pa.list_(pa.int32())] * 3)
    values = (shard, dim, keys, vectors.ravel(), nodes, starts, links.ravel())
    names = ("shard", "dim", "keys", "vectors", "nodes", "starts", "links")
    return pa.table({name: pa.array([value], kind) for name, value, kind in zip(names, values, types)})


def _search_shard(k: int):
    def searched(key: tuple, shards: pa.Table, asking: pa.Table) -> pa.Table:
        blocks = []
        if shards.num_rows and asking.num_rows:
            dim, row = key[1].as_py(), {name: shards[name][0].values.to_numpy(zero_copy_only=False) for name in ("keys", "vectors", "nodes", "starts", "links")}
            vectors, links = row["vectors"].reshape(-1, dim), row["links"].reshape(-1, LINKS)
            unit = _unit(vectors)
            for start in range(0, asking.num_rows, QUERY_BLOCK):
                block = asking.slice(start, QUERY_BLOCK)
                asked, queries = block["asked"].to_numpy(), _matrix(block["v"], dim)
                found = search(unit, _unit(queries), row["nodes"], row["starts"], links)[:, : k + 8]
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                a, b = queries[query], vectors[node]
                a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                order = np.lexsort((row["keys"][node], -score, query))
                query, node, score = query[order], node[order], score[order]
                fits = np.arange(len(query)) - np.searchsorted(query, query) < k
                blocks.append(pa.table([asked[query[fits]], row["keys"][node[fits]], score[fits]], _FOUND))
        return pa.concat_tables([_FOUND.empty_table(), *blocks])

    return searched


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of each query row, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``. Null and zero vectors and those
    with a null, infinite or NaN component take no part; vectors of different
    length aren't compared. Ties go to the smaller id. Of vectors of one direction,
    to ten decimals of their largest component, the ``k + 1`` with the smallest ids
    stand for all, which is as many as any result can hold.
    """
    usable = F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", is_query.alias("asks"), F.col("embedding").cast("array<double>").alias("v")).where(usable)
    most = F.array_max(F.transform("v", F.abs))
    # Adding zero makes the two zeros one.
    direction = F.to_json(F.transform("v", lambda x: F.round(x / F.col("most"), DECIMALS) + 0.0))
    rows = rows.withColumn("most", most).select("vec_id", "asks", "v", F.sha2(direction, 256).alias("direction"))
    first = Window.partitionBy("direction").orderBy("vec_id")
    ranked = rows.select("vec_id", "v", "direction").withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1)
    equal = ranked.groupBy("direction").agg(F.min_by("v", "vec_id").alias("v"), F.array_sort(F.collect_set("vec_id")).alias("ids"))
    equal = reliable_checkpoint(equal.select("direction", "v", "ids", F.get("ids", F.lit(0)).alias("key"), F.size("v").alias("dim")))
    n_shards = -(-equal.count() // SHARD_VECTORS) or 1
    index = equal.select("key", "v", F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int").alias("shard"), "dim").groupBy("shard", "dim").applyInArrow(_build_shard, _INDEX)

    asking = reliable_checkpoint(rows.where("asks").select("vec_id", "direction").join(equal, "direction").select("vec_id", "key"))
    asked = equal.join(asking.select("key").distinct(), "key", "left_semi")
    n_parts = -(-asked.count() // QUERY_PART) or 1
    # Every query meets every shard: these copies outgrow any one machine, so both sides are dealt out by shard.
    copies = asked.select(
        F.col("key").alias("asked"), "v", "dim", F.pmod(F.xxhash64("key"), F.lit(n_parts)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"),
    )
    shards = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    group = ("shard", "dim", "part")
    found = shards.groupBy(*group).cogroup(copies.groupBy(*group)).applyInArrow(_search_shard(k + 1), "asked bigint, key bigint, score double")

    order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    each = found.join(equal.select("key", "ids"), "key").select("asked", "score", F.explode("ids").alias("vec_id"))
    best = each.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1).drop("r")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = asking.select(F.col("vec_id").alias("query_id"), F.col("key").alias("asked")).distinct().join(best, "asked").where("vec_id != query_id")
    return results.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
