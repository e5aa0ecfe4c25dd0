"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Leaves stand in order in one tree for each group; the roots of the groups are the
leaves of a last tree. Eight nodes in a row have one parent (the last of a level
may have fewer), whose hash is that of their hex digests joined. Each aligned
block of 512 leaves keeps a level as one hex string, so that a parent is the hash
of a fixed-width substring and a leaf's siblings are the substrings on both sides
of it. The roots of the blocks are the leaves of the next tier, until a tree has
one node left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.running import with_positions, written

DIGEST, FANOUT, LEVELS = 64, 8, 3
BLOCK = FANOUT**LEVELS


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each as its byte count, a colon and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof as one string of hex digests, from the leaf up."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _level(nodes: Column) -> Column:
    """The parents of a level, both as strings of hex digests."""
    run = FANOUT * DIGEST
    starts = F.sequence(F.lit(1), F.length(nodes), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(nodes, at, F.lit(run)), 256)), "")


def _siblings(nodes: Column, at: Column) -> Column:
    """What lies before and after node ``at`` among the children of its parent."""
    first = at - at % FANOUT
    before = F.substring(nodes, first * DIGEST + 1, (at - first) * DIGEST)
    after = F.substring(nodes, (at + 1) * DIGEST + 1, (first + FANOUT - at - 1) * DIGEST)
    return F.struct(before.alias("before"), after.alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, block, size, items, level0.., top)``: the nodes in blocks, with their levels."""
    items = F.sort_array(F.collect_list(F.struct("at", "node", "item")))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.first("size").alias("size"), items.alias("items"))
    blocks = blocks.withColumn("level0", F.array_join("items.node", ""))
    for k in range(LEVELS):
        # A level whose tree has one node left is the top; it has no parents.
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT**k, _level(below)).otherwise(below))
    return blocks.withColumnRenamed(f"level{LEVELS}", "top")


def _proofs(blocks: DataFrame) -> DataFrame:
    """``(tree, block, items)`` with each item's siblings inside its block, as ``proof``."""
    def siblings(item: Column) -> Column:
        at = (item["at"] % BLOCK).cast("int")
        steps = [F.when(F.col("size") > FANOUT**k, _siblings(F.col(f"level{k}"), F.floor(at / FANOUT**k).cast("int"))) for k in range(LEVELS)]
        return F.struct(item["at"].alias("at"), item["item"].alias("item"), F.array_compact(F.array(*steps)).alias("proof"))

    return blocks.select("tree", "block", F.transform("items", siblings).alias("items"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all tiers from the leaves up, for nodes ``(tree, at, size, node, item)``; ``size`` counts a tree's nodes."""
    tiers = [written(_blocks(nodes), "tree-blocks")]
    while not (going_on := tiers[-1].where(F.col("size") > BLOCK)).isEmpty():
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        tiers.append(written(_blocks(going_on.select("tree", F.col("block").alias("at"), size, F.col("top").alias("node"), F.lit(0).alias("item"))), "tree-blocks"))
    return tiers


def _tops(tier: DataFrame) -> DataFrame:
    """The roots of the trees that end in this tier."""
    return tier.where(F.col("size") <= BLOCK).select("tree", "block", F.col("top").alias("subroot"))


def _rows(tiers: list[DataFrame], ends) -> DataFrame:
    """``(tree, item, subroot, root, proof)`` of all leaves.

    ``ends`` adds ``root`` and ``proof``, what leads from a tree's root onwards, to the rows of ``_tops``.
    """
    above = None
    for tier in reversed(tiers):
        onwards = ends(_tops(tier))
        onwards = onwards if above is None else onwards.unionByName(above.drop("item"))
        onwards = onwards.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "subroot", "root", F.col("proof").alias("rest"))
        here = _proofs(tier).join(onwards, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
        each = here.select("tree", "subroot", "root", "rest", F.explode("items").alias("i"))
        above = each.select("tree", F.col("i.at").alias("block"), "i.item", "subroot", "root", F.concat("i.proof", "rest").alias("proof"))
    return above.drop("block")


def proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    One tree for each value of ``group`` (null is one, the first), its leaves in
    the order of ``order`` and then of the leaf itself; a tree of one leaf is
    that leaf. ``proof`` lists a leaf's siblings from its own level up to the
    root. No rows give no rows.
    """
    item = F.struct(*[F.col(c).alias(c) for c in leaves.columns])
    rows = leaves.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), item.alias("item"))
    placed = with_positions(rows, "tree", "key", "node")
    tiers = _tiers(placed.select("tree", F.col("start").alias("at"), F.col("whole").alias("size"), "node", "item"))
    # The last tree has one leaf for each group.
    tops = reduce(DataFrame.unionByName, map(_tops, tiers)).select(F.lit("").alias("all"), "tree", F.col("subroot").alias("node"))
    tops = with_positions(tops, "all", "tree").select(F.col("all").alias("tree"), F.col("start").alias("at"), F.col("whole").alias("size"), "node", F.col("tree").alias("item"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    last = _rows(_tiers(tops), lambda ends: ends.select("*", F.col("subroot").alias("root"), nothing.alias("proof")))
    last = written(last.select(F.col("item").alias("_item"), "root", "proof"), "roots")
    found = _rows(tiers, lambda ends: ends.join(last, F.col("tree").eqNullSafe(F.col("_item"))).drop("_item"))
    return found.select("item.*", "subroot", "root", "proof")
