"""Near-duplicate documents by ProbMinHash signatures over five-word shingles.

A document is the weighted set of its shingles. Weights grow with the logarithm of
how often a shingle occurs, so that a line repeated more often in one copy doesn't
part it from another.
Every shingle sends arrivals to the signature's registers as a Poisson process
whose rate is its weight; each register keeps the shingle that came first, and a
shingle stops once its next arrival is too late for every register. Two
signatures agree in a register with the probability Jaccard similarity of the
documents, which is at least their weighted Jaccard similarity.

Banding finds candidates, and the exact weighted Jaccard similarity decides. Copies are collapsed before, and a bucket of documents is first linked
through its most central member, so that large groups cost in proportion to
their size. Members that this leaves unconnected are compared with the rest of
their bucket, unless shingles that no other document has rule a link out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.graph import connected_components
from postflow.workspace import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8, a pair shares a band with a chance of 1 - (1 - 0.8^8)^48 = 0.9998.
BANDS, ROWS = 48, 8
REGISTERS = BANDS * ROWS
#: Registers that may differ between documents of the similarity sought: four deviations over the mean.
DIFFERING = int(REGISTERS * (1 - SIMILARITY) + 4 * (REGISTERS * SIMILARITY * (1 - SIMILARITY)) ** 0.5)
#: Bits kept of each register to estimate similarity before texts are compared.
PLANES, PLANE_LONGS = 3, REGISTERS // 64

_WORD = re.compile(r"\w+")
_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SIGNATURE = "struct<a: bigint, b: bigint, bands: array<bigint>, planes: array<bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """A hash for each five words in a row, in lower case; one for all words of a shorter text."""
    words = _WORD.findall(text.lower()) if text else []
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    rolled = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rolled = _mixed(rolled * _GOLDEN + hashes[k : k + n])
    return rolled


def weighted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their weights: 1, and one more for each factor of e in their number."""
    elements, counts = np.unique(found, return_counts=True)
    return elements, 1 + np.floor(np.log(counts)).astype(np.int64)


def signature(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each register the element that arrives first."""
    first, owner = np.full(REGISTERS, np.inf), np.zeros(REGISTERS, np.uint64)
    clock, drawn = np.zeros(len(elements)), 0
    while len(elements):
        turns = max(1, 2 * REGISTERS // len(elements))
        draws = _mixed(elements[:, None] + np.arange(drawn + 1, drawn + turns + 1, dtype=np.uint64) * _GOLDEN)
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, axis=1)
        register = (_mixed(draws ^ _GOLDEN) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, arrivals)
        row, column = np.nonzero(arrivals == first[register])
        owner[register[row, column]] = elements[row]
        early = arrivals[:, -1] < first.max()  # the others can't be first anywhere
        elements, weights, clock, drawn = elements[early], weights[early], arrivals[early, -1], drawn + turns
    return owner


def _signed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        found = shingles(text.as_py())
        if not len(found):
            rows.append(None)
            continue
        order = np.arange(len(found), dtype=np.uint64)
        a, b = (int(_mixed(found ^ _mixed(order + np.uint64(seed))).sum().astype(np.int64)) for seed in (1, 1 << 40))
        owner = signature(*weighted(found))
        bands = np.arange(BANDS, dtype=np.uint64)
        for row in owner.reshape(BANDS, ROWS).T:
            bands = _mixed(bands * _GOLDEN + row)
        bits = [np.packbits((_mixed(owner) >> np.uint64(p) & np.uint64(1)).astype(bool)).view(np.int64) for p in range(PLANES)]
        rows.append({"a": a, "b": b, "bands": bands.view(np.int64), "planes": np.concatenate(bits)})
    longs = pa.list_(pa.int64())
    return pa.array(rows, pa.struct([("a", pa.int64()), ("b", pa.int64()), ("bands", longs), ("planes", longs)]))


def weighted_set(text: str | None) -> np.ndarray:
    """A plain set as large as the shingles' weights: one element for each unit of weight.

    The Jaccard similarity of two such sets is the weighted one of the texts.
    """
    elements, weights = weighted(shingles(text))
    unit = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.repeat(elements, weights) + unit.astype(np.uint64) * _GOLDEN


def _shingle_sets(texts: pa.Array) -> pa.Array:
    return pa.array([weighted_set(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _differing(x: str, y: str):
    """In how many registers two signatures differ, judged by the kept bits."""
    differing = F.lit(0)
    for k in range(PLANE_LONGS):
        planes = [F.get(f"{x}.planes", F.lit(p * PLANE_LONGS + k)).bitwiseXOR(F.get(f"{y}.planes", F.lit(p * PLANE_LONGS + k))) for p in range(PLANES)]
        differing = differing + F.bit_count(planes[0].bitwiseOR(planes[1]).bitwiseOR(planes[2]))
    return differing


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """``(doc_id, n, shared)``: a document's shingles, and how many of them another document has.

    Only shared shingles can be common to a pair, so documents with too few of
    them for any link are left out.
    """
    holders = sets.select("doc_id", F.explode("s").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = holders.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    counts = sets.select("doc_id", F.size("s").alias("n")).join(own, "doc_id", "left")
    counts = counts.select("doc_id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))
    return counts.where(F.col("shared") >= SIMILARITY * F.col("n"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(x, y)`` whose shingle sets have a Jaccard similarity of at least SIMILARITY."""
    of_x, of_y = (sets.select(F.col("doc_id").alias(c), F.col("s").alias(f"s{c}")) for c in "xy")
    both = pairs.join(of_x, "x").join(of_y, "y")
    common = F.size(F.array_intersect("sx", "sy"))
    return both.where(common >= SIMILARITY * (F.size("sx") + F.size("sy") - common)).select("x", "y")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)``: each document's class, named by its least id.

    A class is a connected component of documents whose shingles have a weighted
    Jaccard similarity of at least 0.8; a shingle that occurs n times weighs
    1 + floor(ln n). Words are compared in lower case without
    punctuation. A null text or one without a word is a class of its own.
    ``doc_id`` is unique and not null; columns but it and ``text`` aren't used.
    """
    signed = docs.select("doc_id", F.arrow_udf(_signed, _SIGNATURE)("text").alias("s")).select("doc_id", "s.*")
    signed = reliable_checkpoint(signed)
    texts = signed.where("a is not null").groupBy("a", "b").agg(F.min("doc_id").alias("rep"))
    copies = signed.select("doc_id", "a", "b").join(texts, ["a", "b"], "left").select("doc_id", F.coalesce("rep", "doc_id").alias("rep"))
    distinct = signed.join(texts.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    # Dealt out once, for both the grouping and the join, as both read the same columns.
    buckets = distinct.select("doc_id", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    members = reliable_checkpoint(buckets.join(shared.where("low < high").drop("low", "high"), "bucket"))
    # The member that meets most others leads its buckets: in a group of near
    # copies that is one close to their original, to which most are similar.
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leads = members.join(met, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("x"))
    near = reliable_checkpoint(members.select(F.col("doc_id").alias("vertex")).distinct())
    planes = distinct.select("doc_id", "planes")
    candidates = docs.select("doc_id", "text").join(near.select(F.col("vertex").alias("doc_id")), "doc_id", "left_semi")
    sets = reliable_checkpoint(candidates.select("doc_id", F.arrow_udf(_shingle_sets, "array<bigint>")("text").alias("s")))

    led = members.join(leads, "bucket").where("doc_id != x").select(F.least("x", "doc_id").alias("x"), F.greatest("x", "doc_id").alias("y")).distinct()
    led = led.join(planes.alias("p"), F.col("x") == F.col("p.doc_id")).join(planes.alias("q"), F.col("y") == F.col("q.doc_id"))
    links = reliable_checkpoint(_verified(led.where(_differing("p", "q") <= DIFFERING).select("x", "y"), sets))
    classes = connected_components(near, links, "x", "y")
    # Buckets that hold several classes: members outside the bucket's largest
    # class may be similar to those of another one.
    placed = members.select("bucket", "doc_id").join(classes, F.col("doc_id") == F.col("vertex")).drop("vertex")
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("classes"))
    apart = placed.join(mixed.where("classes > 1").drop("classes"), "bucket")
    apart = apart.groupBy("doc_id").agg(F.min("component").alias("component"), F.collect_list(F.struct("bucket", "main")).alias("held"))
    apart = apart.join(_shared_shingles(sets), "doc_id").join(planes, "doc_id")
    apart = reliable_checkpoint(apart.select("*", F.col("held.bucket").alias("buckets"), F.inline("held")).drop("held"))
    p, q = apart.where("component != main").alias("p"), apart.alias("q")
    across = (F.col("p.bucket") == F.col("q.bucket")) & ((F.col("p.component") < F.col("q.component")) | (F.col("q.component") == F.col("q.main")))
    common = F.least("p.shared", "q.shared")
    enough = common >= SIMILARITY * (F.col("p.n") + F.col("q.n") - common)
    first = F.array_min(F.array_intersect("p.buckets", "q.buckets")) == F.col("p.bucket")  # a pair meets once
    rest = p.join(q, across & enough & (_differing("p", "q") <= DIFFERING) & first)
    rest = rest.select(F.least("p.doc_id", "q.doc_id").alias("x"), F.greatest("p.doc_id", "q.doc_id").alias("y")).distinct()
    more = reliable_checkpoint(_verified(rest, sets))
    classes = connected_components(near, links.unionByName(more), "x", "y")
    # Texts and classes alike are named by their least id.
    found = copies.join(classes, F.col("rep") == F.col("vertex"), "left")
    return found.select("doc_id", F.coalesce("component", "rep").alias("class_id"))
