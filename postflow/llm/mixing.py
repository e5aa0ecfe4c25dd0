"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are packed into one stream of words, cut into blocks.
The mix is a row of slots, each for one block. How many slots a source gets
follows from its target; which output shard a slot falls into is drawn by a
pseudorandom permutation of all slots. A shard's source counts are thus a
multinomial draw given the totals, so that shards vary at random while the whole
mix meets its targets. A source's slots go through its blocks in the order of a
pseudorandom permutation, a new one for each pass, and are joined with the
blocks by index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4096
#: A source is repeated at most this often.
MOST_PASSES = 3
#: Documents that are put in order together, on average, and slots made by one row.
BIN_DOCS, SLOT_RANGE = 5000, 1 << 16


def _mixed(x: np.ndarray, key: np.ndarray) -> np.ndarray:
    x = (x ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, sends ``index``.

    A four-round Feistel network over the next power of four; what falls outside
    the range goes through it again until it is inside. Every index must lie in its range.
    """
    out, size, key = (a.astype(np.uint64) for a in (index, size, key))
    half = np.ones_like(size)
    while (small := (np.uint64(1) << (np.uint64(2) * half)) < size).any():
        half[small] += np.uint64(1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (_mixed(right, k + np.uint64(turn)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _permuted(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
    return pa.array(permuted(*(a.to_numpy(zero_copy_only=False) for a in (index, size, key))), pa.int64())


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size, ...)`` rows.

    Sources weigh 1, 2, 3, repeating, in code point order with null last. They
    share the size of all; where a share is over three times the source's size,
    the excess is shared by weight among the others. One row for each source
    passes through a single task.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = by_source.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1)
    most = F.col("source_size") * MOST_PASSES
    # With sources in the order in which a rising level fills them, the level that
    # spends the whole size is the highest that any of them sees.
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everyone, before, onward = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    spent = F.coalesce(F.sum(most).over(before), F.lit(0))
    level = (F.sum("source_size").over(everyone) - spent) / F.sum("weight").over(onward)
    filled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
    return filled.withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight"))).drop("level", "weight")


def packed(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """``(source, doc_id, block, at, from_word, words)``: which words of a document lie where in which block.

    Documents are ordered by a hash, first in bins and then within them, so that
    no task sorts a whole source.
    """
    same = F.col("s.source").eqNullSafe(F.col("g.source"))
    bins = F.ceil(F.col("g.n_docs") / BIN_DOCS)
    rows = sizes.where("size > 0").alias("s").join(goals.alias("g"), same).select(
        "s.source", "doc_id", "size", F.xxhash64("doc_id").alias("h"), F.pmod(F.xxhash64("doc_id", F.lit("bin")), bins).alias("bin")
    )
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bin").agg(F.sum("size").alias("total")).withColumn("bin_start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    within = Window.partitionBy("source", "bin").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.alias("p").join(starts.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("p.bin") == F.col("b.bin")))
    start = F.col("start") + F.col("bin_start")
    blocks = placed.select("p.source", "doc_id", "size", start.alias("start")).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)))
    )
    begin, end = F.greatest("start", F.col("block") * BLOCK_WORDS), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return blocks.select(
        "source", "doc_id", "block", (begin - F.col("block") * BLOCK_WORDS).alias("at"), (begin - F.col("start")).alias("from_word"), (end - begin).alias("words")
    )


def slots(goals: DataFrame, seed: int = 0) -> DataFrame:
    """``(source, pass, block, take, shard, place)``: every slot of the mix.

    ``take`` is how many words of its block a slot uses: all, but for the last
    slot of a source, which ends where the target is met.
    """
    size, full = F.col("source_size"), F.floor(F.col("source_size") / BLOCK_WORDS)
    blocks, wanted = F.ceil(size / BLOCK_WORDS), F.round("target").cast("long")
    passes, rest = F.floor(wanted / size), wanted % size
    counted = goals.where("source_size > 0").select(
        "source", size.alias("size"), full.alias("full"), blocks.alias("blocks"), wanted.alias("wanted"),
        (passes * blocks + F.ceil(rest / BLOCK_WORDS)).alias("n"),
    )
    named = Window.orderBy(F.col("source").asc_nulls_last())
    counted = counted.withColumns({"all": F.sum("n").over(Window.partitionBy()), "first": F.sum("n").over(named) - F.col("n")}).where("n > 0")
    ranges = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / SLOT_RANGE)))).repartition("source", "part")
    each = ranges.withColumn("slot", F.explode(F.sequence(F.col("part") * SLOT_RANGE, F.least((F.col("part") + 1) * SLOT_RANGE, F.col("n")) - 1)))
    each = each.withColumns({"pass": F.floor(F.col("slot") / F.col("blocks")), "turn": F.col("slot") % F.col("blocks")})
    # The last block of a source may be short; it comes last in every pass.
    permute = F.arrow_udf(_permuted, "bigint")
    inside = F.col("turn") < F.col("full")
    own = permute(F.when(inside, F.col("turn")).otherwise(0), F.greatest("full", F.lit(1)), F.xxhash64("source", "pass", F.lit(seed)))
    place = permute(F.col("first") + F.col("slot"), F.col("all"), F.lit(seed).cast("long"))
    left = F.col("wanted") - F.col("pass") * F.col("size") - F.col("turn") * BLOCK_WORDS
    drawn = each.select("source", "pass", "turn", "full", own.alias("own"), F.least(left, F.lit(BLOCK_WORDS)).alias("take"), place.alias("place"))
    return drawn.select(
        "source", "pass", F.when(F.col("turn") < F.col("full"), F.col("own")).otherwise(F.col("turn")).alias("block"), "take",
        F.floor(F.col("place") / SLOTS_PER_SHARD).alias("shard"), (F.col("place") % SLOTS_PER_SHARD).alias("place"),
    )


def mix(sizes: DataFrame, goals: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``(shard, place, at, pass, source, doc_id, from_word, words)``.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words), ``goals`` comes
    from ``targets``. ``shard`` and ``place`` say which slot a piece belongs to,
    ``at`` where in the block it starts.
    """
    pieces, drawn = packed(sizes, goals).alias("p"), slots(goals, seed).alias("d")
    joined = drawn.join(pieces, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block")))
    words = F.least(F.col("words"), F.col("take") - F.col("at"))
    return joined.where(F.col("at") < F.col("take")).select("shard", "place", "at", "pass", "p.source", "doc_id", "from_word", words.alias("words"))


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row for each pass that uses some of a document.

    ``text`` holds the words taken, with the white space before them; a document
    that a pass takes whole keeps its text as it is. Other columns are kept.
    """
    taken = pieces.groupBy("doc_id", F.col("pass").alias("_pass")).agg(F.sum("words").alias("_words"), F.collect_list(F.struct("from_word", "words")).alias("_runs"))
    word = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    runs = F.transform(F.array_sort("_runs"), lambda r: F.array_join(F.slice(F.col("_all")[0], (r["from_word"] + 1).cast("int"), r["words"].cast("int")), ""))
    rows = docs.join(taken, "doc_id").withColumn("_all", F.when(F.col("_words") < n_words(F.col("text")), F.array(word)))
    return rows.withColumn("text", F.when(F.col("_all").isNull(), F.col("text")).otherwise(F.array_join(runs, ""))).select(*docs.columns)
