"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start in pseudorandom shards; then, round
by round, those of a link move to the shards where it has most of its documents,
as far as these have room. Documents of one link in one shard are alike, so the
state is how many of a link's documents each shard has: a hot link is a few rows.
Documents without a link fill what room is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.running import with_positions, written

#: Rounds end when no document moves any more, or after this many.
MOST_ROUNDS = 20


def _moved(tally: DataFrame, capacity: float, turn: int) -> DataFrame:
    """``(link, shard, n, to)``: the tally with the shard to which each row is drawn.

    A link is drawn to as many shards as it needs, those where it has most of its
    documents and others leave most room. Other rows go to one of these.
    """
    loads = tally.groupBy("shard").agg(F.sum("n").alias("load"))  # one row for each shard
    pull = F.col("n") / F.col("whole") + 1 - F.least((F.col("load") - F.col("n")) / capacity, F.lit(1.0))
    whole = tally.groupBy("link").agg(F.sum("n").alias("whole"))
    drawn = tally.join(F.broadcast(loads), "shard").join(whole, "link")
    each = F.struct((-pull).alias("pull"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard", "n")
    links = drawn.groupBy("link", "whole").agg(F.sort_array(F.collect_list(each)).alias("shards"))  # at most one entry for each shard
    homes = F.ceil(F.col("whole") / capacity).cast("int")
    rows = links.select("link", "shards", homes.alias("homes"), F.posexplode("shards").alias("at", "s"))
    to = F.get("shards", F.col("at") % F.col("homes"))["shard"]
    return rows.select("link", F.col("s.shard").alias("shard"), F.col("s.n").alias("n"), to.alias("to"))


def _round(tally: DataFrame, capacity: float, turn: int) -> DataFrame:
    """The tally after one round of moves, each shard taking in no more than it has room for."""
    drawn = written(_moved(tally, capacity, turn), "drawn")
    staying = F.sum(F.when(F.col("shard") == F.col("to"), F.col("n")).otherwise(0))
    quota = drawn.groupBy("to").agg(F.sum("n").alias("all"), staying.alias("staying"))
    wish = F.col("all") - F.col("staying")
    share = F.when(wish > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (capacity - F.col("staying")) / wish))).otherwise(0.0)
    going = drawn.join(F.broadcast(quota.select("to", share.alias("share"))), "to")
    # Which of many small rows go is drawn; a large one sends its share.
    draw = F.pmod(F.xxhash64("shard", "link", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    gone = F.when(F.col("shard") == F.col("to"), 0).otherwise(F.floor(F.col("n") * F.col("share") + draw))
    both = going.withColumn("gone", F.least(gone, F.col("n")))
    both = both.select("link", F.inline(F.array(
        F.struct(F.col("shard").alias("shard"), (F.col("n") - F.col("gone")).alias("n"), F.lit(0).alias("came")),
        F.struct(F.col("to").alias("shard"), F.col("gone").alias("n"), F.col("gone").alias("came")),
    )))
    return written(both.where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n"), F.sum("came").alias("came")), "tally")


def propagated(tally: DataFrame, capacity: float) -> DataFrame:
    """``(link, shard, n)`` after rounds of moves, from the same."""
    for turn in range(MOST_ROUNDS):
        tally = _round(tally.select("link", "shard", "n"), capacity, turn)
        if not tally.agg(F.sum("came")).first()[0]:
            break
    return tally


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), shard)


def sharded(docs: DataFrame, link: str, n_shards: int) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shards differ by one row at most. Documents with the same ``link`` share a
    shard, or as few as can hold them; null links nothing. ``docs`` has
    ``doc_id``; repeated rows are separate documents. No rows give no rows.
    """
    ranked = with_positions(docs, link, "doc_id")
    # Rows without a link stand alone, however many they are.
    linked = F.col(link).isNotNull() & (F.col("whole") > 1)
    first = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards)).cast("int")
    tally = ranked.where(linked).groupBy(F.col(link).alias("link"), first.alias("shard")).agg(F.count("*").alias("n"))
    total = docs.count()
    room = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    tally = with_positions(propagated(written(tally, "tally"), max(1, total // n_shards)), "shard", "link", size="n")
    # Which of a link's documents, counted from 0, a row of the tally stands for, and their slots.
    tally = tally.select("link", "shard", "n", F.col("start").alias("slot"))
    tally = with_positions(tally, "link", "shard", size="n").select("link", "shard", "slot", F.col("start").alias("low"), (F.col("start") + F.col("n")).alias("high"))
    # A hot link lies in many parts, and is joined part by part.
    parts = ranked.where(linked).groupBy(F.col(link).alias("link"), "part").agg(F.min("start").alias("least"), F.max("start").alias("most"))
    plan = parts.join(tally, "link").where("low <= most and high > least").select(F.col("link").alias("_link"), F.col("part").alias("_part"), "shard", "slot", "low", "high")
    mine = linked & (F.col(link) == F.col("_link")) & (F.col("part") == F.col("_part")) & (F.col("start") >= F.col("low")) & (F.col("start") < F.col("high"))
    slot = F.col("slot") + F.col("start") - F.col("low")
    fits = slot < _by_shard(room, F.col("shard"))
    placed = ranked.join(plan, mine, "left").select(*docs.columns, F.when(fits, F.col("shard")).alias("shard"), F.when(fits, slot).alias("slot"))
    placed = written(placed, "placed")

    taken = {r.shard: r.n for r in placed.where("shard is not null").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    taken = [taken.get(k, 0) for k in range(n_shards)]
    starts = [sum(room[:k]) - sum(taken[:k]) for k in range(n_shards)]
    free = with_positions(placed.where("shard is null").drop("shard", "slot").withColumn("all", F.lit(0)), "all", "doc_id")
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("start"))) - 1
    free = free.withColumn("shard", shard).withColumn("slot", _by_shard(taken, F.col("shard")) + F.col("start") - _by_shard(starts, F.col("shard")))
    return placed.where("shard is not null").unionByName(free.select(*docs.columns, "shard", "slot"))
