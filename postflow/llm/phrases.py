"""Phrase mining: word sequences that stand together more often than their parts would.

Texts are cut into overlapping chunks where their own words say so (prefix-free
parsing). Texts that share a passage therefore share most of its chunks, and the
distinct chunks with their frequencies are all that is counted: a sequence of
words counts in the chunk in which it starts, as often as that chunk occurs. The
overlap is as long as the longest sequence needs, so each occurrence counts once.

Sequences are counted by length. One is only counted if the two shorter ones
inside it are frequent, which a bitmap of fixed size tells; where it errs, a
sequence too many is counted and dropped by its own count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.running import written

LONGEST = 5
BREAK = "\n"
#: Chunks have at least LEAST_CHUNK words and then end at about one word in TRIGGER.
LEAST_CHUNK, TRIGGER = 32, 16
OVERLAP = LONGEST - 1
#: Bits of the map of frequent sequences, and those kept in one row while it is built.
MAP_BITS, ROW_BITS = 1 << 26, 1 << 15

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


@lru_cache(1 << 18)
def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def chunks(text: str | None) -> list[str]:
    """The text in lower case as chunks of words and breaks, with one space between them."""
    flat = re.sub(rb"[ \n]*\n[ \n]*", b" \n ", (text or "").encode().translate(_LOWER)).decode()
    words = [w for w in flat.split(" ") if w]
    found, start, last = [], 0, len(words)
    words += [BREAK] * OVERLAP
    at = LEAST_CHUNK
    while at < last:
        if _hash(words[at]) % TRIGGER:
            at += 1
        else:
            found.append(" ".join(words[start : at + OVERLAP]))
            start, at = at, at + LEAST_CHUNK
    if start < last:
        found.append(" ".join(words[start:]))
    return found


def dictionary(docs: DataFrame) -> DataFrame:
    """``(lang, chunk, copies)``: the distinct chunks of each language and how often they occur."""
    parse = F.arrow_udf(lambda texts: pa.array([chunks(t.as_py()) for t in texts], pa.list_(pa.string())), "array<string>")
    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    return docs.select(lang, F.explode(parse("text")).alias("chunk")).groupBy("lang", "chunk").agg(F.count("*").alias("copies"))


def _places(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Which bit of the map stands for each sequence, given the hashes of its words in order."""
    state = lang.copy()
    for word in words:
        state = (state ^ word) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return (state % np.uint64(MAP_BITS)).astype(np.int64)


def _hashes(strings: pa.Array) -> np.ndarray:
    coded = strings.dictionary_encode()
    return np.array([_hash(s) for s in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]


def _frequent_map(frequent: DataFrame) -> np.ndarray:
    """The bitmap of all ``(lang, phrase)``: at most MAP_BITS bits come to the driver."""

    @F.arrow_udf("bigint")
    def place(lang: pa.Array, phrase: pa.Array) -> pa.Array:
        if not len(phrase):
            return pa.array([], pa.int64())
        hashes = _hashes(pc.list_flatten(pc.split_pattern(phrase, " "))).reshape(len(phrase), -1)
        return pa.array(_places(_hashes(lang), list(hashes.T)))

    bits = frequent.select(place("lang", "phrase").alias("at"))
    bits = bits.select(F.floor(F.col("at") / ROW_BITS).alias("row"), (F.col("at") % ROW_BITS).alias("bit"))
    found = np.zeros((MAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for r in bits.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        found[r.row] = np.frombuffer(r.bits, np.uint8)
    return found.reshape(-1)


def _counter(length: int, shorter: np.ndarray | None):
    """Counts sequences of ``length`` words in batches of chunks, if both shorter ones in them are on the map."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.split_pattern(batch["chunk"], " ")
            words, row = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
            if not len(words):
                continue
            broken = np.concatenate([[0], np.cumsum(pc.equal(words, BREAK).to_numpy(zero_copy_only=False))])
            ends = np.cumsum(pc.list_value_length(split).to_numpy())
            at = np.arange(len(row) - length + 1)
            # A sequence that starts in the overlap belongs to the next chunk.
            at = at[(at < ends[row[at]] - OVERLAP) & (broken[at + length] == broken[at])]
            if shorter is not None:
                hashes, lang = _hashes(words), _hashes(batch["lang"])[row]
                for first in (0, 1):
                    bit = _places(lang[at], [hashes[at + first + k] for k in range(length - 1)])
                    at = at[shorter[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1]
            parts = [words.take(pa.array(at + k)) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
            lang, copies = (batch[c].take(pa.array(row[at])) for c in ("lang", "copies"))
            counted = pa.table({"lang": lang, "phrase": phrase, "f": copies}).group_by(["lang", "phrase"]).aggregate([("f", "sum")])
            yield from counted.select(["lang", "phrase", "f_sum"]).rename_columns(["lang", "phrase", "f"]).to_batches()

    return count


def _counted(chunked: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    counts = chunked.mapInArrow(_counter(length, shorter), "lang string, phrase string, f bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 a n / (l r))`` in exact decimals."""
    a, n, left, right = (x.cast("decimal(17,0)") for x in (a, n, left, right))
    return F.call_function("div", a * n * F.lit(1000), left * right)


def collocations(docs: DataFrame, least: int = 100) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)``: phrases of two to five words that occur ``least`` times or more.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null has no
    words); other columns aren't used. Words are lower-cased (A to Z) and end at
    spaces and tabs; no phrase crosses one of ``.,;:!?`` or a line break. ``a``
    counts the phrase, ``n`` all words of its language, ``l`` and ``r`` the two
    parts of the cut whose score, 1000 a n / (l r), is least. Left out are
    phrases that only occur inside one longer phrase. No texts give no rows.
    """
    chunked = written(dictionary(docs), "chunks")
    words = written(_counted(chunked, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [words.where(F.col("f") >= least)]
    for length in range(2, LONGEST + 1):
        found = _counted(chunked, length, _frequent_map(levels[-1])).where(F.col("f") >= least)
        levels.append(written(found, "phrases"))
    counts = reduce(DataFrame.unionByName, levels)
    size = F.size(F.split("phrase", " "))
    longer = reduce(DataFrame.unionByName, levels[1:]).select("lang", "phrase", F.col("f").alias("a"), size.alias("size"))

    def part(first, length) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = cuts.join(totals, "lang").withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = longer.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    spans = spans.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inside = spans.select("lang", part(F.col("first"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("a"))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, ``rank`` from 1; ties by count, then phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
