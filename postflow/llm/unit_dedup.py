"""Removal of passages that repeat across a corpus, wherever in a line or sentence they start.

Of every eight neighbouring runs of eight words, the one with the least hash is
an anchor. The choice depends on the words alone, so two texts that share a
passage of 15 words share an anchor in it. Anchors are grouped over the whole
corpus: the document with the least id keeps one, at its first place there; all
other occurrences are repeats. A repeat is extended word by word as far as the
text around it equals that around the kept occurrence, and goes where it and its
neighbours add up to a passage of some length, so that short phrases that any
two texts may share stay.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Adjacent repeats of fewer words together stay in the text.
PASSAGE_WORDS = 15
#: Words of an anchor, and the number of neighbouring runs of words of which one is an anchor.
ANCHOR_WORDS = 8
NEIGHBOURS = PASSAGE_WORDS - ANCHOR_WORDS + 1

_WORD = re.compile(r"\S+")
_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_ANCHORS = "struct<place: array<int>, digest: array<bigint>>"
_AROUND = "array<struct<place: int, digest: bigint, before: binary, after: binary>>"
_CUT = "struct<text: string, removed: array<struct<start: int, end: int>>>"


def _words(text: str) -> np.ndarray:
    """A hash of each word in lower case."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64)


def _anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word, and digest, of each anchor."""
    words = _words(text)
    n = len(words) - ANCHOR_WORDS + 1
    if n < NEIGHBOURS:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for k in range(ANCHOR_WORDS):
        runs = runs * _GOLDEN + words[k : k + n]
    runs = (runs ^ (runs >> np.uint64(31))) * _MIX
    runs ^= runs >> np.uint64(29)
    least = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return places.astype(np.int32), runs[places].view(np.int64)


def _anchored(texts: pa.Array) -> pa.Array:
    found = [_anchors(text.as_py() or "") for text in texts]
    ends = pa.array(np.cumsum([0, *(len(places) for places, _ in found)]), pa.int32())
    columns = [np.concatenate([own[k] for own in found] or [np.zeros(0, kind)]) for k, kind in enumerate((np.int32, np.int64))]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns], ["place", "digest"])


def _sides(words: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Words before an anchor, the nearest first, and after it, as far as the next anchor can be."""
    end = place + ANCHOR_WORDS
    return words[max(place - NEIGHBOURS + 1, 0) : place][::-1], words[end : end + NEIGHBOURS - 1]


def _around(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    rows = []
    for text, kept in zip(texts, anchors):
        kept = kept.as_py() or []
        words = _words(text.as_py()).astype(np.uint32) if kept else None
        sides = ((a["place"], a["digest"], *_sides(words, a["place"])) for a in kept)
        rows.append([{"place": place, "digest": digest, "before": before.tobytes(), "after": after.tobytes()} for place, digest, before, after in sides])
    return pa.array(rows, pa.list_(pa.struct([("place", pa.int32()), ("digest", pa.int64()), ("before", pa.binary()), ("after", pa.binary())])))


def _common(own: np.ndarray, kept: bytes) -> int:
    """How many words at the start of both are the same."""
    n = min(len(own), len(kept) // 4)
    differ = np.flatnonzero(own[:n] != np.frombuffer(kept, np.uint32)[:n])
    return int(differ[0]) if len(differ) else n


def _passages(text: str, repeats: list[dict]) -> list[tuple[int, int]]:
    """Spans of the repeated passages that are long enough to go."""
    words = _words(text).astype(np.uint32)
    repeats = sorted(repeats, key=lambda r: r["place"])
    spans: list[list[int]] = []
    for k, r in enumerate(repeats):
        start, end = r["place"], r["place"] + ANCHOR_WORDS
        before, after = _sides(words, start)
        if not spans or start > spans[-1][1]:
            start -= _common(before, r["before"])
        if k + 1 == len(repeats) or repeats[k + 1]["place"] > end:
            end += _common(after, r["after"])
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    starts = [*(m.start() for m in _WORD.finditer(text)), len(text)]
    return [(starts[start], starts[end]) for start, end in spans if end - start >= PASSAGE_WORDS]


def _without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, repeats):
        text, found = text.as_py(), found.as_py()
        spans = _passages(text, found) if text and found else []
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at:start])
            at = end
        rest = "".join(kept) + text[at:] if spans else text
        out.append({"text": rest, "removed": [{"start": s, "end": e} for s, e in spans]})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document with repeated passages cut from ``text``, and ``removed``: their offsets.

    Needs ``doc_id`` (unique, not null) and ``text``; other columns are kept, but
    for a column named ``removed``, which is replaced. Offsets are code points
    of the original text, end exclusive. Null texts stay null, with no offsets.
    """
    anchored, around, without = F.arrow_udf(_anchored, _ANCHORS), F.arrow_udf(_around, _AROUND), F.arrow_udf(_without, _CUT)
    anchors = docs.select("doc_id", anchored("text").alias("a")).select("doc_id", F.explode(F.arrays_zip("a.place", "a.digest")).alias("a"))
    anchors = anchors.select("doc_id", F.col("a.place").alias("place"), F.col("a.digest").alias("digest"))
    # Dealt out once for both the grouping and the join: both read the same columns,
    # and neither adds a filter for nulls of its own.
    anchors = anchors.where("doc_id is not null and digest is not null").repartition("digest")
    first = F.min(F.struct("doc_id", "place")).alias("first")
    keepers = anchors.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1").select("digest", "first.*")
    kept = keepers.groupBy("doc_id").agg(F.collect_list(F.struct("place", "digest")).alias("kept"))
    # A left join like the last one, so that both can read the same exchange of texts.
    sides = docs.select("doc_id", "text").join(kept, "doc_id", "left").select(F.col("doc_id").alias("keeper"), F.explode(around("text", "kept")).alias("s"))
    sides = sides.select("keeper", F.col("s.place").alias("kept_at"), "s.digest", "s.before", "s.after")
    repeats = (
        anchors.join(sides, "digest")
        .where((F.col("doc_id") != F.col("keeper")) | (F.col("place") != F.col("kept_at")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "before", "after")).alias("_repeats"))
    )
    cut = docs.join(repeats, "doc_id", "left").withColumn("_cut", without("text", "_repeats"))
    return cut.withColumns({"text": F.col("_cut.text"), "removed": F.col("_cut.removed")}).drop("_repeats", "_cut")
