"""Near-duplicates, repeated passages and nearest vectors against exhaustive search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postflow.llm import near_dedup, nearest_neighbours, unit_dedup


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_classes_equal_exhaustive_comparison(spark):
    draw, texts = random.Random(2), []
    for _ in range(12):  # groups of copies with more and more words changed
        words = prose(draw, 120)
        texts.append(" ".join(words))
        for _ in range(9):
            words = list(words)
            words[draw.randrange(120)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", "...", "one", "One!", "two words"]
    texts += [f"{texts[20]} {texts[30][:80]}" + f" {texts[40][:60]}" * n for n in (1, 2, 3, 8, 30)]
    sets = []
    for text in texts:
        counts = Counter(near_dedup.shingles(text).tolist())
        sets.append({(shingle, k) for shingle, n in counts.items() for k in range(1 + int(math.log(n)))})
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("a", F.lit("clash"))
    got = near_dedup.near_duplicate_classes(docs)
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(classes))


def test_texts_that_differ_in_how_often_a_line_repeats_are_one_class(spark):
    draw = random.Random(6)
    body, line = " ".join(prose(draw, 150)), " ".join(prose(draw, 10))
    docs = spark.createDataFrame([(1, f"{body} {line}"), (2, body + f" {line}" * 20)], "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {1}


def test_signatures_agree_as_often_as_the_weights_overlap():
    elements = near_dedup.shingles(" ".join(map(str, range(304))))
    x, y = near_dedup.signature(elements[:200], np.ones(200)), near_dedup.signature(elements[100:], np.ones(200))
    assert abs((x == y).mean() - 1 / 3) < 0.1
    assert (near_dedup.signature(elements[:1], np.ones(1)) == elements[0]).all()


def test_repeated_passages_go_and_short_phrases_stay(spark):
    draw = random.Random(4)
    sentence = lambda n: " ".join(prose(draw, n)).capitalize() + "."
    passage = " ".join(sentence(9) for _ in range(6))
    own = [" ".join(sentence(8) for _ in range(3)) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]} glued {passage} {own[3]}", f"{own[0]} Short one.", "Short one.", None, ""]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, removed int")
    got = {r.doc_id: r for r in unit_dedup.remove_repeats(docs).collect()}
    assert got[0].text == texts[0] and got[0].removed == []
    (span,) = got[1].removed
    assert texts[1][: span.start] + texts[1][span.end :] == got[1].text
    assert own[2] in got[1].text and own[3] in got[1].text and len(got[1].text) < len(texts[1]) - 0.8 * len(passage)
    assert got[2].text == "Short one." and got[3].text == "Short one." and got[4].text is None and got[5].text == ""


def test_passages_go_exactly_wherever_they_start_in_a_sentence(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for k, n in enumerate([15, 16, 20, 55, 55, 200]):
        passage, (a, b, c, d) = " ".join(prose(draw, n)), (" ".join(prose(draw, 20)) for _ in range(4))
        rows += [(2 * k, f"{a} {passage} {b}."), (2 * k + 1, f"{c} {passage} {d}.")]
        want |= {2 * k: rows[-2][1], 2 * k + 1: f"{c} {d}."}
    line = " ".join(prose(draw, 18))
    rows.append((90, f"{line}\n{line}\n{line}\nend"))
    want[90] = f"{line}\nend"
    got = unit_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_neighbours_with_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=8).tolist()) for k in range(400)]
    rows += [(k, rows[0][1]) for k in range(400, 430)] + [(500, None), (550, [0.0] * 8), (600, [float("nan")] * 8), (650, [1.0, None] * 4), (700, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours.nearest(df, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, v = np.arange(430), np.array([r[1] for r in rows[:430]])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    found = 0
    for q in range(0, 430, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        found += len(set(np.lexsort((ids, -near))[:5].tolist()) & set(got[q]))
    assert got[0] == [400, 401, 402, 403, 404] and set(got) == set(range(0, 430, 50))
    assert found >= 0.9 * 5 * 9


def test_vectors_of_one_direction_tie_by_id(spark):
    rows = [(k, [3.0 * (1 + k * 0.37), -1.0 * (1 + k * 0.37), 0.0]) for k in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "SHARD_VECTORS", 200)
    points = np.random.default_rng(5).normal(size=(1500, 12))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(30), np.arange(30) * 50] = -2
    want = {(50 * q, int(v)) for q, row in enumerate(near) for v in np.argsort(-row)[:5]}
    assert len(found & want) >= 0.9 * len(want)


def test_queries_in_several_parts_meet_every_shard_without_a_join_of_copies(spark, monkeypatch):
    for name, value in (("SHARD_VECTORS", 100), ("QUERY_PART", 40), ("QUERY_BLOCK", 16)):
        monkeypatch.setattr(nearest_neighbours, name, value)
    points = np.random.default_rng(7).normal(size=(400, 6))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    near = nearest_neighbours.nearest(vectors, F.col("vec_id") % 4 == 0)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.split("\n") if "Join" in line and "shard" in line]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    scores = unit[::4] @ unit.T
    scores[np.arange(100), np.arange(100) * 4] = -2
    want = {(4 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:5]}
    found = {(r.query_id, r.vec_id) for r in near.collect()}
    assert len(found) == 500 and len(found & want) >= 0.9 * len(want)
