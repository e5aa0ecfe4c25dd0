"""Learned operators: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from postflow.llm import compression_quality, language_id, queries, quality_rules
from postflow.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf001):
    got = queries.document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    share = got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert share[0] > 0.95 and 0 <= share[1] <= share[2] <= 1


def test_language_of_text_without_letters_or_samples(spark):
    none = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert none.predict(["some words"]) == (["und"], [0.0])
    one = language_id.fit(spark.createDataFrame([("some words", "xx")], "text string, lang string"))
    assert one.predict(["words", None, "", "12 !"])[0] == ["xx", "und", "und", "und"]


def test_quality_of_held_out_documents(spark, sf001):
    got = queries.document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out")
    right = got.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.9


def test_quality_without_labels(spark):
    model = compression_quality.fit(spark.createDataFrame([], "doc_id long, text string, quality int"))
    rows = spark.createDataFrame([("some words",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(compression_quality.score(F.col("text"), model)).collect()] == [0.5] * 3


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if line.split()]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_plain_python(spark):
    eight = "a b c d e f g h "
    texts = [None, "", " \n\t", "one", eight, eight * 2, eight + "x " + eight, "a " * 30, "l #1\nl #1\n\n \nl", "é 𝔸 | <b>\n" * 9, eight * 2 + "y z " + eight]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = rows.select("k", quality_rules.measures(F.col("text")).alias("m")).orderBy("k").collect()
    assert [tuple(r.m)[:5] for r in got] == [plain_measures(t) for t in texts]


@pytest.mark.parametrize("k, n, p", [(0, 50, 0.01), (3, 400, 0.01), (40, 5000, 0.01), (7, 7, 0.5)])
def test_binomial_tail_is_exact(spark, k, n, p):
    want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    row = spark.createDataFrame([(k, n)], "k long, n long").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), p)).first()
    assert row[0] == pytest.approx(want, rel=1e-9)


def test_rules_keep_all_but_the_base_failures_where_labels_prove_nothing(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, "en"), (2, text + " ####" * 9, None), (3, None, "en")], "doc_id long, text string, lang string")
    got = quality_rules.apply_rules(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in got.collect()} == {1: True, 2: True, 3: False}


def test_a_hundred_good_labels_prove_a_rule(spark):
    words = " ".join(f"word{chr(97 + k)}" for k in range(25))
    rows = [(k, words if k < 100 else f"{words} {'#' * 90}", "en") for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k < 100)) for k in range(110)], "doc_id long, quality int")
    got = quality_rules.apply_rules(docs, labels).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(100)) and not any(r.base_failed for r in got)
