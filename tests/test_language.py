"""Trigram profiles and nearest-profile detection."""

from __future__ import annotations

import regex
from pyspark.sql import functions as F

from postflow.operators.language import LanguageModel, trigrams
from postflow.plans import language_jobs
from tests.conftest import data_dir


def plain_grams(text):
    grams = []
    for w in regex.findall(r"\p{L}+", (text or "").lower()):
        padded = "_" + w + "_"
        grams += [padded[i : i + 3] for i in range(len(padded) - 2)]
    return grams


def test_trigrams_match_plain_python(spark):
    # Texts made up for this test, with several scripts, digits and emoji.
    texts = ["", None, "a", "Hello, a World!", "ÉTÉ été", "x1y2", "日本語 テキスト", "😀a😀b", "__a__", "İstanbul"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [list(r[0]) for r in df.select(trigrams(F.col("text"))).collect()]
    assert got == [plain_grams(t) for t in texts]


def test_profiles_sum_to_one(spark):
    profiles = language_jobs.fit_language_profiles(spark, data_dir("sf0.01"))
    sums = {r.lang: r.s for r in profiles.groupBy("lang").agg(F.sum("freq").alias("s")).collect()}
    assert set(sums) == {"en", "es", "fr", "de"}
    assert all(abs(s - 1.0) < 1e-9 for s in sums.values())


def test_detection_matches_brute_force(spark):
    """The joined, aggregated distance equals the distance computed directly."""
    samples = [r.asDict() for r in language_jobs.fit_language_profiles(spark, data_dir("sf0.01")).collect()]
    q = {}
    for r in samples:
        q.setdefault(r["lang"], {})[r["gram"]] = r["freq"]
    model = LanguageModel(spark.createDataFrame(samples))
    # Texts made up for this test, including one without letters.
    texts = ["the and of is", "der die und das nicht", "le la et les des", "el la de que los",
             "123 456", "", "mixed der the la", "zzzz qqqq"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.lang for r in model.detect(df, key_cols=["i"]).collect()}
    for i, t in enumerate(texts):
        grams = plain_grams(t)
        if not grams:
            assert got[i] == "unknown"
            continue
        p = {}
        for g in grams:
            p[g] = p.get(g, 0) + 1 / len(grams)
        dist = {
            lang: round(sum(v * v for v in p.values()) + sum(v * v for v in ql.values())
                        - 2 * sum(v * ql.get(g, 0.0) for g, v in p.items()), 12)
            for lang, ql in q.items()
        }
        assert got[i] == min(sorted(dist), key=lambda lang: dist[lang])


def test_held_out_accuracy(spark):
    rows = language_jobs.language_detection_accuracy(spark, data_dir("sf0.01")).collect()
    by_lang = {r.lang: r for r in rows}
    assert set(by_lang) == {"en", "es", "fr", "de"}
    for r in rows:
        assert r.n_correct <= r.n
        if r.n >= 50:
            assert r.accuracy >= 0.85


def test_detect_without_keys_keeps_repeated_rows(spark):
    profiles = language_jobs.fit_language_profiles(spark, data_dir("sf0.001"))
    model = LanguageModel(profiles)
    df = spark.createDataFrame([("the and",), ("the and",), ("",)], "text string")
    got = sorted(r.lang for r in model.detect(df).collect())
    assert len(got) == 3 and got.count("unknown") == 1


def test_profiles_too_large_for_tasks_give_the_same_languages(spark):
    folder = data_dir("sf0.001")
    profiles = language_jobs.fit_language_profiles(spark, folder).persist()
    texts = spark.read.parquet(f"{folder}/language_samples.parquet").where("text is not null").select("sample_id", "text").distinct()
    sent, joined = LanguageModel(profiles), LanguageModel(profiles, sent_frequencies=0)
    assert sent.nearest is not None and joined.nearest is None
    want = sorted(map(tuple, sent.detect(texts).collect()))
    for keys in (["sample_id", "text"], None):
        assert sorted(map(tuple, joined.detect(texts, key_cols=keys).collect())) == want


def test_without_profiles_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "lang string, gram string, freq double")
    assert [r.lang for r in LanguageModel(empty).detect(spark.createDataFrame([("a",)], "text string")).collect()] == ["unknown"]
