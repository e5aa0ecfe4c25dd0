"""Edge cases and properties of the per-row text rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.text import clean_text, hashtag_list, sanitize_text, score_tokens
from postflow.operators.sentiment import label_expr, lexicon_scores, mixed_polarity
from postflow.operators.stopwords import remove_stop_tokens_expr, remove_stop_words, remove_stop_words_expr

# Small word lists made up for these tests; the stop list is ordered.
STOP = ["and", "as", "as", "best", "co.", "in", "is", "not", "of", "the", "to", "null"]
POSITIVE = {"best", "good", "great", "happy", "love", "nice", "well-made"}
NEGATIVE = {"awful", "bad", "sad", "worthless"}


def apply(spark, expr_fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_sanitize_text(spark):
    got = apply(spark, sanitize_text, ["a\nb", "see https://x.example at 10:30", "a\r\nb\tc"])
    assert got == ["a b", "see https//x.example at 1030", "a\r b\tc"]


HASHTAG_CASES = [
    ("go #Spark now", ["Spark"]),
    ("#solo", []),
    ("#solo  ", []),
    (" #solo", ["solo"]),
    ("#a #a", ["a", "a"]),
    ("x #", [""]),
    ("x ##y", ["#y"]),
    ("x #a,#b!", ["a,#b!"]),
    ("x a#b", []),
    ("x\t#a y", []),
    ("x #año", ["año"]),
    ("", []),
    (None, []),
]


def test_hashtags_edge_cases(spark):
    got = apply(spark, hashtag_list, [c for c, _ in HASHTAG_CASES])
    assert [list(g) for g in got] == [want for _, want in HASHTAG_CASES]


def java_split_space(text: str) -> list[str]:
    """String.split(" ") of the JVM: trailing empty tokens removed."""
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def plain_hashtags(text: str) -> list[str]:
    tokens = java_split_space(text)
    if len(tokens) < 2:
        return []
    return [t[1:] for t in tokens if t.startswith("#")]


texts = st.text(alphabet=st.sampled_from(list("ab#é \t\n:,!1")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_hashtags_match_plain_python(spark, values):
    got = apply(spark, hashtag_list, values)
    assert [list(g) for g in got] == [plain_hashtags(v) for v in values]


CLEAN_CASES = [
    ("Don't STOP!", "dont stop"),
    ("a 100 b", "a  b"),
    ("\t Hi\r", "hi"),
    ("a\tb", "a\tb"),
    ("café #Happy", "caf happy"),
    ("well-made", "wellmade"),
    ("123 !!", ""),
    ("x\x0by", "x\x0by"),
]


def test_clean_text_edge_cases(spark):
    assert apply(spark, clean_text, [c for c, _ in CLEAN_CASES]) == [w for _, w in CLEAN_CASES]


def plain_clean(text: str) -> str:
    kept = re.sub(r"[^a-zA-Z \t\n\x0b\x0c\r]", "", text)
    return kept.strip(" \t\n\x0b\x0c\r").lower()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé1 \t\x0b\r\n-#😀")), max_size=25), min_size=1, max_size=30))
def test_clean_text_matches_plain_python(spark, values):
    assert apply(spark, clean_text, values) == [plain_clean(v) for v in values]


STOP_CASES = [
    ("x the y", "x y"),
    ("the x the", "the x the"),
    ("x the the y", "x the y"),
    ("x as as y", "x y"),
    ("x of the of y", "x y"),
    ("x the of the y", "x the y"),
    ("x  the y", "x  the y"),
    ("x cow y", "x y"),
    ("x null y", "x y"),
    ("x theme y", "x theme y"),
]


def test_stop_words_edge_cases(spark):
    got = apply(spark, lambda c: remove_stop_words_expr(c, STOP), [c for c, _ in STOP_CASES])
    assert got == [w for _, w in STOP_CASES]


def plain_fold(text: str, stop_list) -> str:
    for w in stop_list:
        text = re.sub(r"\b " + w + r" \b", " ", text)
    return text


stop_words = st.lists(st.sampled_from(["a", "b", "ab", "the", "of", "c.", "x", "ba"]), min_size=1, max_size=8)
cleaned = st.text(alphabet=st.sampled_from(list("abcthexof \t")), max_size=30)


@settings(max_examples=40, deadline=None)
@given(stop_words, st.lists(cleaned, min_size=1, max_size=20))
def test_narrowed_fold_matches_full_fold(spark, stop_list, values):
    got = apply(spark, lambda c: remove_stop_words_expr(c, stop_list), values)
    assert got == [plain_fold(v, stop_list) for v in values]


def test_a_stop_list_of_any_length_gives_the_plain_fold(spark):
    stop_list = [f"w{i}" for i in range(150_000)] + ["c."]
    words = [F.concat(F.lit("w"), F.col("id") * k) for k in range(7, 13)]
    rows = spark.range(0, 20_000, 10).select(F.concat_ws(" ", F.lit("start"), *words, F.lit("cx end")).alias("text"))
    listed = set(stop_list)
    for row in rows.select("text", remove_stop_words_expr(F.col("text"), stop_list).alias("kept")).collect():
        present = sorted(listed.intersection(row.text.split(" ")), key=lambda w: int(w[1:]))
        assert row.kept == plain_fold(row.text, [*present, "c."])


def test_token_mode_drops_edges(spark):
    got = apply(spark, lambda c: remove_stop_tokens_expr(c, STOP), ["the x the", "x  the y", "the of", ""])
    assert got == ["x", "x  y", "", ""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ")), max_size=12), min_size=1, max_size=20))
def test_score_tokens_follow_jvm_split(spark, values):
    got = apply(spark, score_tokens, values)
    assert [list(g) for g in got] == [java_split_space(v) for v in values]


SENTIMENT_CASES = [
    ("good great bad", (2, 1, 3, "positive")),
    ("good bad sad", (1, 2, 3, "negative")),
    ("good bad", (1, 1, 2, "neutral")),
    ("good great", (2, 0, 2, None)),
    ("bad", (0, 1, 1, None)),
    ("good 1 bad", (1, 1, 3, "neutral")),
    ("x not good bad", (1, 1, 3, "neutral")),
    ("x best bad", (0, 1, 2, None)),
    ("best x bad", (1, 1, 3, "neutral")),
    ("#good good bad", (2, 1, 3, "positive")),
    ("well-made bad", (0, 1, 2, None)),
    ("!!!", (0, 0, 1, None)),
]


def test_sentiment_chain_edge_cases(spark):
    df = spark.createDataFrame(
        [(i, t) for i, (t, _) in enumerate(SENTIMENT_CASES)], "id bigint, text string"
    )
    chain = df.select(
        "id", remove_stop_words_expr(clean_text(F.col("text")), STOP).alias("text")
    )
    scored = lexicon_scores(chain, POSITIVE, NEGATIVE)
    kept = {r.id for r in mixed_polarity(scored).collect()}
    rows = scored.select("id", "pos_count", "neg_count", "n_tokens", label_expr().alias("s")).collect()
    for r in rows:
        want = SENTIMENT_CASES[r.id][1]
        assert (r.pos_count, r.neg_count, r.n_tokens) == want[:3]
        assert (r.s if r.id in kept else None) == want[3]


def test_ratios_share_the_token_count(spark):
    df = spark.createDataFrame([(1, "good bad x y")], "id bigint, text string")
    r = lexicon_scores(df, POSITIVE, NEGATIVE).first()
    assert (r.pos_ratio, r.neg_ratio) == (0.25, 0.25)


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata", "America/St_Johns"])
def test_time_text_ignores_session_time_zone(spark, tz):
    from postflow.functions.timefmt import format_created, parse_created, utc_date, utc_hour

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.sql("SELECT timestamp_micros(1772409832123456) AS ts")  # 2026-03-02 00:03:52 UTC
        r = df.select(
            format_created(F.col("ts")).alias("c"),
            F.unix_seconds(parse_created(format_created(F.col("ts")))).alias("back"),
            F.unix_seconds(utc_hour(F.col("ts"))).alias("h"),
            utc_date(F.col("ts")).cast("string").alias("d"),
        ).first()
        assert r.c == "Mon Mar 02 000352 UTC 2026"
        assert r.back == 1772409832
        assert r.h == 1772409600
        assert r.d == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_created_text_must_fit_the_form(spark):
    from postflow.functions.timefmt import parse_created

    values = [
        "Mon Mar 02 000352 UTC 2026",
        "Fri Mar 02 000352 UTC 2026",  # weekday is not checked against the date
        "MON MAR 02 000352 UTC 2026",
        "Mon Feb 30 000352 UTC 2026",
        "Mon Mar 02 00:03:52 UTC 2026",
        "Mon Mar 02 000352 CET 2026",
        "",
        None,
    ]
    got = apply(spark, lambda c: F.unix_seconds(parse_created(c)), values)
    assert got == [1772409832, 1772409832, None, None, None, None, None, None]


def test_joined_scoring_equals_inlined_scoring(spark):
    from postflow.operators import pipeline
    from postflow.operators.sentiment import lexicon_scores_joined
    from postflow.plans import sentiment_jobs
    from postflow.sources import tables
    from tests.conftest import data_dir
    from tests.rows import multiset

    path = data_dir("sf0.01")
    lists = sentiment_jobs.word_lists(spark, path)
    lines = sentiment_jobs._lines(spark, path).select("id", "text")
    stop_free = pipeline.stop_free(lines, lists.stop)
    inlined = lexicon_scores(stop_free, lists.positive, lists.negative)
    joined = lexicon_scores_joined(stop_free, tables.polarity_words(spark, path))
    assert joined.columns == inlined.columns
    assert multiset(joined.collect()) == multiset(inlined.collect())


def test_stop_entry_with_alternatives_matches_only_between_boundaries(spark):
    df = spark.createDataFrame([("q xb y",), ("q a y",), ("q b y",)], "text string")
    got = [r.text for r in remove_stop_words(df, ["a|b", "x"]).collect()]
    assert got == ["q xb y", "q y", "q y"]
