"""Served posts, keywords, mentions, search, coverage and word-list upkeep against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from postflow.plans import archive_jobs, sentiment_jobs, sentiment_model, serving_jobs, word_reports
from postflow.streaming import speed_jobs
from tests import plain
from tests.conftest import data_dir, duck
from tests.rows import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_keywords_of_each_tag(spark, folder):
    path = data_dir(folder)
    posts = plain.distinct_posts(path).values()
    stops = {r["word"] for r in plain.rows(path, "stop_words")}
    d, t, both = Counter(), Counter(), Counter()
    for p in posts:
        shown = [w for w in p["text"].split(" ") if not re.match(r"#|@|http", w, re.IGNORECASE)]
        words, tags = {w for s in shown for w in plain.clean_words(s)} - stops, set(plain.tags(p["text"]))
        d.update(words), t.update(tags), both.update((tag, w) for tag in tags for w in words)
    want = defaultdict(list)
    for (tag, w), n in both.items():
        want[tag].append((-round(n / t[tag] * math.log(len(posts) / d[w]), 9), w, n))
    got = word_reports.hashtag_keywords(spark, path).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r["hashtag"]].append((r["word"], r["n_posts"], pytest.approx(r["score"], abs=2e-9)))
    assert {tag: [(w, n, -s) for s, w, n in sorted(rows)[:10]] for tag, rows in want.items()} == found


@pytest.mark.parametrize("folder", FOLDERS)
def test_who_mentions_whom(spark, folder):
    posts, retweets = Counter(), Counter()
    for p in plain.distinct_posts(data_dir(folder)).values():
        if p["user_name"] is not None:
            handles = {h.lower() for h in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", p["text"])}
            start = re.match(r"RT @([A-Za-z0-9_]+)", p["text"])
            posts.update((p["user_name"], h) for h in handles)
            retweets.update((p["user_name"], h) for h in handles if start and start[1].lower() == h)
    got = word_reports.mention_network(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == {(u, h, n, retweets[u, h]) for (u, h), n in posts.items()} and len(got) == len(posts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_finds_the_best_posts(spark, folder):
    path = data_dir(folder)
    lines = {}
    for r in sorted(plain.rows(path, "archive_lines"), key=lambda r: (int(r["run_file"].rsplit("+")[-1]), r["value"].encode())):
        if p := plain.post(r["value"]):
            lines.setdefault(p["id"], p["text"])
    words = {k: Counter(plain.clean_words(t)) for k, t in lines.items()}
    mean = sum(c.total() for c in words.values()) / len(words)
    want = set()
    for phrase in word_reports.SEARCH_PHRASES:
        asked = [(w, sum(w in c for c in words.values())) for w in phrase.split()]
        scores = [(-round(sum(plain.bm25(len(words), d, c[w], c.total(), mean) for w, d in asked if c[w]), 9), k) for k, c in words.items()]
        want |= {(phrase, n, k, lines[k], -s) for n, (s, k) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)}
    got = word_reports.archive_search(spark, path).collect()
    assert {tuple(r)[:4] for r in got} == {w[:4] for w in want}
    assert sorted(r.score for r in got) == pytest.approx(sorted(w[4] for w in want), abs=2e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_served_posts_keep_those_of_one_layer_only(spark, folder):
    path = data_dir(folder)
    labels = defaultdict(Counter)
    for r in speed_jobs.speed_then_batch_end_to_end(spark, path).collect():
        labels[r["id"]][r["sentiment"]] += 1
    store = plain.merged(path)
    want = {}
    for k in store.keys() | labels.keys():
        best = min(labels[k].items(), key=lambda n: (-n[1], n[0]))[0] if k in labels and labels[k] else None
        want[k] = (store.get(k), labels[k].total() if k in labels else 0, best)
    got = serving_jobs.serving_view(spark, path).collect()
    assert len(got) == len(want)
    assert {r["_id"]: (plain.as_summary(r) if r["hashtags"] is not None else None, r["n_labels"], r["sentiment"]) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_values_on_one_side_only(spark, folder):
    path = data_dir(folder)
    assert_same(archive_jobs.archive_topic_coverage(spark, path), duck(path), archive_jobs.ARCHIVE_TOPIC_COVERAGE_SQL)


def test_candidates_for_the_word_lists(spark, sf0001):
    counts = {"positive": Counter(), "negative": Counter()}
    for r in sentiment_jobs.sentiment_all_labels(spark, sf0001).collect():
        if r.sentiment in counts:
            counts[r.sentiment].update({*r.text.split(), None})
    yes, no = counts["positive"], counts["negative"]
    p, n = yes[None], no[None]
    listed = {r["word"] for r in plain.rows(sf0001, "polarity_words")} | {None}
    want = {w: (yes[w], no[w], ((yes[w] + 0.5) * (n - no[w] + 0.5)) / ((p - yes[w] + 0.5) * (no[w] + 0.5))) for w in (yes | no).keys() - listed}
    got = {r.word: (r.n_positive, r.n_negative, pytest.approx(r.odds_ratio)) for r in word_reports.lexicon_candidates(spark, sf0001).collect()}
    assert got == want and want


def test_revised_lists_show_the_lines_they_change(spark, sf0001):
    polar, stops = plain.rows(sf0001, "polarity_words"), plain.rows(sf0001, "stop_words")
    both = {w["word"] for w in polar if w["polarity"] == "positive"} & {w["word"] for w in polar if w["polarity"] == "negative"}
    tables = [
        spark.createDataFrame([(r["pos"], r["word"]) for r in stops if r["word"] not in {w["word"] for w in polar}], "pos int, word string"),
        spark.createDataFrame([(r["word"], r["polarity"]) for r in polar if r["word"] not in both], "word string, polarity string"),
    ]
    got = word_reports.word_list_change_impact(spark, sf0001)
    assert sorted(got.collect(), key=repr) == sorted(word_reports.word_list_change_impact(spark, sf0001, *tables).collect(), key=repr)
    old = Counter((r.id, r.sentiment) for r in sentiment_jobs.labelled_english(spark, sf0001).collect())
    new = old - Counter((r.id, r.old_sentiment) for r in got.collect() if r.old_sentiment) + Counter((r.id, r.new_sentiment) for r in got.collect() if r.new_sentiment)
    from postflow.operators import pipeline
    from postflow.plans.language_jobs import language_model
    from postflow.sources import tables as stored
    from postflow.sources.lexicons import load_word_lists

    relabelled = pipeline.label_archive(stored.archive_lines(spark, sf0001), load_word_lists(*tables), language_model(spark, sf0001))
    assert Counter((r.id, r.sentiment) for r in relabelled.collect()) == new


def test_model_learns_what_the_lists_say(spark, sf001):
    got = sentiment_model.sentiment_model(spark, sf001).collect()
    known = [r for r in got if r.label != "neutral"]
    assert sum(r.id % 5 != 0 for r in known) >= 500
    held_out = [r.predicted == r.label for r in known if r.id % 5 == 0]
    assert sum(held_out) >= 0.9 * len(held_out)
    assert all(0 <= r.p_positive <= 1 and (r.predicted == "positive") == (r.p_positive >= 0.5) for r in got)
    by_text = defaultdict(set)
    for r in got:
        by_text[r.text].add(r.p_positive)
    assert all(len(p) == 1 for p in by_text.values())


@pytest.mark.parametrize("labels, p", [([], 0.5), (["positive"], 1.0), (["negative", "neutral"], 0.0)])
def test_model_of_too_few_labels(spark, labels, p):
    posts = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id long, text string")
    learned = spark.createDataFrame([("a", label) for label in labels], "text string, label string")
    assert [r.p_positive for r in sentiment_model.with_mood(posts, learned).collect()] == [p] * 3
