"""Physical plans: JVM-only expressions, single evaluation, pruned scans."""

from __future__ import annotations

import pytest

from postflow.plans import (
    archive_jobs,
    hashtag_analytics,
    language_jobs,
    sentiment_jobs,
    summary_jobs,
    topic_reports,
)
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_QUERIES = [
    topic_reports.parse_tweets,
    topic_reports.distinct_posts,
    topic_reports.unknown_field_report,
    summary_jobs.speed_batch_reconciliation,
    hashtag_analytics.hashtag_cooccurrence,
    hashtag_analytics.user_hashtag_activity,
    sentiment_jobs.lexicon_scores,
    sentiment_jobs.lexicon_word_hits,
    archive_jobs.archive_file_stats,
]

LANGUAGE_QUERIES = [
    sentiment_jobs.term_frequencies,
    sentiment_jobs.labelled_english,
    language_jobs.detect_language,
    language_jobs.english_filter,
    language_jobs.language_detection_accuracy,
]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plans(spark, query):
    plan = executed(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_json_parsed_once_per_row(spark):
    plan = executed(topic_reports.parse_tweets(spark, data_dir("sf0.001")))
    assert plan.count("parseJson") == 1


def test_stop_word_fold_evaluated_once(spark):
    df = sentiment_jobs.labelled_english(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(transform(array_sort") == 1
    df = sentiment_jobs.lexicon_scores(spark, data_dir("sf0.001")).where("pos_count > 0 and neg_count > 0")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(transform(array_sort") == 1


def test_topic_scan_reads_only_needed_columns(spark):
    plan = executed(topic_reports.parse_tweets(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("key" not in s and "topic:" not in s for s in scans)


@pytest.mark.parametrize("query", LANGUAGE_QUERIES, ids=[q.__name__ for q in LANGUAGE_QUERIES])
def test_languages_found_in_one_scan_by_one_vectorised_step(spark, query):
    plan = executed(query(spark, data_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1 and "ExistingRDD" not in plan
    assert plan.count("parseJson") <= 1


@pytest.mark.parametrize("query", [language_jobs.detect_language, language_jobs.english_filter])
def test_language_detection_moves_no_rows(spark, query):
    assert "Exchange" not in executed(query(spark, data_dir("sf0.001")))
