"""Reports over labelled posts against direct aggregation of the labels."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from postflow.functions.timefmt import parse_created, utc_date
from postflow.operators import messages as msg
from postflow.operators import pipeline
from postflow.plans import language_jobs, sentiment_jobs
from postflow.sources import tables
from tests.conftest import data_dir
from tests.test_text_rules import plain_hashtags


def labelled(spark, path):
    return sentiment_jobs.labelled_english(
        spark, path, keep=(pipeline.RAW_TEXT, "location", "created")
    ).collect()


def test_sentiment_reports_aggregate_the_labels(spark):
    path = data_dir("sf0.01")
    rows = labelled(spark, path)
    by_tag = Counter((t, r.sentiment) for r in rows for t in set(plain_hashtags(r.raw_text)))
    got = {(r.hashtag, r.sentiment): r.n for r in sentiment_jobs.sentiment_by_hashtag(spark, path).collect()}
    assert got == dict(by_tag)
    by_loc = Counter((r.location, r.sentiment) for r in rows)
    got = {(r.location, r.sentiment): r.n for r in sentiment_jobs.sentiment_by_location(spark, path).collect()}
    assert got == dict(by_loc)
    days = spark.createDataFrame([(r.created,) for r in rows], "created string").select(
        utc_date(parse_created(F.col("created"))).alias("d")
    ).collect()
    by_day = Counter((d.d, r.sentiment) for d, r in zip(days, rows))
    got = {(r.day, r.sentiment): r.n for r in sentiment_jobs.sentiment_daily_trend(spark, path).collect()}
    assert got == dict(by_day)


def test_all_labels_cover_every_english_line(spark):
    path = data_dir("sf0.01")
    all_labels = sentiment_jobs.sentiment_all_labels(spark, path).collect()
    assert len(all_labels) == language_jobs.english_filter(spark, path).count()
    mixed = Counter((r.id, r.text, r.sentiment) for r in sentiment_jobs.batch_layer(spark, path).collect())
    assert not mixed - Counter((r.id, r.text, r.sentiment) for r in all_labels)


def test_language_mix_counts_distinct_posts(spark):
    path = data_dir("sf0.01")
    rows = language_jobs.language_mix_daily(spark, path).collect()
    assert sum(r.n for r in rows) == msg.distinct_posts(tables.topic_messages(spark, path)).count()
    assert {r.lang for r in rows} <= {"en", "es", "fr", "de", "unknown"}
