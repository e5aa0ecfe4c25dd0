"""Writers: overwrite, incremental append, compaction, partitioning, ingest."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.plans import archive_jobs, ingest_jobs, sentiment_jobs
from postflow.sinks import incremental
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables
from postflow.sources.lexicons import WordListError, load_word_lists
from postflow.workspace import fresh_dir
from tests.conftest import data_dir
from tests.rows import norm


def bag(df):
    return Counter(norm(r) for r in df.collect())


def test_sentiment_sink_rerun_gives_same_table(spark):
    path = data_dir("sf0.01")
    out = fresh_dir(spark, "sink-test")
    first = bag(sentiment_jobs.batch_layer(spark, path, out))
    again = bag(sentiment_jobs.sentiment_sink(spark, path, out))
    assert first == again
    assert first == bag(sentiment_jobs.labelled_english(spark, path))


def test_incremental_runs_equal_full_batch(spark):
    path = data_dir("sf0.01")
    got = bag(sentiment_jobs.batch_layer_incremental(spark, path, runs=4))
    assert got == bag(sentiment_jobs.labelled_english(spark, path))


def test_failed_incremental_run_adds_no_rows(spark, monkeypatch):
    path = data_dir("sf0.01")
    root = fresh_dir(spark, "incremental-fail")
    lists = sentiment_jobs.word_lists(spark, path)
    model = sentiment_jobs.language_model(spark, path)
    archive = tables.archive_lines(spark, path).select("value", "run_file")
    assert sentiment_jobs.batch_layer_run(spark, archive, lists, model, root, max_files=5) == 5
    table = incremental.FileIncrementalTable(spark, root)
    before = bag(table.read())

    def fail(self, files):
        raise RuntimeError("made-up failure before recording files")

    monkeypatch.setattr(incremental.FileIncrementalTable, "record_done", fail)
    with pytest.raises(RuntimeError):
        sentiment_jobs.batch_layer_run(spark, archive, lists, model, root, max_files=5)
    monkeypatch.undo()
    assert bag(table.read()) == before
    # The next run redoes the unrecorded files exactly once.
    while sentiment_jobs.batch_layer_run(spark, archive, lists, model, root):
        pass
    assert bag(table.read().select("id", "text", "sentiment")) == bag(sentiment_jobs.labelled_english(spark, path))


def test_compaction_keeps_every_line_in_fewer_files(spark):
    path = data_dir("sf0.01")
    out = fresh_dir(spark, "compaction-test")
    got = archive_jobs.archive_compaction(spark, path, out)
    assert bag(got) == bag(tables.archive_lines(spark, path).select("value"))
    n_files = spark.read.parquet(out).select(F.input_file_name()).distinct().count()
    assert n_files < tables.archive_lines(spark, path).select("run_file").distinct().count()


def test_day_partitions_hold_their_lines(spark):
    path = data_dir("sf0.01")
    out = fresh_dir(spark, "by-day-test")
    written = archive_jobs.archive_partition_by_day(spark, path, out)
    assert bag(written.select("value")) == bag(tables.archive_lines(spark, path).select("value"))
    day = written.where(F.col("day").isNotNull()).first().day
    one_day = spark.read.parquet(f"{out}/day={day.isoformat()}").select("value")
    assert bag(one_day) == bag(written.where(F.col("day") == F.lit(day)).select("value"))


def test_ingest_messages_decode_to_normalised_posts(spark):
    path = data_dir("sf0.01")
    messages = ingest_jobs.ingest_statuses_to_topic(spark, path).collect()
    posts = ingest_jobs.normalize_statuses(spark, path).collect()
    assert len(messages) == len(posts)
    decoded = Counter()
    for m in messages:
        doc = json.loads(m.value)
        assert m.key == str(doc["id"])
        decoded[(doc["id"], doc["text"], doc["created"], doc["user_name"], doc.get("location"))] += 1
    assert decoded == Counter(norm(p) for p in posts)
    assert all("location" not in json.loads(m.value) for m in messages if '"location":null' in m.value)


def test_missing_or_empty_word_list_fails_before_output(spark):
    path = data_dir("sf0.001")
    stop = tables.stop_words(spark, path)
    polar = tables.polarity_words(spark, path)
    with pytest.raises(WordListError, match="stop"):
        load_word_lists(stop.where("false"), polar)
    with pytest.raises(WordListError, match="negative"):
        load_word_lists(stop, polar.where("polarity = 'positive'"))
    with pytest.raises(WordListError, match="stop"):
        load_word_lists(None, polar)


def test_summary_store_merge_is_idempotent_across_blocks(spark):
    from postflow.sinks.summary_store import ID_BLOCK_BITS, SummaryStore

    schema = "_id long, user_name string, location string, created string, hashtags array<struct<hashtag:string>>, ts long"
    block = 1 << ID_BLOCK_BITS
    # Summaries made up for this test: two copies of id 5, ids in two blocks.
    first = spark.createDataFrame(
        [(5, "a", "x", "c1", [("t",)], 2), (5, "b", "x", "c2", [("t",)], 1), (block + 1, "c", "y", "c", [("u",)], 1)],
        schema,
    )
    store = SummaryStore(spark, fresh_dir(spark, "store-test"))
    store.merge(first, ["ts"])
    store.merge(first, ["ts"])
    got = {r._id: r.user_name for r in store.read().collect()}
    assert got == {5: "b", block + 1: "c"}
    # A later batch: a stored id with new values, and an id in a block not yet stored.
    later = spark.createDataFrame(
        [(5, "z", "x", "c", [("t",)], 0), (3 * block + 2, "d", "y", "c", [("v",)], 0)], schema
    )
    store.merge(later, ["ts"])
    got = {r._id: r.user_name for r in store.read().collect()}
    assert got == {5: "b", block + 1: "c", 3 * block + 2: "d"}


def test_large_polarity_lists_take_the_join_path(spark, monkeypatch):
    from postflow.sources import lexicons

    path = data_dir("sf0.01")
    inlined_labels = bag(sentiment_jobs.sentiment_label(spark, path))
    inlined_hits = bag(sentiment_jobs.lexicon_word_hits(spark, path))
    inlined_batch = bag(sentiment_jobs.labelled_english(spark, path))
    monkeypatch.setattr(lexicons, "MAX_INLINE_ENTRIES", 5)
    assert not sentiment_jobs.word_lists(spark, path).inline
    assert bag(sentiment_jobs.sentiment_label(spark, path)) == inlined_labels
    assert bag(sentiment_jobs.lexicon_word_hits(spark, path)) == inlined_hits
    assert bag(sentiment_jobs.batch_layer(spark, path)) == inlined_batch


def test_stop_only_jobs_need_only_the_stop_list(spark):
    from postflow.sources.lexicons import load_stop_list

    path = data_dir("sf0.001")
    stop = tables.stop_words(spark, path)
    assert load_stop_list(stop)[0] == stop.orderBy("pos").first().word
    with pytest.raises(WordListError, match="stop"):
        load_stop_list(stop.where("false"))


def test_store_merges_ids_of_thousands_of_blocks_and_is_seeded_once(spark, tmp_path):
    store = SummaryStore(spark, f"{tmp_path}/store")
    tags = F.array(F.struct(F.lit("t").alias("hashtag")))
    rows = spark.range(2000).select((F.col("id") * (1 << 49)).alias("_id"), F.lit("u").alias("user_name"), F.lit("l").alias("location"), F.lit("c").alias("created"), tags.alias("hashtags"))
    store.seed(rows.limit(10))
    store.seed(rows.limit(10))
    assert store.read().count() == 10
    store.merge(rows)
    store.merge(rows)
    assert store.read().count() == store.read().select("_id").distinct().count() == 2000
