"""Streaming jobs: results equal the batch form; restarts add nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.operators import messages as msg
from postflow.operators import pipeline
from postflow.plans import language_jobs, sentiment_jobs, summary_jobs
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables
from postflow.sources.topic import folder_stream
from postflow.streaming import live_feed, speed_jobs, topic_jobs
from postflow.streaming.runner import drain
from postflow.streaming.speed_layer import SpeedLayerPaths, start_speed_layer
from postflow.workspace import fresh_dir
from tests.conftest import data_dir
from tests.rows import norm


def _values(rows):
    return Counter(r.value for r in rows)


def test_speed_layer_restart_loses_and_repeats_nothing(spark):
    path = data_dir("sf0.01")
    root = fresh_dir(spark, "restart-test")
    topic = tables.topic_messages(spark, path)
    replay, add_rest = speed_jobs.replay_in_halves(spark, topic, root)
    paths = SpeedLayerPaths(root)
    SummaryStore(spark, paths.store).seed(tables.stored_summaries(spark, path))
    seeded = SummaryStore(spark, paths.store).read().count()

    speed_jobs.drain(*start_speed_layer(spark, folder_stream(spark, replay), paths))
    partial = [spark.read.text(paths.archive).count(), spark.read.parquet(paths.rejects).count(), SummaryStore(spark, paths.store).read().count()]
    add_rest()
    for _ in range(2):
        speed_jobs.drain(*start_speed_layer(spark, folder_stream(spark, replay), paths))
    final = [spark.read.text(paths.archive).count(), spark.read.parquet(paths.rejects).count(), SummaryStore(spark, paths.store).read().count()]
    assert all(0 < a < b for a, b in zip(partial, final)) and partial[2] > seeded

    archive = spark.read.text(paths.archive).collect()
    assert _values(archive) == Counter(r.value for r in topic.where(F.col("value").isNotNull()).collect())
    rejects = spark.read.parquet(paths.rejects)
    assert rejects.count() == rejects.select("partition", "offset").distinct().count()
    assert rejects.count() == msg.reject_invalid(topic).count()

    store = SummaryStore(spark, paths.store).read()
    merged = summary_jobs.merged_store(spark, path)
    assert store.count() == store.select("_id").distinct().count()
    assert {r._id for r in store.collect()} == {r._id for r in merged.collect()}
    stored = {norm(r) for r in tables.stored_summaries(spark, path).collect()}
    assert stored <= {norm(r) for r in store.collect()}


def test_speed_layer_equals_batch_merge_for_unambiguous_ids(spark):
    path = data_dir("sf0.01")
    got = {r._id: norm(r) for r in speed_jobs.speed_layer(spark, path).collect()}
    want = {r._id: norm(r) for r in summary_jobs.merged_store(spark, path).collect()}
    assert set(got) == set(want)
    # Ids whose copies differ may keep any copy; all others must be identical.
    variants = {r.id for r in msg.duplicate_ids(tables.topic_messages(spark, path)).where("n_variants > 1").collect()}
    assert all(got[i] == want[i] for i in want if i not in variants)


def test_dedup_emits_each_id_once(spark):
    path = data_dir("sf0.01")
    rows = topic_jobs.stream_dedup_messages(spark, path).collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.id for r in msg.valid_messages(tables.topic_messages(spark, path)).collect()}


def test_topic_sentiment_equals_batch_labelling(spark):
    path = data_dir("sf0.01")
    got = Counter(norm(r) for r in topic_jobs.topic_sentiment(spark, path).collect())
    lists = sentiment_jobs.word_lists(spark, path)
    model = language_jobs.language_model(spark, path)
    posts = msg.valid_messages(tables.topic_messages(spark, path))
    want = pipeline.label_lines(posts, lists, model, keep=("partition", "offset"), key_cols=["partition", "offset"])
    want = Counter(norm(r) for r in want.select("partition", "offset", "id", "text", "sentiment").collect())
    assert got == want


def test_speed_then_batch_counts_every_line(spark):
    path = data_dir("sf0.001")
    got = Counter(norm(r) for r in speed_jobs.speed_then_batch_end_to_end(spark, path).collect())
    lists = sentiment_jobs.word_lists(spark, path)
    model = language_jobs.language_model(spark, path)
    lines = tables.topic_messages(spark, path).where(F.col("value").isNotNull()).select(
        "value", F.lit("topic").alias("run_file")
    ).unionByName(tables.archive_lines(spark, path).select("value", "run_file"))
    want = Counter(norm(r) for r in pipeline.label_archive(lines, lists, model).collect())
    assert got == want


def test_preview_keeps_at_most_ten_per_batch(spark):
    rows = topic_jobs.preview_stream(spark, data_dir("sf0.001")).collect()
    per_batch = Counter(r.batch_id for r in rows)
    assert rows and all(n <= 10 for n in per_batch.values())


def test_window_updates_merge_across_micro_batches(spark):
    from postflow.sinks.messages import replay_folder

    path = data_dir("sf0.01")
    root = fresh_dir(spark, "window-merge-test")
    topic = tables.topic_messages(spark, path)
    # Each file holds a range of one topic partition spanning the whole time
    # range, so every later micro-batch updates windows stored by earlier ones.
    replay_folder(topic, f"{root}/replay", 6)
    stream = folder_stream(spark, f"{root}/replay", max_files_per_trigger=1)
    uses = topic_jobs._tag_uses(stream)
    agg = uses.groupBy(F.window("timestamp", "1 hour"), "hashtag").agg(F.count(F.lit(1)).alias("n_uses"))
    got = topic_jobs._updates_to_table(agg, ["window", "hashtag"], f"{root}/out")
    batch = topic_jobs._tag_uses(topic).groupBy(F.window("timestamp", "1 hour"), "hashtag").agg(
        F.count(F.lit(1)).alias("n_uses")
    )
    assert bag_of(got) == bag_of(batch)


def bag_of(df):
    return Counter(norm(r) for r in df.select(F.col("window.start"), "hashtag", "n_uses").collect())


def test_streamed_feed_publishes_the_same_messages(spark):
    from postflow.plans import ingest_jobs
    from postflow.schemas import STATUS_SCHEMA
    from postflow.streaming.runner import stored_table_stream

    path = data_dir("sf0.01")
    root = fresh_dir(spark, "feed-stream-test")
    statuses = stored_table_stream(spark, path, tables.FEED_STATUSES, STATUS_SCHEMA)
    q = live_feed.publish_feed_stream(statuses, f"{root}/messages", f"{root}/_checkpoint")
    drain(q)
    streamed = Counter(tuple(r) for r in spark.read.parquet(f"{root}/messages").select("key", "value").collect())
    batch = Counter(tuple(r) for r in ingest_jobs.ingest_statuses_to_topic(spark, path).collect())
    assert streamed == batch


def test_watermarked_windows_emit_final_counts(spark):
    path = data_dir("sf0.01")
    got = {
        (r.window_start, r.hashtag): (r.window_end, r.n_uses)
        for r in topic_jobs.hashtag_windows_watermarked(spark, path).collect()
    }
    batch = topic_jobs._tag_uses(tables.topic_messages(spark, path)).groupBy(
        F.window("timestamp", "1 hour"), "hashtag"
    ).agg(F.count(F.lit(1)).alias("n_uses"))
    want = {(r.window.start, r.hashtag): (r.window.end, r.n_uses) for r in batch.collect()}
    assert got and set(got) <= set(want)
    assert all(got[k] == want[k] for k in got)


def test_single_pass_speed_layer_matches_three_queries(spark):
    from postflow.sinks.messages import replay_folder
    from postflow.streaming.speed_layer import start_speed_layer_single_pass

    path = data_dir("sf0.01")
    root = fresh_dir(spark, "single-pass-test")
    topic = tables.topic_messages(spark, path)
    replay_folder(topic, f"{root}/replay", 4)
    paths = SpeedLayerPaths(root)
    SummaryStore(spark, paths.store).seed(tables.stored_summaries(spark, path))
    stream = folder_stream(spark, f"{root}/replay", max_files_per_trigger=1)
    drain(start_speed_layer_single_pass(spark, stream, paths))
    drain(start_speed_layer_single_pass(spark, folder_stream(spark, f"{root}/replay"), paths))

    archive = spark.read.text(paths.archive).select("value").collect()
    assert _values(archive) == Counter(r.value for r in topic.where(F.col("value").isNotNull()).collect())
    rejects = spark.read.parquet(paths.rejects).drop("batch_id")
    assert Counter(norm(r) for r in rejects.collect()) == Counter(norm(r) for r in msg.reject_invalid(topic).collect())
    store = SummaryStore(spark, paths.store).read()
    assert store.count() == store.select("_id").distinct().count()
    assert {r._id for r in store.collect()} == {r._id for r in summary_jobs.merged_store(spark, path).collect()}


def test_single_pass_query_equals_speed_layer(spark):
    path = data_dir("sf0.001")
    got = {r._id for r in speed_jobs.speed_layer_single_pass(spark, path).collect()}
    assert got == {r._id for r in summary_jobs.merged_store(spark, path).collect()}


@pytest.mark.parametrize(
    "job",
    [speed_jobs.message_stream_source, speed_jobs.raw_archive_sink, speed_jobs.speed_layer, topic_jobs.hashtag_tumbling_windows, topic_jobs.stream_dedup_messages],
)
def test_streams_read_a_folder_of_part_files_like_one_file(spark, tmp_path, job):
    path = data_dir("sf0.001")
    tables.topic_messages(spark, path).repartition(4).write.parquet(f"{tmp_path}/{tables.TOPIC_MESSAGES}.parquet")
    tables.stored_summaries(spark, path).write.parquet(f"{tmp_path}/{tables.STORED_SUMMARIES}.parquet")
    key = lambda df: Counter(tuple(r) for r in df.select(*[c for c in df.columns if c in ("_id", "id", "value", "window_start", "hashtag", "n_uses")]).collect())
    assert key(job(spark, str(tmp_path))) == key(job(spark, path))
