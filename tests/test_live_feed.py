"""The feed published to the topic while the speed layer reads it, stopped and started again."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.plans.ingest_jobs import normalize
from postflow.schemas import STATUS_SCHEMA
from postflow.sinks import messages as message_sink
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables, topic
from postflow.streaming import live_feed
from postflow.streaming.runner import drain
from postflow.streaming.speed_layer import SpeedLayerPaths
from tests import plain
from tests.conftest import data_dir


def expected_store(path: str) -> list:
    """The stored rows, and one for each new tagged status."""
    found = plain.stored(path)
    for s in plain.rows(path, "feed_statuses"):
        text = (s["text"] or "").replace("\n", " ").replace(":", "")
        if s["id"] is not None and s["text"] is not None and plain.tags(text) and s["id"] not in found:
            created = s["created_at"].strftime("%a %b %d %H%M%S UTC %Y") if s["created_at"] else None
            found[s["id"]] = plain.summary({**s, "text": text, "created": created})
    return sorted(found.values(), key=repr)


def test_every_tagged_status_reaches_the_store(spark, sf0001):
    got = live_feed.live_feed_end_to_end(spark, sf0001).collect()
    assert sorted(map(plain.as_summary, got), key=repr) == expected_store(sf0001)


def test_restarts_lose_and_repeat_nothing(spark, tmp_path):
    path = data_dir("sf0.001")
    statuses, store = tables.feed_statuses(spark, path), SummaryStore(spark, SpeedLayerPaths(str(tmp_path)).store)
    store.seed(tables.stored_summaries(spark, path))
    first = F.col("id") % 3 == 0
    parts = [statuses.where(first), statuses.where(~first), statuses.limit(0)]
    for part in parts:
        part.write.mode("append").parquet(f"{tmp_path}/feed")
        stream = spark.readStream.schema(STATUS_SCHEMA).parquet(f"{tmp_path}/feed")
        publisher, *speed_layer = live_feed.start_live_feed(spark, stream, str(tmp_path))
        drain(publisher)
        drain(*speed_layer)
    assert sorted(map(plain.as_summary, store.read().collect()), key=repr) == expected_store(path)
    published = Counter(r["value"] for r in message_sink.to_messages(normalize(statuses)).collect())
    assert Counter(r["value"] for r in spark.read.text(f"{tmp_path}/archive").collect()) == published


def test_published_messages_have_a_time_and_a_position_of_their_own(spark, tmp_path):
    statuses = tables.feed_statuses(spark, data_dir("sf0.001"))
    statuses.repartition(3).write.parquet(f"{tmp_path}/feed")
    stream = spark.readStream.schema(STATUS_SCHEMA).parquet(f"{tmp_path}/feed")
    drain(live_feed.publish_feed_stream(stream, f"{tmp_path}/topic", f"{tmp_path}/checkpoint"))
    query = topic.published_stream(spark, f"{tmp_path}/topic").writeStream.format("memory").queryName("published").start()
    drain(query)
    got = spark.table("published").collect()
    assert len(got) == statuses.count() == len({(r.partition, r.offset) for r in got}) and all(r.timestamp and r.topic == "twitter" for r in got)


def test_topic_options():
    assert topic.kafka_options("host:1") == {
        "kafka.bootstrap.servers": "host:1", "subscribe": "twitter", "startingOffsets": "latest", "failOnDataLoss": "true",
    }
    limited = topic.kafka_options("host:1,host:2", "posts", "earliest", max_offsets_per_trigger=500)
    assert limited["maxOffsetsPerTrigger"] == "500" and limited["subscribe"] == "posts" and limited["startingOffsets"] == "earliest"
    assert message_sink.kafka_sink_options("host:1") == {"kafka.bootstrap.servers": "host:1", "topic": "twitter"}


def test_stream_writer_of_the_topic_needs_only_the_connector(spark):
    """Without the connector the writer can be built; starting it names what is missing."""
    stream = spark.readStream.format("rate").load().selectExpr("'k' AS key", "'v' AS value")
    writer = message_sink.kafka_stream_writer(stream, "host:1", "/tmp/unused")
    with pytest.raises(Exception, match="kafka"):
        writer.start()
