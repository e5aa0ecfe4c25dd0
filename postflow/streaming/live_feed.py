"""The live feed end to end: statuses are published to the topic while the speed layer reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.plans.ingest_jobs import normalize
from postflow.schemas import STATUS_SCHEMA
from postflow.sinks import messages as message_sink
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables
from postflow.sources.topic import published_stream
from postflow.streaming.runner import drain, stored_table_stream, with_trigger
from postflow.streaming.speed_layer import SpeedLayerPaths, start_speed_layer
from postflow.workspace import fresh_dir, make_dir


def publish_feed_stream(statuses_stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start publishing a stream of statuses as messages into a message folder.

    The same normalising and encoding as the batch ingest; the file sink and
    its checkpoint make each status appear once however often the query is
    restarted. ``sinks.messages.kafka_stream_writer`` publishes to the topic instead.
    """
    messages = message_sink.to_messages(normalize(statuses_stream))
    return with_trigger(message_sink.folder_stream_writer(messages, folder, checkpoint)).start()


def start_live_feed(spark: SparkSession, statuses: DataFrame, root: str) -> list[StreamingQuery]:
    """Publish a stream of statuses and run the speed layer over the messages as they arrive.

    Returns the publishing query, then those of the speed layer. Each has its
    own checkpoint under ``root``; any of them can be stopped and started again
    without losing or repeating a message.
    """
    paths, topic = SpeedLayerPaths(root), f"{root}/topic"
    make_dir(spark, topic)
    publisher = publish_feed_stream(statuses, topic, paths.checkpoint("publish"))
    return [publisher, *start_speed_layer(spark, published_stream(spark, topic), paths)]


def live_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary store after every feed status went through the topic and the speed layer."""
    root = fresh_dir(spark, "live-feed")
    store = SummaryStore(spark, SpeedLayerPaths(root).store)
    store.seed(tables.stored_summaries(spark, data_dir))
    statuses = stored_table_stream(spark, data_dir, tables.FEED_STATUSES, STATUS_SCHEMA)
    publisher, *speed_layer = start_live_feed(spark, statuses, root)
    drain(publisher)
    drain(*speed_layer)
    return store.read()
