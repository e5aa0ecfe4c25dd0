"""Runs of the speed layer over the stored topic, and the batch layer after it.

Each function streams the ``topic_messages`` table to completion into a fresh
output folder and returns what the outputs hold afterwards. The long-running
form is ``speed_layer.start_speed_layer`` on a live topic stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import pipeline
from postflow.plans.language_jobs import language_model
from postflow.plans.sentiment_jobs import word_lists
from postflow.sinks import tables as table_sink
from postflow.sinks.archive import archive_stream_writer
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables
from postflow.sources.archive import text_archive
from postflow.sources.topic import folder_stream
from postflow.streaming.runner import drain, table_stream, with_trigger
from postflow.streaming.speed_layer import (
    SpeedLayerPaths,
    start_speed_layer,
    start_speed_layer_single_pass,
)
from postflow.workspace import fresh_dir

TOPIC = tables.TOPIC_MESSAGES


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream with a declared schema, captured whole."""
    root = fresh_dir(spark, "message-stream")
    stream = table_stream(spark, data_dir, TOPIC)
    q = with_trigger(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    ).start(f"{root}/messages")
    drain(q)
    return spark.read.parquet(f"{root}/messages")


def raw_archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic value verbatim as a line; return the archive's lines."""
    root = fresh_dir(spark, "raw-archive")
    q = with_trigger(
        archive_stream_writer(table_stream(spark, data_dir, TOPIC), f"{root}/_checkpoint")
    ).start(f"{root}/archive")
    drain(q)
    return spark.read.text(f"{root}/archive")


def _seeded(spark: SparkSession, data_dir: str, root: str) -> SpeedLayerPaths:
    paths = SpeedLayerPaths(root)
    SummaryStore(spark, paths.store).seed(tables.stored_summaries(spark, data_dir))
    return paths


def run_speed_layer(spark: SparkSession, data_dir: str, root: str) -> SpeedLayerPaths:
    """Stream the whole topic through the speed layer into ``root``."""
    paths = _seeded(spark, data_dir, root)
    drain(*start_speed_layer(spark, table_stream(spark, data_dir, TOPIC), paths))
    return paths


def speed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary store after the speed layer has processed the whole topic."""
    paths = run_speed_layer(spark, data_dir, fresh_dir(spark, "speed-layer"))
    return SummaryStore(spark, paths.store).read()


def speed_layer_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary store after the single-pass speed layer processed the topic.

    Same result as ``speed_layer``, with each message read once by one query.
    """
    paths = _seeded(spark, data_dir, fresh_dir(spark, "speed-single-pass"))
    drain(start_speed_layer_single_pass(spark, table_stream(spark, data_dir, TOPIC), paths))
    return SummaryStore(spark, paths.store).read()


def replay_in_halves(spark: SparkSession, topic: DataFrame, root: str):
    """Write the earlier half of the topic to a message folder; return the folder and a function that adds the rest."""
    folder = f"{root}/replay"
    middle = topic.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    early = F.coalesce(F.col("timestamp") <= F.lit(middle), F.lit(False))
    topic.where(early).write.parquet(folder)
    return folder, lambda: topic.where(~early).write.mode("append").parquet(folder)


def speed_layer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the speed layer part way through the topic and resume it.

    The layer is stopped once it has processed the earlier half of the topic,
    restarted on the same checkpoints until the rest is drained, and started
    once more with nothing new to read. Returns the final summary store.
    """
    root = fresh_dir(spark, "speed-restart")
    replay, add_rest = replay_in_halves(spark, tables.topic_messages(spark, data_dir), root)
    paths = _seeded(spark, data_dir, root)
    drain(*start_speed_layer(spark, folder_stream(spark, replay), paths))
    add_rest()
    drain(*start_speed_layer(spark, folder_stream(spark, replay), paths))
    drain(*start_speed_layer(spark, folder_stream(spark, replay), paths))
    return SummaryStore(spark, paths.store).read()


def speed_then_batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed layer over the topic, then the batch layer over both archives.

    The batch layer reads the speed layer's archive through its commit log
    (only committed files) together with the stored archive lines, and
    overwrites the sentiment table, which it returns.
    """
    root = fresh_dir(spark, "speed-then-batch")
    paths = run_speed_layer(spark, data_dir, root)
    lists = word_lists(spark, data_dir)
    model = language_model(spark, data_dir)
    archive = text_archive(spark, paths.archive).unionByName(
        tables.archive_lines(spark, data_dir).select("value", "run_file")
    )
    out = f"{root}/sentiment"
    table_sink.overwrite(pipeline.label_archive(archive, lists, model), out)
    return table_sink.read(spark, out)


# DuckDB statements of the final stream results, for tests.
MESSAGE_STREAM_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_messages"""

RAW_ARCHIVE_SINK_SQL = "SELECT value FROM topic_messages WHERE value IS NOT NULL"
