"""Ingest: normalise feed statuses and publish them as post messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import sanitize_text
from postflow.functions.timefmt import created_ts_sql, format_created, parse_created
from postflow.sinks import messages as message_sink
from postflow.sources import tables
from postflow.sources.topic import folder_batch
from postflow.workspace import fresh_dir


def normalize(statuses: DataFrame) -> DataFrame:
    """Flatten statuses to the five post fields with sanitised text and time text.

    Works on batch and streaming DataFrames alike.
    """
    return statuses.select(
        "id",
        sanitize_text(F.col("text")).alias("text"),
        format_created(F.col("created_at")).alias("created"),
        "user_name",
        "location",
    )


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed statuses as posts: text sanitised, creation time written as text."""
    return normalize(tables.feed_statuses(spark, data_dir))


def ingest_statuses_to_topic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every feed status as a message and read the messages back.

    Without a topic connection the messages go to a message folder (a fresh
    one by default); ``sinks.messages.write_kafka`` publishes to the topic.
    """
    path = folder or fresh_dir(spark, "messages")
    posts = normalize(tables.feed_statuses(spark, data_dir))
    message_sink.write_folder(message_sink.to_messages(posts), path)
    return folder_batch(spark, path).select("key", "value")


def parse_created_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The creation time of every stored summary as a UTC timestamp."""
    return tables.stored_summaries(spark, data_dir).select(
        "_id", parse_created(F.col("created")).alias("created_ts")
    )


# DuckDB statements of the same results, for tests.
NORMALIZE_STATUSES_SQL = """
SELECT id, replace(replace(text, chr(10), ' '), ':', '') AS text,
       strftime(created_at AT TIME ZONE 'UTC', '%a %b %d %H%M%S UTC %Y') AS created,
       user_name, location
FROM feed_statuses"""

PARSE_CREATED_TIME_SQL = f"""
SELECT _id, ({created_ts_sql('created')}) AT TIME ZONE 'UTC' AS created_ts FROM stored_summaries"""

