"""Batch readers for the post tables kept as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.workspace import table_path

FEED_STATUSES = "feed_statuses"
TOPIC_MESSAGES = "topic_messages"
ARCHIVE_LINES = "archive_lines"
STORED_SUMMARIES = "stored_summaries"
LANGUAGE_SAMPLES = "language_samples"
STOP_WORDS = "stop_words"
POLARITY_WORDS = "polarity_words"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_STATUSES)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_MESSAGES)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_LINES)


def stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_SUMMARIES)


def language_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANGUAGE_SAMPLES)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOP_WORDS)


def polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLARITY_WORDS)
