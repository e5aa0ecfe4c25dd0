"""Jobs that change what was archived and stored: repair, refresh and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.messages import decode_messages
from postflow.plans.summary_jobs import MESSAGE_ORDER, backfill_summaries, topic_summaries
from postflow.sinks.line_archive import LineArchive
from postflow.sinks.summary_store import DocumentStore, SummaryStore
from postflow.sources import tables
from postflow.workspace import fresh_dir

DEFAULT_USER = "Daily Deal Drops ✨"


def archive_gap_repair(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append the topic messages that the archive lost and return the archive's lines.

    The archive at ``path`` (a new one by default) starts with the archived
    lines. Each value is then there as often as in the table that has it more
    often.
    """
    archive = LineArchive(spark, path or fresh_dir(spark, "archive"))
    archive.seed(tables.archive_lines(spark, data_dir))
    archive.add_missing(tables.topic_messages(spark, data_dir))
    return archive.read().select("value")


def summary_store_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The merged summary store kept as one JSON document per post."""
    store = DocumentStore(spark, path or fresh_dir(spark, "documents"))
    store.seed(tables.stored_summaries(spark, data_dir))
    store.merge(topic_summaries(tables.topic_messages(spark, data_dir)), MESSAGE_ORDER)
    return store.read()


def summary_store_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The summary store after the archive's rebuilt summaries replaced those of the same posts."""
    store = SummaryStore(spark, path or fresh_dir(spark, "summary-store"))
    store.seed(tables.stored_summaries(spark, data_dir))
    store.merge(topic_summaries(tables.topic_messages(spark, data_dir)), MESSAGE_ORDER)
    store.replace(backfill_summaries(tables.archive_lines(spark, data_dir)))
    return store.read()


def posts_of(user: str, lines: DataFrame) -> DataFrame:
    """``_id`` of every JSON object in ``value`` that names the user, valid post or not."""
    decoded = decode_messages(lines.select("value"))
    return decoded.where((F.col("user_name") == user) & F.col("id").isNotNull()).select(F.col("id").alias("_id"))


def erase(archive: LineArchive, store: SummaryStore, messages: DataFrame, user: str) -> None:
    """Remove all posts of ``user`` from the archive and the store.

    A post's copies go even where they lack the name or carry another one. The
    ids are kept beside the archive until both are done: a run that follows a
    crash still knows those whose only trace was already erased.
    """
    archive.finish()
    store.finish()
    noted = f"{archive.path}/_erasing"
    found = posts_of(user, archive.read()).unionByName(posts_of(user, messages))
    found.unionByName(store.read().where(F.col("user_name") == user).select("_id")).distinct().write.mode("append").parquet(noted)
    ids = archive.spark.read.schema("_id bigint").parquet(noted).distinct()

    def is_gone(lines: DataFrame) -> DataFrame:
        decoded = decode_messages(lines).join(ids.withColumnRenamed("_id", "_gone"), F.col("id") == F.col("_gone"), "left")
        named = F.coalesce(F.col("user_name") == user, F.lit(False))
        return decoded.select(*lines.columns, (named | F.col("_gone").isNotNull()).alias("gone"))

    archive.erase(is_gone)
    store.erase(ids)
    archive.spark.createDataFrame([], "_id bigint").write.mode("overwrite").parquet(noted)


def erase_user(spark: SparkSession, data_dir: str, user: str = DEFAULT_USER, root: str | None = None) -> DataFrame:
    """Erase a user's posts from a copy of the archive and of the store; returns the archive's lines."""
    root = root or fresh_dir(spark, "erasure")
    archive, store = LineArchive(spark, f"{root}/archive"), SummaryStore(spark, f"{root}/summaries")
    archive.seed(tables.archive_lines(spark, data_dir))
    store.seed(tables.stored_summaries(spark, data_dir))
    erase(archive, store, tables.topic_messages(spark, data_dir), user)
    return archive.read()
