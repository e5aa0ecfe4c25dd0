"""Batch jobs on the hashtag summary store: merge, backfill, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.messages import decoded_messages_sql
from postflow.operators import hashtags as tags_ops
from postflow.operators import messages as msg
from postflow.operators.archive import valid_archive_lines
from postflow.schemas import SUMMARY_COLUMNS
from postflow.sinks.summary_store import SummaryStore
from postflow.sources import tables
from postflow.sources.archive import run_file_number
from postflow.workspace import fresh_dir

MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def topic_summaries(messages: DataFrame) -> DataFrame:
    """Summaries of the valid tagged messages, with their topic position."""
    posts = msg.valid_messages(messages)
    return tags_ops.summarize(posts, keep=MESSAGE_ORDER)


def merged_summaries(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The store after merging the topic, computed without writing.

    Stored rows stay as they are; each id not stored gets the summary of its
    earliest message by (timestamp, partition, offset).
    """
    order = F.struct(*MESSAGE_ORDER)
    payload = F.struct(*[c for c in SUMMARY_COLUMNS if c != "_id"])
    # Reduce to one row per id first (map-side partial aggregation), then
    # drop stored ids; the anti-join reuses the aggregation's partitioning.
    new = (
        topic_summaries(messages)
        .groupBy("_id")
        .agg(F.min_by(payload, order).alias("p"))
        .join(stored.select("_id"), "_id", "left_anti")
        .select("_id", "p.*")
    )
    return stored.select(*SUMMARY_COLUMNS).unionByName(new)


def merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries plus the topic's new tagged posts (one row per id)."""
    return merged_summaries(
        tables.stored_summaries(spark, data_dir), tables.topic_messages(spark, data_dir)
    )


def summary_upsert(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the topic's summaries into a keyed store and return the store.

    The store is seeded from ``stored_summaries`` in a fresh folder (or the
    given ``store_path``), then merged; stored rows are never rewritten.
    """
    path = store_path or fresh_dir(spark, "summary-store")
    store = SummaryStore(spark, path)
    store.seed(tables.stored_summaries(spark, data_dir))
    store.merge(topic_summaries(tables.topic_messages(spark, data_dir)), MESSAGE_ORDER)
    return store.read()


def backfill_summaries(archive: DataFrame) -> DataFrame:
    """Summaries rebuilt from archive lines, one per tagged post id.

    An id with several tagged lines takes the line of the earliest run file
    (smallest number after ``+``), then the smallest value.
    """
    lines = valid_archive_lines(archive)
    summaries = tags_ops.summarize(
        lines, keep=[run_file_number(F.col("run_file")).alias("_run"), "value"]
    )
    payload = F.struct(*[c for c in SUMMARY_COLUMNS if c != "_id"])
    return (
        summaries.groupBy("_id")
        .agg(F.min_by(payload, F.struct("_run", "value")).alias("p"))
        .select("_id", "p.*")
    )


def summary_backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag summaries recomputed in batch from the raw archive."""
    return backfill_summaries(tables.archive_lines(spark, data_dir))


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored only in the merged store, only in the archive, or differently."""
    s = merged_store(spark, data_dir).alias("s")
    b = summary_backfill_from_archive(spark, data_dir).alias("b")
    same = F.lit(True)
    for c in SUMMARY_COLUMNS[1:]:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}"))
    status = (
        F.when(F.col("b._id").isNull(), F.lit("store_only"))
        .when(F.col("s._id").isNull(), F.lit("archive_only"))
        .when(~same, F.lit("different"))
    )
    joined = s.join(b, F.col("s._id") == F.col("b._id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("s._id"), F.col("b._id")).alias("_id"), status.alias("status")
    ).where(F.col("status").isNotNull())


# DuckDB statements of the same results, for tests. MERGED_STORE_CTES and
# BACKFILL_CTES are common table expressions defining ``store`` (the merged
# summary store) and ``backfill`` (summaries rebuilt from the archive).
HASHTAG_STRUCTS_SQL = (
    "CASE WHEN len(string_split(rtrim(text, ' '), ' ')) >= 2 "
    "THEN list_transform(list_filter(string_split(rtrim(text, ' '), ' '), lambda x: starts_with(x, '#')), "
    "lambda x: {'hashtag': substr(x, 2)}) ELSE [] END"
)

MERGED_STORE_CTES = f"""dec_t AS ({decoded_messages_sql("topic_messages")}),
tagged_t AS (SELECT *, {HASHTAG_STRUCTS_SQL} AS hashtags FROM dec_t WHERE reason IS NULL),
new_t AS (
  SELECT id AS _id,
         arg_min(user_name, ("timestamp", "partition", "offset")) AS user_name,
         arg_min(coalesce(location, 'null'), ("timestamp", "partition", "offset")) AS location,
         arg_min(created, ("timestamp", "partition", "offset")) AS created,
         arg_min(hashtags, ("timestamp", "partition", "offset")) AS hashtags
  FROM tagged_t WHERE len(hashtags) > 0 AND id NOT IN (SELECT _id FROM stored_summaries)
  GROUP BY id),
store AS (SELECT _id, user_name, location, created, hashtags FROM stored_summaries
          UNION ALL SELECT * FROM new_t)"""

BACKFILL_CTES = f"""dec_a AS ({decoded_messages_sql("archive_lines")}),
tagged_a AS (SELECT *, {HASHTAG_STRUCTS_SQL} AS hashtags,
                    try_cast(regexp_extract(run_file, '\\+([0-9]+)[^/+]*$', 1) AS DECIMAL(38, 0)) AS run
             FROM dec_a WHERE reason IS NULL),
backfill AS (
  SELECT id AS _id,
         arg_min(user_name, (run, value)) AS user_name,
         arg_min(coalesce(location, 'null'), (run, value)) AS location,
         arg_min(created, (run, value)) AS created,
         arg_min(hashtags, (run, value)) AS hashtags
  FROM tagged_a WHERE len(hashtags) > 0 GROUP BY id)"""

SUMMARY_UPSERT_SQL = f"WITH {MERGED_STORE_CTES}\nSELECT * FROM store"

SUMMARY_BACKFILL_FROM_ARCHIVE_SQL = f"WITH {BACKFILL_CTES}\nSELECT * FROM backfill"

SPEED_BATCH_RECONCILIATION_SQL = f"""WITH {MERGED_STORE_CTES}, {BACKFILL_CTES}
SELECT coalesce(s._id, b._id) AS _id,
       CASE WHEN b._id IS NULL THEN 'store_only' WHEN s._id IS NULL THEN 'archive_only'
            ELSE 'different' END AS status
FROM store s FULL OUTER JOIN backfill b ON s._id = b._id
WHERE s._id IS NULL OR b._id IS NULL
   OR s.user_name IS DISTINCT FROM b.user_name OR s.location IS DISTINCT FROM b.location
   OR s.created IS DISTINCT FROM b.created OR s.hashtags IS DISTINCT FROM b.hashtags"""
