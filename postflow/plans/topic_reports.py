"""Reports over the post topic read as a batch: validity, copies, drift.

Every function takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.messages import decoded_messages_sql, parse_json_document
from postflow.functions.timefmt import created_ts_sql, parse_created, utc_hour
from postflow.operators import hashtags as tags_ops
from postflow.operators import messages as msg
from postflow.sources import tables


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post columns of every valid topic message."""
    return msg.parse_tweets(tables.topic_messages(spark, data_dir))


def reject_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages without a valid id or text, with the reason."""
    return msg.reject_invalid(tables.topic_messages(spark, data_dir))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag of each valid topic message."""
    posts = msg.parse_tweets(tables.topic_messages(spark, data_dir))
    return tags_ops.explode_hashtags(posts, ["partition", "offset"])


def hashtag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-shaped summaries of the valid topic messages that carry tags."""
    posts = msg.parse_tweets(tables.topic_messages(spark, data_dir))
    return tags_ops.summarize(posts)


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id, from its earliest copy on the topic."""
    return msg.distinct_posts(tables.topic_messages(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids sent more than once, with the number of distinct variants."""
    return msg.duplicate_ids(tables.topic_messages(spark, data_dir))


def key_id_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages whose key is missing or disagrees with the post id."""
    return msg.key_id_mismatches(tables.topic_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Valid messages that reached the topic over an hour after creation."""
    return msg.late_messages(tables.topic_messages(spark, data_dir), threshold_s)


def oversize_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of 4,096 bytes or more, too long for a 4 KB line buffer."""
    return msg.oversize_messages(tables.topic_messages(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON fields beyond the five post fields, to catch schema drift."""
    return msg.unknown_fields(tables.topic_messages(spark, data_dir))


def reserialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parseable message value written back as compact JSON."""
    doc = parse_json_document(F.col("value"))
    return (
        tables.topic_messages(spark, data_dir)
        .select("partition", "offset", doc.alias("_doc"))
        .where(F.col("_doc").isNotNull())
        .select("partition", "offset", F.to_json("_doc").alias("value"))
    )


def post_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts and distinct posting users per UTC creation hour."""
    posts = msg.distinct_posts(tables.topic_messages(spark, data_dir))
    ts = parse_created(F.col("created"))
    return (
        posts.select(utc_hour(ts).alias("hour"), "user_name")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_name").alias("n_users"))
    )


def top_users_by_posts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct posts, ties broken by name."""
    posts = msg.distinct_posts(tables.topic_messages(spark, data_dir))
    counts = (
        posts.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    top = counts.orderBy(F.col("n_posts").desc(), F.col("user_name").asc()).limit(k)
    # The window sorts only the k rows that survived the top-k limit.
    rank = F.row_number().over(Window.orderBy(F.col("n_posts").desc(), F.col("user_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_name", "n_posts")


# DuckDB statements of the same results as the reports above, for tests. Each reads the
# tables as views named after them.
_VALID = (
    f"WITH dec AS ({decoded_messages_sql('topic_messages')}), "
    "valid AS (SELECT * FROM dec WHERE reason IS NULL)"
)
_TAGS = (
    "CASE WHEN len(string_split(rtrim(text, ' '), ' ')) >= 2 "
    "THEN list_transform(list_filter(string_split(rtrim(text, ' '), ' '), lambda x: starts_with(x, '#')), "
    "lambda x: substr(x, 2)) ELSE [] END"
)

PARSE_TWEETS_SQL = f"""{_VALID}
SELECT "partition", "offset", id, text, created, user_name, location FROM valid"""

REJECT_INVALID_MESSAGES_SQL = f"""{_VALID}
SELECT "partition", "offset", value, reason FROM dec WHERE reason IS NOT NULL"""

EXTRACT_HASHTAGS_SQL = f"""{_VALID}, t AS (SELECT "partition", "offset", {_TAGS} AS tags FROM valid)
SELECT "partition", "offset", CAST(unnest(range(len(tags))) AS INTEGER) AS pos, unnest(tags) AS hashtag
FROM t WHERE len(tags) > 0"""

HASHTAG_SUMMARY_SQL = f"""{_VALID}, t AS (SELECT *, {_TAGS} AS tags FROM valid)
SELECT id AS _id, user_name, coalesce(location, 'null') AS location, created,
       list_transform(tags, lambda x: {{'hashtag': x}}) AS hashtags
FROM t WHERE len(tags) > 0"""

DISTINCT_POSTS_SQL = f"""{_VALID}
SELECT id,
       arg_min(text, ("timestamp", "partition", "offset")) AS text,
       arg_min(created, ("timestamp", "partition", "offset")) AS created,
       arg_min(user_name, ("timestamp", "partition", "offset")) AS user_name,
       arg_min(location, ("timestamp", "partition", "offset")) AS location,
       min("timestamp") AS "timestamp",
       count(*) AS n_copies
FROM valid GROUP BY id"""

DUPLICATE_ID_REPORT_SQL = f"""{_VALID}
SELECT id, count(*) AS n_copies, count(DISTINCT value) AS n_variants,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM valid GROUP BY id HAVING count(*) >= 2"""

KEY_ID_MISMATCH_REPORT_SQL = f"""{_VALID}
SELECT "partition", "offset", key, id,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'mismatch' END AS reason
FROM valid WHERE key IS NULL OR key <> CAST(id AS VARCHAR)"""

LATE_MESSAGE_REPORT_SQL = f"""{_VALID}, t AS (
  SELECT *, ({created_ts_sql('created')}) AT TIME ZONE 'UTC' AS created_ts FROM valid)
SELECT "partition", "offset", id, created_ts, "timestamp",
       CAST(floor((epoch_us("timestamp") - epoch_us(created_ts)) / 1000000) AS BIGINT) AS delay_s
FROM t WHERE created_ts IS NOT NULL
  AND floor((epoch_us("timestamp") - epoch_us(created_ts)) / 1000000) > 3600"""

OVERSIZE_MESSAGE_REPORT_SQL = """
SELECT "partition", "offset", key, CAST(octet_length(encode(value)) AS BIGINT) AS n_bytes
FROM topic_messages WHERE octet_length(encode(value)) >= 4096"""

UNKNOWN_FIELD_REPORT_SQL = """
WITH o AS (SELECT value FROM topic_messages
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
k AS (SELECT unnest(list_distinct(json_keys(value))) AS field FROM o)
SELECT field, count(*) AS n_messages FROM k
WHERE field NOT IN ('id', 'text', 'created', 'user_name', 'location') GROUP BY field"""

_DISTINCT = f"""{_VALID}, dp AS (
  SELECT id, arg_min(created, ("timestamp", "partition", "offset")) AS created,
         arg_min(user_name, ("timestamp", "partition", "offset")) AS user_name
  FROM valid GROUP BY id)"""

POST_VOLUME_HOURLY_SQL = f"""{_DISTINCT}, t AS (
  SELECT date_trunc('hour', {created_ts_sql('created')}) AS h, user_name FROM dp)
SELECT h AT TIME ZONE 'UTC' AS hour, count(*) AS n_posts, count(DISTINCT user_name) AS n_users
FROM t WHERE h IS NOT NULL GROUP BY h"""

TOP_USERS_BY_POSTS_SQL = f"""{_DISTINCT}, c AS (
  SELECT user_name, count(*) AS n_posts FROM dp WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_name) AS INTEGER) AS rank, user_name, n_posts
FROM c ORDER BY n_posts DESC, user_name LIMIT 20"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition, to catch lost messages."""
    return msg.offset_gaps(tables.topic_messages(spark, data_dir))

TOPIC_OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT "partition", "offset" FROM topic_messages
           WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM p)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1"""
