"""Operators on decoded topic messages: validity, rejects, copies of a post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.messages import decode_messages, is_json_object, parse_wrapped
from postflow.functions.timefmt import parse_created
from postflow.schemas import POST_FIELDS


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their post fields and ``reject_reason`` added."""
    return decode_messages(messages, "value")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages holding a valid post, with the post fields as columns."""
    return decoded(messages).where(F.col("reject_reason").isNull()).drop("reject_reason")


def parse_tweets(messages: DataFrame) -> DataFrame:
    """One typed row per valid message, identified by partition and offset."""
    return valid_messages(messages).select("partition", "offset", *POST_FIELDS)


def reject_invalid(messages: DataFrame) -> DataFrame:
    """One row per message that is not valid, with the first failing reason."""
    return (
        decoded(messages)
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", "value", F.col("reject_reason").alias("reason"))
    )


def distinct_posts(messages: DataFrame) -> DataFrame:
    """One row per post id from its earliest copy by (timestamp, partition, offset).

    A hot id only adds to its map-side partial aggregate, so its copies are
    never gathered in one task.
    """
    valid = valid_messages(messages)
    order = F.struct("timestamp", "partition", "offset")
    payload = F.struct("text", "created", "user_name", "location", "timestamp")
    return (
        valid.groupBy("id")
        .agg(F.min_by(payload, order).alias("p"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            "id",
            "p.text",
            "p.created",
            "p.user_name",
            "p.location",
            "p.timestamp",
            "n_copies",
        )
    )


def duplicate_ids(messages: DataFrame) -> DataFrame:
    """Post ids found in two or more valid messages, and how the copies vary."""
    valid = valid_messages(messages)
    return (
        valid.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("value").alias("n_variants"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("n_copies") >= 2)
    )


def key_id_mismatches(messages: DataFrame) -> DataFrame:
    """Valid messages whose key is missing or differs from the id in the value."""
    valid = valid_messages(messages)
    reason = F.when(F.col("key").isNull(), F.lit("null_key")).when(
        F.col("key") != F.col("id").cast("string"), F.lit("mismatch")
    )
    return (
        valid.select("partition", "offset", "key", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def late_messages(messages: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Valid messages that reached the topic more than ``threshold_s`` after creation."""
    valid = valid_messages(messages).withColumn("created_ts", parse_created(F.col("created")))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("created_ts")) / 1_000_000)
    return (
        valid.where(F.col("created_ts").isNotNull())
        .select(
            "partition", "offset", "id", "created_ts", "timestamp", delay.cast("bigint").alias("delay_s")
        )
        .where(F.col("delay_s") > threshold_s)
    )


def oversize_messages(messages: DataFrame, min_bytes: int = 4096) -> DataFrame:
    """Messages whose value needs at least ``min_bytes`` bytes in UTF-8."""
    n_bytes = F.octet_length("value").cast("bigint")
    return messages.where(n_bytes >= min_bytes).select(
        "partition", "offset", "key", n_bytes.alias("n_bytes")
    )


def unknown_fields(messages: DataFrame, known=POST_FIELDS) -> DataFrame:
    """Top-level JSON fields beyond the known post fields, with message counts."""
    doc = parse_wrapped(F.col("value"))
    objects = messages.select(F.col("value"), doc.alias("_doc")).where(
        is_json_object(F.col("value"), F.col("_doc"))
    )
    keys = F.array_distinct(F.json_object_keys(F.col("value")))
    return (
        objects.select(F.explode(keys).alias("field"))
        .where(~F.col("field").isin(*known))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def offset_gaps(messages: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Ranges of offsets missing between the least and greatest of each partition.

    The next present offset after each offset comes from a window over
    (partition, offset bucket), which holds at most ``bucket_size`` rows, and,
    for the last offset of a bucket, from the least offset of the partition's
    next non-empty bucket, taken over a table of one row per bucket. So a
    partition holding a large share of the log is never one window.
    Returns ``(partition, gap_start, gap_end, n_missing)``.
    """
    present = messages.select("partition", "offset").where(
        F.col("partition").isNotNull() & F.col("offset").isNotNull()
    ).distinct()
    present = present.withColumn("b", F.floor(F.col("offset") / bucket_size))
    buckets = present.groupBy("partition", "b").agg(F.min("offset").alias("first"))
    next_first = buckets.select(
        "partition",
        "b",
        F.lead("first").over(Window.partitionBy("partition").orderBy("b")).alias("next_bucket_first"),
    )
    in_bucket = Window.partitionBy("partition", "b").orderBy("offset")
    nxt = present.withColumn("nxt", F.lead("offset").over(in_bucket)).join(
        next_first, ["partition", "b"]
    )
    following = F.coalesce(F.col("nxt"), F.col("next_bucket_first"))
    return (
        nxt.where(following.isNotNull() & (following > F.col("offset") + 1))
        .select(
            "partition",
            (F.col("offset") + 1).alias("gap_start"),
            (following - 1).alias("gap_end"),
        )
        .withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)
    )
