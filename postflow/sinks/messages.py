"""Publishing posts as messages: to the topic, or to a folder of messages.

A message is keyed by the post id written in decimal, and its value is the
post encoded as one JSON object. Null fields are left out of the JSON, so a
post without a location has no ``location`` key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postflow.schemas import POST_FIELDS
from postflow.sources.topic import DEFAULT_TOPIC


def encode_post() -> Column:
    """The post fields as one compact JSON object, null fields omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in POST_FIELDS]))


def to_messages(posts: DataFrame) -> DataFrame:
    """``(key, value)`` messages of normalised posts."""
    return posts.select(F.col("id").cast("string").alias("key"), encode_post().alias("value"))


def kafka_sink_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for publishing to the post topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish messages to the topic (needs Spark's Kafka connector)."""
    messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


def kafka_stream_writer(messages: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC) -> DataStreamWriter:
    """Stream writer publishing to the topic (needs Spark's Kafka connector).

    No message is lost; one may be sent again after a failure, which the speed
    layer's store recognises by its id.
    """
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(bootstrap_servers, topic))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def _topic_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Messages in the columns of a topic read.

    ``partition`` and ``offset`` are left null: a folder has no log positions.
    ``sources.topic.published_stream`` gives each message one by its file.
    """
    return messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def write_folder(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append messages to a message folder."""
    _topic_rows(messages, topic).write.mode("append").parquet(path)


def folder_stream_writer(messages: DataFrame, path: str, checkpoint: str, topic: str = DEFAULT_TOPIC) -> DataStreamWriter:
    """Stream writer publishing messages into a message folder, exactly once."""
    return (
        _topic_rows(messages, topic)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def replay_folder(messages: DataFrame, path: str, n_files: int) -> None:
    """Copy topic messages into a message folder of ``n_files`` files.

    Each file holds a contiguous range of (partition, offset), so reading the
    folder as a stream file by file replays the topic in log order.
    """
    (
        messages.repartitionByRange(n_files, "partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode("errorifexists")
        .parquet(path)
    )
