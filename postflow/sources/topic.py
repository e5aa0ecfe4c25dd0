"""Message sources: a live topic, or a folder of message files.

Both give the columns of ``MESSAGE_SCHEMA`` with a declared schema, so nothing
is inferred at run time. The topic form needs Spark's Kafka connector on the
class path; the folder form reads files written by ``sinks.messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.schemas import MESSAGE_SCHEMA

DEFAULT_TOPIC = "twitter"


def kafka_options(
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription to the post topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def _as_messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, **kwargs) -> DataFrame:
    """The post topic as a stream of string keys and values."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, **kwargs))
    return _as_messages(reader.load())


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Everything currently on the post topic, as a batch DataFrame."""
    opts = kafka_options(bootstrap_servers, topic, starting_offsets="earliest")
    opts.pop("failOnDataLoss")
    return _as_messages(spark.read.format("kafka").options(**opts).load())


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    A file stream takes a single file, or a folder that doesn't exist under the
    plain name, only by a pattern; by this one it reads a table that is one file
    and a table that is a folder of part files alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def folder_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder (or single file) of messages read as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch, as ``maxOffsetsPerTrigger`` does for the topic.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path)).select(*MESSAGE_SCHEMA.fieldNames())


def published_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages read as they are published into a folder by ``sinks.messages.folder_stream_writer``.

    Only committed messages are seen. Each has a position of its own: a number
    made from its file's name as ``partition``, its row in the file as ``offset``.
    The folder must exist.
    """
    rows = spark.readStream.schema(MESSAGE_SCHEMA).parquet(path)
    log = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(1 << 31)).cast("int")
    return rows.select("key", "value", "topic", log.alias("partition"), F.col("_metadata.row_index").alias("offset"), "timestamp")


def folder_batch(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A folder of messages read as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(path)
