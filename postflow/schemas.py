"""Spark schemas of the records the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message as a topic (or a folder of messages) hands it over.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# A status as the public feed delivers it, before normalising.
STATUS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("created_at", TimestampType()),
        StructField("user_name", StringType()),
        StructField("location", StringType()),
    ]
)

# The five post fields carried inside every message value.
POST_FIELDS = ("id", "text", "created", "user_name", "location")

HASHTAGS_TYPE = ArrayType(StructType([StructField("hashtag", StringType())]))

# A row of the keyed hashtag summary store.
SUMMARY_SCHEMA = StructType(
    [
        StructField("_id", LongType()),
        StructField("user_name", StringType()),
        StructField("location", StringType()),
        StructField("created", StringType()),
        StructField("hashtags", HASHTAGS_TYPE),
    ]
)

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# A summary as one JSON document.
DOCUMENT_SCHEMA = StructType([StructField("_id", LongType()), StructField("document", StringType())])

ARCHIVE_SCHEMA = StructType(
    [StructField("value", StringType()), StructField("run_file", StringType())]
)

SCORED_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("pos_count", IntegerType()),
        StructField("neg_count", IntegerType()),
        StructField("n_tokens", IntegerType()),
        StructField("pos_ratio", DoubleType()),
        StructField("neg_ratio", DoubleType()),
    ]
)

SENTIMENT_COLUMNS = ["id", "text", "sentiment"]
