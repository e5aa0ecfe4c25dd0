"""Hashtag extraction and the per-post summary shape of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import hashtag_list

# Stored in place of a missing location.
MISSING_LOCATION = "null"


def with_hashtags(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``hashtags``: the tags of the text in order, repeats kept."""
    return posts.withColumn("hashtags", hashtag_list(F.col(text_col)))


def explode_hashtags(posts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per tag: the key columns, ``pos`` (0-based among tags), ``hashtag``."""
    tagged = with_hashtags(posts)
    return tagged.select(*keys, F.posexplode("hashtags").alias("pos", "hashtag"))


def summarize(posts: DataFrame, missing_location: str = MISSING_LOCATION, keep=()) -> DataFrame:
    """Keep posts with at least one tag, shaped as store summaries.

    ``_id`` is the post id, the location defaults to ``missing_location`` and
    ``hashtags`` nests each tag as ``struct(hashtag)``. The text is dropped;
    columns named in ``keep`` are carried along after the summary columns.
    """
    tags = hashtag_list(F.col("text"))
    return (
        posts.select("*", tags.alias("_tags"))
        .where(F.size("_tags") > 0)
        .select(
            F.col("id").alias("_id"),
            "user_name",
            F.coalesce(F.col("location"), F.lit(missing_location)).alias("location"),
            "created",
            F.transform("_tags", lambda t: F.struct(t.alias("hashtag"))).alias("hashtags"),
            *keep,
        )
    )
