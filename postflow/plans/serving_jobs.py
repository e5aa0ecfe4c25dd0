"""What readers are served: the speed layer's summaries joined with the batch layer's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import pipeline
from postflow.plans.language_jobs import language_model
from postflow.plans.sentiment_jobs import word_lists
from postflow.plans.summary_jobs import merged_store
from postflow.sources import tables


def served_posts(summaries: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per post known to ``summaries`` or to ``labelled`` ``(id, sentiment)``.

    ``n_labels`` counts the post's labelled lines and ``sentiment`` is their most
    frequent label, the first by code point of equally frequent ones.
    """
    counts = labelled.groupBy("id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    # The second grouping is by part of the key: one small row for each label of a post.
    labels = counts.groupBy("id").agg(
        F.sum("n").alias("n_labels"), F.min_by("sentiment", F.struct(-F.col("n"), "sentiment")).alias("sentiment")
    )
    joined = summaries.join(labels, F.col("_id") == F.col("id"), "full_outer")
    return joined.select(
        F.coalesce("_id", "id").alias("_id"), "user_name", "location", "created", "hashtags",
        F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"), "sentiment",
    )


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who posted what, where and when, with the post's hashtags and its sentiment."""
    lines = tables.topic_messages(spark, data_dir).select("value", F.lit("topic").alias("run_file"))
    lines = lines.unionByName(tables.archive_lines(spark, data_dir).select("value", "run_file"))
    labelled = pipeline.label_archive(lines, word_lists(spark, data_dir), language_model(spark, data_dir))
    return served_posts(merged_store(spark, data_dir), labelled)
