"""Language jobs: fit trigram profiles, detect languages, filter English."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.timefmt import parse_created, utc_date
from postflow.operators import messages as msg
from postflow.operators.archive import valid_archive_lines
from postflow.operators.language import LanguageModel, fit_profiles
from postflow.sources import tables


def fit_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram profiles of every language in the labelled samples."""
    return fit_profiles(tables.language_samples(spark, data_dir))


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """A detector fitted on all labelled language samples."""
    return LanguageModel(fit_language_profiles(spark, data_dir))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest language of every valid topic message."""
    posts = msg.parse_tweets(tables.topic_messages(spark, data_dir)).select(
        "partition", "offset", "id", "text"
    )
    model = language_model(spark, data_dir)
    return model.detect(posts, key_cols=["partition", "offset"]).select("partition", "offset", "id", "lang")


def english_lines(spark: SparkSession, data_dir: str, model: LanguageModel | None = None) -> DataFrame:
    """Valid archive lines whose raw text is detected as English."""
    lines = valid_archive_lines(tables.archive_lines(spark, data_dir)).select(
        "id", "text", "created", "user_name", "location"
    )
    model = model or language_model(spark, data_dir)
    return model.detect(lines).where(F.col("lang") == "en").drop("lang")


def english_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts whose uncleaned text is detected as English."""
    return english_lines(spark, data_dir)


def language_detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per language: fit on even sample ids, score odd ones."""
    samples = tables.language_samples(spark, data_dir)
    model = LanguageModel(fit_profiles(samples.where(F.col("sample_id") % 2 == 0)))
    held_out = samples.where(
        (F.col("sample_id") % 2 == 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select(F.col("lang").alias("true_lang"), "text")
    predicted = model.detect(held_out, out_col="predicted")
    return (
        predicted.groupBy(F.col("true_lang").alias("lang"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("predicted") == F.col("true_lang"), 1)).alias("n_correct"),
        )
        .select("lang", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))
    )


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per detected language and UTC creation day."""
    posts = msg.distinct_posts(tables.topic_messages(spark, data_dir)).select("id", "text", "created")
    detected = language_model(spark, data_dir).detect(posts, key_cols=["id"])
    day = utc_date(parse_created(F.col("created")))
    return detected.groupBy(day.alias("day"), "lang").agg(F.count(F.lit(1)).alias("n"))
