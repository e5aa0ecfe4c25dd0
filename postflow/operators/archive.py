"""Operators on raw archive lines ``(value, run_file)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.messages import decode_messages
from postflow.sources.archive import run_file_number


def valid_archive_lines(archive: DataFrame) -> DataFrame:
    """Archive lines that are valid messages, with the post fields decoded."""
    return (
        decode_messages(archive, "value")
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One line per post id: the earliest written copy (run file, then value)."""
    lines = valid_archive_lines(archive).select(
        "id", "value", "run_file", run_file_number(F.col("run_file")).alias("_run")
    )
    return (
        lines.groupBy("id")
        .agg(
            F.min_by(F.struct("value", "run_file"), F.struct("_run", "value")).alias("p"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select("id", "p.value", "p.run_file", "n_lines")
    )


def archive_file_stats(archive: DataFrame) -> DataFrame:
    """Per archive file: lines, valid and invalid lines, distinct ids, bytes."""
    lines = decode_messages(archive, "value").select(
        "run_file",
        "id",
        F.col("reject_reason").isNull().alias("ok"),
        F.octet_length("value").alias("n_bytes"),
    )
    return (
        lines.groupBy("run_file")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("ok"), 1)).alias("n_valid"),
            F.count_distinct(F.when(F.col("ok"), F.col("id"))).alias("n_ids"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        )
        .select(
            "run_file",
            "n_lines",
            "n_valid",
            (F.col("n_lines") - F.col("n_valid")).alias("n_invalid"),
            "n_ids",
            "n_bytes",
        )
    )
