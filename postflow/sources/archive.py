"""Readers of the raw line archive.

The archive holds every message value verbatim, one per line, one file per
run (``archive/+<run start epoch millis>``). It is read whole on every batch
run. A text archive written by the streaming file sink is read through the
sink's commit log, so only committed files are seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text archive as ``(value, run_file)``."""
    return spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("run_file")
    )


def run_file_number(run_file: Column) -> Column:
    """The number after the last ``+`` in an archive file name (its run start)."""
    return F.regexp_extract(run_file, r"\+([0-9]+)[^/+]*$", 1).try_cast("decimal(38,0)")
