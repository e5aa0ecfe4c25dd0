"""Writers for result tables: overwrite, append and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``; a rerun gives the same table."""
    df.write.mode("overwrite").format(fmt).save(path)


def read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
