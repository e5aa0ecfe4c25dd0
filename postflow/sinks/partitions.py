"""Replacing whole partitions of a stored table without ever losing a row.

Spark removes a partition's old files before it puts the new ones in place, so a
run that dies in between would leave a hole. The new rows are therefore first
written to a folder inside the table that readers skip, and only then take the
place of the old ones. ``finish_replacing`` repeats that last step after a crash;
every replacement starts with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.workspace import path_exists


def _pending(path: str) -> str:
    return f"{path}/_replacing"


def _put_in_place(spark: SparkSession, path: str, partition: str, schema: StructType) -> None:
    rows = spark.read.schema(schema).parquet(_pending(path))
    if not rows.isEmpty():
        # Rebalancing gives a partition one file, or several if it is large.
        writer = rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_pending(path))


def finish_replacing(spark: SparkSession, path: str, partition: str, schema: StructType) -> None:
    """Complete a replacement that an earlier run had written but not put in place."""
    if path_exists(spark, f"{_pending(path)}/_SUCCESS"):
        _put_in_place(spark, path, partition, schema)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, partition: str, schema: StructType) -> None:
    """Let ``rows`` take the place of all partitions that ``touched`` names; others stay as they are.

    ``rows`` may be computed from the table itself. A partition that is left
    without rows keeps one whose other columns are all null, as only partitions
    with rows are replaced; readers leave it out.
    """
    spark = rows.sparkSession
    names = [f.name for f in schema]
    empty = [F.col(f.name) if f.name == partition else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    rows.select(*names).unionByName(touched.select(partition).distinct().select(*empty)).write.mode("overwrite").parquet(_pending(path))
    _put_in_place(spark, path, partition, schema)
