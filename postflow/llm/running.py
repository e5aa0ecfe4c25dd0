"""Positions in ordered groups of any size, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that what follows doesn't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(df: DataFrame, group: str, *order: str, size: str | None = None) -> DataFrame:
    """``df`` with ``start``, ``whole`` and ``part``: where each row lies in its group.

    ``start`` is the number of rows before it in ``order``, or the sum of their
    ``size``; ``whole`` is that of the whole group. Null is a group. Rows are dealt out by range, and ``part``
    names a row's range: no task holds more of a group than one range of it.
    Rows equal in ``group`` and ``order`` come in any order.
    """
    ranged = df.withColumn("_size", (F.col(size) if size else F.lit(1)).cast("long")).repartitionByRange(group, *order)
    rows = written(ranged.withColumn("part", F.spark_partition_id()), "ranges")
    everything, earlier = (Window.unboundedPreceding, Window.unboundedFollowing), (Window.unboundedPreceding, -1)
    of_group = Window.partitionBy(group).orderBy("part")
    runs = rows.groupBy(group, "part").agg(F.sum("_size").alias("n"))
    runs = runs.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"),
        F.coalesce(F.sum("n").over(of_group.rowsBetween(*earlier)), F.lit(0)).alias("_before"),
        F.sum("n").over(of_group.rowsBetween(*everything)).alias("whole"),
    )
    within = F.sum("_size").over(Window.partitionBy(group, "part").orderBy(*order).rowsBetween(*earlier))
    placed = rows.withColumn("_within", F.coalesce(within, F.lit(0)))
    placed = placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    return placed.select(*df.columns, (F.col("_before") + F.col("_within")).alias("start"), "whole", "part")
