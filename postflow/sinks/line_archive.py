"""The line archive as a table that can be repaired and erased from.

Rows are partitioned by the run file their line belongs to, so that a change
rewrites only the run files it touches. Lines are kept byte for byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from postflow.schemas import ARCHIVE_SCHEMA
from postflow.sinks.partitions import finish_replacing, replace_partitions
from postflow.workspace import path_exists, reliable_checkpoint

# ``is_line`` tells lines from the row that stands for an emptied run file.
_STORED_SCHEMA = StructType([StructField("value", StringType()), StructField("is_line", BooleanType()), StructField("run_file", StringType())])


class LineArchive:
    """Archive table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """All lines as ``(value, run_file)``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path).where("is_line").select("value", "run_file")

    def _write(self, lines: DataFrame, mode: str) -> None:
        rows = lines.select("value", F.lit(True).alias("is_line"), "run_file").hint("rebalance", "run_file")
        rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("run_file").parquet(self.path)

    def seed(self, lines: DataFrame) -> None:
        """Write the first lines; an archive that was written stays as it is.

        If an earlier seeding did not end, its run files are written again.
        """
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            self._write(lines, "overwrite")

    def append(self, lines: DataFrame) -> None:
        """Add lines ``(value, run_file)``; existing files stay as they are."""
        self._write(lines, "append")

    def add_missing(self, values: DataFrame, run_file: str | None = None) -> None:
        """Append the ``value`` strings that the archive holds less often, as often as is missing.

        The archive then has each value at least as often as ``values``, so that a
        second run adds nothing, also after one that died half-way. Archived
        lines are shuffled as digests, not as texts. The new lines go to the run file ``run_file``.
        """
        key = F.unhex(F.sha2("value", 256)).alias("digest")
        held = self.read().where("value is not null").groupBy(key).agg(F.count("*").alias("held"))
        wanted = values.where("value is not null").groupBy("value").agg(F.count("*").alias("wanted")).withColumn("digest", key)
        short = (F.col("wanted") - F.coalesce("held", F.lit(0))).cast("int")
        missing = wanted.join(held, "digest", "left").withColumn("short", short).where("short > 0")
        name = F.lit(run_file or f"archive/repair-{uuid.uuid4().hex}")
        copies = F.explode(F.array_repeat("value", F.col("short"))).alias("value")
        # The archive is read while it is written to, so the lines are fixed first.
        self.append(reliable_checkpoint(missing.select(copies, name.alias("run_file"))))

    def finish(self) -> None:
        """Complete an erasure that a crash interrupted."""
        finish_replacing(self.spark, self.path, "run_file", _STORED_SCHEMA)

    def erase(self, is_gone) -> None:
        """Remove lines for good.

        ``is_gone`` takes the lines and returns them with a boolean column
        ``gone``. Only run files with such a line are rewritten.
        """
        self.finish()
        touched = reliable_checkpoint(is_gone(self.read()).where("gone").select("run_file").distinct())
        files = self.read().join(touched, "run_file", "left_semi")
        kept = is_gone(files).where("not gone").select("value", F.lit(True).alias("is_line"), "run_file")
        replace_partitions(kept, touched, self.path, "run_file", _STORED_SCHEMA)
