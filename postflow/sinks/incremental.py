"""An append-by-file sentiment table with a log of processed archive files.

Rows are stored partitioned by the archive file (``run_file``) they came
from, and written with dynamic partition overwrite, so labelling a file again
replaces its rows instead of adding copies. A separate ``done`` table records
the files whose rows are complete; it is written only after the rows. The
table as readers see it holds only rows of recorded files, so a run that
fails before recording its files leaves the visible table as it was, and the
next run redoes those files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postflow.workspace import path_exists

_DONE_SCHEMA = StructType(
    [
        StructField("run_file", StringType()),
        StructField("run_id", StringType()),
        StructField("recorded_at_ms", LongType()),
    ]
)


class FileIncrementalTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/rows"
        self.done_path = f"{root}/done"

    def done_files(self) -> DataFrame:
        if not path_exists(self.spark, self.done_path):
            return self.spark.createDataFrame([], _DONE_SCHEMA).select("run_file")
        return self.spark.read.schema(_DONE_SCHEMA).parquet(self.done_path).select("run_file").distinct()

    def pending_files(self, archive: DataFrame) -> DataFrame:
        """Distinct run files of ``archive`` not recorded as done."""
        return archive.select("run_file").distinct().join(self.done_files(), "run_file", "left_anti")

    def write_rows(self, rows: DataFrame) -> None:
        """Replace the rows of every run file present in ``rows``."""
        (
            rows.repartition("run_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_file")
            .parquet(self.rows_path)
        )

    def record_done(self, files: DataFrame) -> None:
        """Record the ``run_file`` column of ``files``."""
        run_id, now = F.lit(uuid.uuid4().hex), F.lit(int(time.time() * 1000))
        files.select("run_file", run_id.alias("run_id"), now.alias("recorded_at_ms")).write.mode("append").parquet(self.done_path)

    def read(self) -> DataFrame:
        """Rows of the files recorded as done."""
        if not path_exists(self.spark, self.rows_path):
            return None
        rows = self.spark.read.parquet(self.rows_path)
        return rows.join(self.done_files(), "run_file", "left_semi")
