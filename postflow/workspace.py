"""Where jobs put the tables, archives and checkpoints they write.

Every job that writes takes an explicit output folder. Query helpers that need
a scratch folder of their own take a fresh sub-folder of the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a temporary folder, registered as its checkpoint
folder, so that a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their outputs and checkpoints on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store ``path`` names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(at)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, lineage cut.

    A reliable checkpoint writes its files in a second job after the one that
    computes the rows; the rows are persisted in between so that the work
    producing them runs once. The cache is released once the files exist.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
