"""Writers of the raw line archive and of its rewritten forms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Target size of one compacted archive file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def archive_stream_writer(messages: DataFrame, checkpoint: str) -> DataStreamWriter:
    """Stream writer appending every non-null message value as one text line.

    The streaming file sink commits each micro-batch's files in its log
    atomically, so with the checkpoint a restart neither loses nor repeats a
    line, and there is no limit on the length of a line.
    """
    return (
        messages.select("value")
        .where(F.col("value").isNotNull())
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def compact(archive: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite an archive ``(value, run_file)`` into few large Parquet files.

    The file count is the archive's size over ``target_bytes``, but fewer than
    it has run files (one, if it has only one); rows are spread
    round-robin, so a run file holding a large share of lines cannot make one
    output file much larger than the rest. Lines keep their run file name.
    Returns the number of files asked for. The input is never touched.
    """
    size = F.sum(F.octet_length("value") + F.octet_length("run_file"))
    total, run_files = archive.select(size, F.count_distinct("run_file")).first()
    n_files = max(1, min(math.ceil((total or 0) / target_bytes), run_files - 1))
    archive.select("value", "run_file").repartition(n_files).write.mode("errorifexists").parquet(path)
    return n_files


def partition_by_day(archive_with_day: DataFrame, path: str) -> None:
    """Write an archive ``(value, run_file, day)`` as Parquet partitioned by day.

    Each task writes whole run files of a day, so that a day gets no more files
    than it has runs, and lines without a day are spread over their runs.
    """
    archive_with_day.select("value", "run_file", "day").repartition("day", "run_file").write.mode("errorifexists").partitionBy(
        "day"
    ).parquet(path)
