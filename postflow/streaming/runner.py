"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.sources.topic import folder_stream, stream_path
from postflow.workspace import table_path

# Micro-batch interval of the long-running jobs.
PROCESSING_TIME = "1 second"


def with_trigger(writer: DataStreamWriter, available_now: bool = False) -> DataStreamWriter:
    """One-second processing-time micro-batches, or a run over what is available."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=PROCESSING_TIME)


def drain(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input, then stop it."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def stored_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Any stored table ``<data_dir>/<name>.parquet`` read as a stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(data_dir, name)))


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table of messages ``<data_dir>/<name>.parquet`` read as a stream."""
    return folder_stream(spark, table_path(data_dir, name), max_files_per_trigger=max_files_per_trigger)
