"""The speed layer: archive the raw topic and keep the hashtag summary store.

Three streaming queries share one message source, each with its own
checkpoint:

* the archive appends every non-null message value verbatim as a text line,
  before any parsing (streaming file sink: exactly once, no size limit);
* the rejects quarantine invalid messages with a reason (file sink);
* the summaries merge each micro-batch's valid tagged posts into the keyed
  store. The merge skips ids already stored, so a replayed micro-batch adds
  nothing, and stored rows are never rewritten.

Invalid messages never stop a query: they are rows of the rejects output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators import messages as msg
from postflow.plans.summary_jobs import MESSAGE_ORDER, topic_summaries
from postflow.sinks.archive import archive_stream_writer
from postflow.sinks.summary_store import SummaryStore
from postflow.streaming.runner import with_trigger


@dataclass(frozen=True)
class SpeedLayerPaths:
    """Output and checkpoint folders of the speed layer under one root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def store(self) -> str:
        return f"{self.root}/summaries"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_speed_layer(
    spark: SparkSession,
    messages: DataFrame,
    paths: SpeedLayerPaths,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the archive, rejects and summary queries on a message stream."""
    archive_q = with_trigger(
        archive_stream_writer(messages, paths.checkpoint("archive")), available_now
    ).start(paths.archive)

    rejects_q = with_trigger(
        msg.reject_invalid(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("rejects"))
        .outputMode("append"),
        available_now,
    ).start(paths.rejects)

    store = SummaryStore(spark, paths.store)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.merge(topic_summaries(batch), MESSAGE_ORDER)
        finally:
            batch.unpersist()

    summary_q = with_trigger(
        messages.writeStream.foreachBatch(merge_batch).option(
            "checkpointLocation", paths.checkpoint("summaries")
        ),
        available_now,
    ).start()
    return [archive_q, rejects_q, summary_q]


def start_speed_layer_single_pass(
    spark: SparkSession,
    messages: DataFrame,
    paths: SpeedLayerPaths,
    available_now: bool = False,
) -> StreamingQuery:
    """The speed layer as one streaming query that reads each message once.

    Each micro-batch is persisted and written three ways: its non-null values
    as text lines and its rejects, each into the batch's own ``batch_id``
    partition (dynamic overwrite, so a replayed batch replaces rather than
    repeats its lines), and its summaries merged into the store. Compared
    with ``start_speed_layer`` this reads the topic once instead of three
    times, at the cost of coupling the three outputs to one query.
    """
    store = SummaryStore(spark, paths.store)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tag = F.lit(batch_id).alias("batch_id")
            (
                batch.where(F.col("value").isNotNull())
                .select("value", tag)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .text(paths.archive)
            )
            (
                msg.reject_invalid(batch)
                .select("*", tag)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(paths.rejects)
            )
            store.merge(topic_summaries(batch), MESSAGE_ORDER)
        finally:
            batch.unpersist()

    return with_trigger(
        messages.writeStream.foreachBatch(process).option(
            "checkpointLocation", paths.checkpoint("single_pass")
        ),
        available_now,
    ).start()
