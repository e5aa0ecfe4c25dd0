"""Streaming analytics over the post topic: dedup, windows, sentiment, preview.

Windowed counts keep every window open (no row is dropped as late); each
micro-batch emits the windows it changed (update mode), and readers take the
latest row of each window. The watermarked variant
instead emits each window once, when the watermark passes its end, and keeps
no state for closed windows. Jobs that reuse batch logic per micro-batch
(``foreachBatch``) write each batch into its own partition, replacing it on a
replay, so their output is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.messages import decoded_messages_sql, parse_json_document
from postflow.functions.text import hashtag_list
from postflow.operators import messages as msg
from postflow.operators import pipeline
from postflow.plans.language_jobs import language_model
from postflow.plans.sentiment_jobs import word_lists
from postflow.schemas import POST_FIELDS
from postflow.sources import tables
from postflow.streaming.runner import drain, table_stream, with_trigger
from postflow.workspace import fresh_dir, path_exists

TOPIC = tables.TOPIC_MESSAGES


def _tag_uses(messages: DataFrame) -> DataFrame:
    posts = msg.valid_messages(messages)
    return posts.select("timestamp", F.explode(hashtag_list(F.col("text"))).alias("hashtag"))


def _updates_to_table(agg: DataFrame, keys: list[str], root: str) -> DataFrame:
    """Run a windowed streaming aggregate to the end and return its latest rows.

    The aggregate runs in update mode, so a micro-batch emits only windows
    whose counts changed, with their current totals. Each batch is written to a
    folder of its own, which a replay replaces; nothing written before is
    touched, so a crash at any point loses no window. Reading takes each key's
    row from its latest batch.
    """
    spark = agg.sparkSession
    out = f"{root}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = with_trigger(
        agg.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/_checkpoint")
    ).start()
    drain(q)
    if not path_exists(spark, out):
        return spark.createDataFrame([], agg.schema)
    values = F.struct(*[c for c in agg.columns if c not in keys])
    return spark.read.parquet(out).groupBy(*keys).agg(F.max_by(values, F.col("batch")).alias("_v")).select(*keys, "_v.*")


def hashtag_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per one-hour window of broker time."""
    uses = _tag_uses(table_stream(spark, data_dir, TOPIC))
    agg = uses.groupBy(F.window("timestamp", "1 hour"), "hashtag").agg(
        F.count(F.lit(1)).alias("n_uses")
    )
    result = _updates_to_table(agg, ["window", "hashtag"], fresh_dir(spark, "tag-tumbling"))
    return result.select(F.col("window.start").alias("window_start"), "hashtag", "n_uses")


def hashtag_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per one-hour window starting every fifteen minutes."""
    uses = _tag_uses(table_stream(spark, data_dir, TOPIC))
    agg = uses.groupBy(F.window("timestamp", "1 hour", "15 minutes"), "hashtag").agg(
        F.count(F.lit(1)).alias("n_uses")
    )
    result = _updates_to_table(agg, ["window", "hashtag"], fresh_dir(spark, "tag-sliding"))
    return result.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "hashtag",
        "n_uses",
    )


def approx_distinct_posts_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct post ids per one-hour window of broker time."""
    posts = msg.valid_messages(table_stream(spark, data_dir, TOPIC))
    agg = posts.groupBy(F.window("timestamp", "1 hour")).agg(
        F.approx_count_distinct("id", rsd).alias("n")
    )
    result = _updates_to_table(agg, ["window"], fresh_dir(spark, "posts-hourly"))
    return result.select(
        F.col("window.start").alias("window_start"), F.col("n").cast("double").alias("n_ids_est")
    )


def hashtag_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hashtag counts emitted once per window, after a ten-minute watermark."""
    root = fresh_dir(spark, "tag-watermarked")
    uses = _tag_uses(table_stream(spark, data_dir, TOPIC).withWatermark("timestamp", "10 minutes"))
    agg = uses.groupBy(F.window("timestamp", "1 hour"), "hashtag").agg(
        F.count(F.lit(1)).alias("n_uses")
    )
    q = with_trigger(
        agg.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "hashtag",
            "n_uses",
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
    ).start(f"{root}/windows")
    drain(q)
    return spark.read.parquet(f"{root}/windows")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic posts with repeated ids dropped; each id is emitted once."""
    root = fresh_dir(spark, "dedup")
    posts = msg.valid_messages(table_stream(spark, data_dir, TOPIC)).select(*POST_FIELDS)
    q = with_trigger(
        posts.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
    ).start(f"{root}/posts")
    drain(q)
    return spark.read.parquet(f"{root}/posts")


def _per_batch_table(stream: DataFrame, transform, root: str) -> DataFrame:
    """Apply a batch transform to every micro-batch; one partition per batch."""
    out = f"{root}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (
                transform(batch)
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(out)
            )
        finally:
            batch.unpersist()

    q = with_trigger(
        stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    ).start()
    drain(q)
    return stream.sparkSession.read.parquet(out)


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch layer's labelling applied to the topic as it streams in.

    Word lists are validated and language profiles fitted before the stream
    starts; each micro-batch is labelled with the batch-layer chain.
    """
    lists = word_lists(spark, data_dir)
    model = language_model(spark, data_dir)

    def label(batch: DataFrame) -> DataFrame:
        posts = msg.valid_messages(batch)
        return pipeline.label_lines(
            posts, lists, model, keep=("partition", "offset"), key_cols=["partition", "offset"]
        )

    result = _per_batch_table(table_stream(spark, data_dir, TOPIC), label, fresh_dir(spark, "topic-sentiment"))
    return result.select("partition", "offset", "id", "text", "sentiment")


def reencoded(messages: DataFrame) -> DataFrame:
    """Messages whose value parses as JSON, written back compactly."""
    doc = parse_json_document(F.col("value"))
    return (
        messages.select("partition", "offset", doc.alias("_doc"))
        .where(F.col("_doc").isNotNull())
        .select("partition", "offset", F.to_json("_doc").alias("value"))
    )


def start_console_preview(messages: DataFrame, checkpoint: str, n: int = 10):
    """Print up to ``n`` re-encoded messages of every one-second micro-batch."""
    return with_trigger(
        reencoded(messages)
        .select("value")
        .writeStream.format("console")
        .option("numRows", str(n))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    ).start()


def preview_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` re-encoded messages of every micro-batch, as a preview.

    The captured form of ``start_console_preview``: each micro-batch's sample
    is kept in its own partition so that it can be read back.
    """

    def sample(batch: DataFrame) -> DataFrame:
        return reencoded(batch).limit(n)

    result = _per_batch_table(table_stream(spark, data_dir, TOPIC), sample, fresh_dir(spark, "preview"))
    return result.select("batch_id", "partition", "offset", "value")


# DuckDB statements of the final stream results, for tests.
_TAG_USES_SQL = f"""WITH dec AS ({decoded_messages_sql('topic_messages')}),
tagged AS (SELECT "timestamp",
                  CASE WHEN len(string_split(rtrim(text, ' '), ' ')) >= 2
                       THEN list_transform(list_filter(string_split(rtrim(text, ' '), ' '),
                                                       lambda x: starts_with(x, '#')), lambda x: substr(x, 2))
                       ELSE [] END AS tags
           FROM dec WHERE reason IS NULL),
uses AS (SELECT "timestamp", unnest(tags) AS hashtag FROM tagged)"""

HASHTAG_TUMBLING_WINDOWS_SQL = f"""{_TAG_USES_SQL}
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, hashtag, count(*) AS n_uses
FROM uses GROUP BY 1, 2"""

HASHTAG_SLIDING_WINDOWS_SQL = f"""{_TAG_USES_SQL},
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") - k * INTERVAL 15 MINUTE AS window_start, hashtag
      FROM uses, range(4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS n_uses
FROM w GROUP BY 1, 2, 3"""
