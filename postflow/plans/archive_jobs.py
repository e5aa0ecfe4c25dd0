"""Maintenance and monitoring jobs over the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from postflow.functions.messages import decode_messages, decoded_messages_sql
from postflow.functions.timefmt import created_ts_sql, parse_created, utc_date
from postflow.operators import archive as archive_ops
from postflow.sinks import archive as archive_sink
from postflow.sources import tables
from postflow.workspace import fresh_dir

_DAY_ARCHIVE_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("run_file", StringType()),
        StructField("day", DateType()),
    ]
)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line with the file it came from, unparsed."""
    return tables.archive_lines(spark, data_dir).select("value", "run_file")


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per post id, from the earliest written copy."""
    return archive_ops.dedupe_archive(tables.archive_lines(spark, data_dir))


def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid lines, distinct ids and bytes per archive file."""
    return archive_ops.archive_file_stats(tables.archive_lines(spark, data_dir))


def archive_compaction(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rewrite the archive into few large files and read the new archive back."""
    path = output or fresh_dir(spark, "archive-compacted")
    archive_sink.compact(tables.archive_lines(spark, data_dir), path)
    return spark.read.parquet(path).select("value")


def with_day(archive: DataFrame) -> DataFrame:
    """Archive lines with ``day``: the UTC creation date of valid posts, else null."""
    decoded = decode_messages(archive, "value")
    created = F.when(F.col("reject_reason").isNull(), F.col("created"))
    return decoded.select("value", "run_file", utc_date(parse_created(created)).alias("day"))


def archive_partition_by_day(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rewrite the archive partitioned by creation day and read it back."""
    path = output or fresh_dir(spark, "archive-by-day")
    archive_sink.partition_by_day(with_day(tables.archive_lines(spark, data_dir)), path)
    return spark.read.schema(_DAY_ARCHIVE_SCHEMA).parquet(path).select("value", "day")


def archive_topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that only the topic or only the archive has, compared as whole strings.

    Copies are counted before the shuffle, so that a value sent often is one row.
    ``id_on_other_side`` tells that the other side has the post with another value.
    """
    sides = {"topic": tables.topic_messages(spark, data_dir), "archive": tables.archive_lines(spark, data_dir)}
    values = [rows.where("value is not null").select("value", *[F.lit(int(side == s)).alias(s) for s in sides]) for side, rows in sides.items()]
    rows = values[0].unionByName(values[1])
    lone = rows.groupBy("value").agg(F.sum("topic").alias("topic"), F.sum("archive").alias("archive")).where("topic = 0 or archive = 0")
    lone = decode_messages(lone)
    lone = lone.withColumn("id", F.when(F.col("reject_reason").isNull(), F.col("id")))
    posts = decode_messages(rows).where("reject_reason is null").groupBy("id").agg(F.max("topic").alias("in_topic"), F.max("archive").alias("in_archive"))
    # There are about as many posts as lines: too many to send to every machine, however small the files are.
    joined = lone.select("value", "topic", "archive", "id").join(posts.withColumnRenamed("id", "_id").hint("merge"), F.col("id") == F.col("_id"), "left")
    other = F.when(F.col("topic") > 0, F.col("in_archive")).otherwise(F.col("in_topic"))
    return joined.select(
        "value", F.when(F.col("topic") > 0, "topic").otherwise("archive").alias("side"), (F.col("topic") + F.col("archive")).alias("n_rows"),
        "id", (F.coalesce(other, F.lit(0)) > 0).alias("id_on_other_side"),
    )


# DuckDB statements of the same results, for tests.
_DECODED = f"WITH dec AS ({decoded_messages_sql('archive_lines')})"

ARCHIVE_SCAN_SQL = "SELECT value, run_file FROM archive_lines"

ARCHIVE_COMPACTION_SQL = "SELECT value FROM archive_lines"

DEDUPE_ARCHIVE_SQL = f"""{_DECODED},
v AS (SELECT *, try_cast(regexp_extract(run_file, '\\+([0-9]+)[^/+]*$', 1) AS DECIMAL(38, 0)) AS run
      FROM dec WHERE reason IS NULL)
SELECT id, arg_min(value, (run, value)) AS value, arg_min(run_file, (run, value)) AS run_file,
       count(*) AS n_lines
FROM v GROUP BY id"""

ARCHIVE_FILE_STATS_SQL = f"""{_DECODED}
SELECT run_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(DISTINCT id) FILTER (WHERE reason IS NULL) AS n_ids,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS n_bytes
FROM dec GROUP BY run_file"""

ARCHIVE_PARTITION_BY_DAY_SQL = f"""{_DECODED}
SELECT value, CAST({created_ts_sql("CASE WHEN reason IS NULL THEN created END")} AS DATE) AS day FROM dec"""


ARCHIVE_TOPIC_COVERAGE_SQL = f"""WITH t AS ({decoded_messages_sql('topic_messages')}), a AS ({decoded_messages_sql('archive_lines')}),
lone AS (
  SELECT value, 'topic' AS side, count(*) AS n_rows, min(id) AS id FROM t
  WHERE value IS NOT NULL AND value NOT IN (SELECT value FROM archive_lines WHERE value IS NOT NULL) GROUP BY value
  UNION ALL
  SELECT value, 'archive' AS side, count(*) AS n_rows, min(id) AS id FROM a
  WHERE value IS NOT NULL AND value NOT IN (SELECT value FROM topic_messages WHERE value IS NOT NULL) GROUP BY value)
SELECT value, side, n_rows, id,
       coalesce(CASE side WHEN 'topic' THEN id IN (SELECT id FROM a WHERE id IS NOT NULL)
                          ELSE id IN (SELECT id FROM t WHERE id IS NOT NULL) END, false) AS id_on_other_side
FROM lone"""
