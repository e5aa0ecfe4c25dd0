"""Hashtag analytics over the merged summary store.

The merged store is the stored summaries plus one summary for each new
tagged post id on the topic (see ``summary_jobs.merged_summaries``); every
report here reads it, one row per post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.timefmt import created_ts_sql
from postflow.operators import graph
from postflow.operators import tags as tag_ops
from postflow.plans.summary_jobs import MERGED_STORE_CTES, merged_store
from postflow.workspace import reliable_checkpoint


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and posts per hashtag."""
    return tag_ops.hashtag_counts(merged_store(spark, data_dir))


def hashtag_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag and UTC creation hour."""
    return tag_ops.hourly_counts(merged_store(spark, data_dir))


def top_hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hashtags with the most posts on each UTC day."""
    return tag_ops.top_per_day(merged_store(spark, data_dir), 10)


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time and post of every hashtag."""
    return tag_ops.first_seen(merged_store(spark, data_dir))


def hashtag_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts per hashtag beside the day before."""
    return tag_ops.daily_growth(merged_store(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different hashtags sharing a post."""
    return tag_ops.cooccurrence(merged_store(spark, data_dir))


def _tag_graph(spark: SparkSession, data_dir: str):
    """Vertices and weighted edges of the tag graph, materialised once.

    The iterative algorithms read them in every round; checkpointing them
    keeps the merge of the store from being recomputed by each round's job.
    """
    store = merged_store(spark, data_dir)
    vertices = tag_ops.distinct_tags(store).select(F.col("hashtag").alias("vertex")).distinct()
    edges = tag_ops.cooccurrence(store)
    return reliable_checkpoint(vertices), reliable_checkpoint(edges)


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-occurrence graph, named by their least tag."""
    vertices, edges = _tag_graph(spark, data_dir)
    cc = graph.connected_components(vertices, edges)
    return cc.select(F.col("vertex").alias("hashtag"), "component")


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of hashtags over the co-occurrence graph."""
    vertices, edges = _tag_graph(spark, data_dir)
    pr = graph.weighted_pagerank(vertices, edges)
    return pr.select(F.col("vertex").alias("hashtag"), "rank")


def location_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per stored location and hashtag."""
    return tag_ops.location_counts(merged_store(spark, data_dir))


def user_hashtag_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: posts, tag uses, distinct tags and favourite tag."""
    return tag_ops.user_activity(merged_store(spark, data_dir))


def hashtag_trend_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hashtag counts scored against the tag's trailing 24 hours."""
    return tag_ops.trend_zscores(merged_store(spark, data_dir), 24)


def approx_distinct_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hashtag."""
    return tag_ops.approx_users_per_tag(merged_store(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter hashtags: every tag with at least 1% of all uses."""
    return tag_ops.heavy_hitters(merged_store(spark, data_dir))


# DuckDB statements of the same results, for tests; ``store`` is the merged store.
_TIMED = f"""WITH {MERGED_STORE_CTES},
timed AS (SELECT *, {created_ts_sql('created')} AS ts FROM store),
dtags AS (SELECT _id, ts, location, unnest(list_distinct(list_transform(hashtags, lambda h: h.hashtag))) AS hashtag
          FROM timed)"""

HASHTAG_COUNTS_SQL = f"""WITH {MERGED_STORE_CTES},
u AS (SELECT _id, unnest(list_transform(hashtags, lambda h: h.hashtag)) AS hashtag FROM store)
SELECT hashtag, count(*) AS n_uses, count(DISTINCT _id) AS n_posts FROM u GROUP BY hashtag"""

HASHTAG_HOURLY_COUNTS_SQL = f"""{_TIMED}
SELECT date_trunc('hour', ts) AT TIME ZONE 'UTC' AS hour, hashtag, count(*) AS n_posts
FROM dtags WHERE ts IS NOT NULL GROUP BY 1, 2"""

_DAILY = f"""{_TIMED},
daily AS (SELECT CAST(ts AS DATE) AS day, hashtag, count(*) AS n_posts
          FROM dtags WHERE ts IS NOT NULL GROUP BY 1, 2)"""

TOP_HASHTAGS_PER_DAY_SQL = f"""{_DAILY},
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank,
             hashtag, n_posts FROM daily)
SELECT * FROM r WHERE rank <= 10"""

HASHTAG_FIRST_SEEN_SQL = f"""{_TIMED}
SELECT hashtag, min(ts) AT TIME ZONE 'UTC' AS first_ts, arg_min(_id, (ts, _id)) AS first_id, count(*) AS n_posts
FROM dtags WHERE ts IS NOT NULL GROUP BY hashtag"""

HASHTAG_DAILY_GROWTH_SQL = f"""{_DAILY}
SELECT d.hashtag, d.day, d.n_posts, coalesce(p.n_posts, 0) AS prev_n,
       CASE WHEN coalesce(p.n_posts, 0) > 0 THEN d.n_posts / p.n_posts END AS growth
FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.day = d.day - 1"""

HASHTAG_COOCCURRENCE_SQL = f"""{_TIMED}
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_posts
FROM dtags a JOIN dtags b ON a._id = b._id AND a.hashtag < b.hashtag GROUP BY 1, 2"""

LOCATION_HASHTAG_COUNTS_SQL = f"""{_TIMED}
SELECT location, hashtag, count(*) AS n_posts FROM dtags GROUP BY 1, 2"""

USER_HASHTAG_ACTIVITY_SQL = f"""WITH {MERGED_STORE_CTES},
p AS (SELECT user_name, count(*) AS n_posts, CAST(sum(len(hashtags)) AS BIGINT) AS n_tag_uses
      FROM store GROUP BY user_name),
u AS (SELECT user_name, unnest(list_transform(hashtags, lambda h: h.hashtag)) AS hashtag FROM store),
c AS (SELECT user_name, hashtag, count(*) AS n FROM u GROUP BY 1, 2),
t AS (SELECT user_name, count(*) AS n_distinct_tags, arg_min(hashtag, (-n, hashtag)) AS top_tag
      FROM c GROUP BY user_name)
SELECT p.user_name, p.n_posts, p.n_tag_uses, coalesce(t.n_distinct_tags, 0) AS n_distinct_tags, t.top_tag
FROM p LEFT JOIN t ON p.user_name IS NOT DISTINCT FROM t.user_name"""

HASHTAG_TREND_ZSCORE_SQL = f"""{_TIMED},
h AS (SELECT hashtag, date_trunc('hour', ts) AS hour, count(*) AS n_posts
      FROM dtags WHERE ts IS NOT NULL GROUP BY 1, 2),
b AS (SELECT hashtag, hour, n_posts,
             coalesce(sum(n_posts) OVER w, 0) / 24 AS baseline_mean,
             coalesce(sum(n_posts * n_posts) OVER w, 0) / 24 AS mean_sq
      FROM h WINDOW w AS (PARTITION BY hashtag ORDER BY hour
                          RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)),
s AS (SELECT *, sqrt(greatest(mean_sq - baseline_mean * baseline_mean, 0.0)) AS baseline_std FROM b)
SELECT hashtag, hour AT TIME ZONE 'UTC' AS hour, n_posts, baseline_mean, baseline_std,
       CASE WHEN baseline_std > 0 THEN (n_posts - baseline_mean) / baseline_std END AS z
FROM s"""
