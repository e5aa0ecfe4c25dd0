"""Hashtag aggregates over store summaries (one row per post id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.timefmt import parse_created, utc_date, utc_hour


def tag_list(hashtags: Column) -> Column:
    """The tag strings of a ``hashtags`` array of ``struct(hashtag)``."""
    return F.transform(hashtags, lambda h: h["hashtag"])


def distinct_tags(summaries: DataFrame, *keep: str) -> DataFrame:
    """One row per (summary, distinct tag): the kept columns and ``hashtag``."""
    return summaries.select(*keep, F.explode(F.array_distinct(tag_list(F.col("hashtags")))).alias("hashtag"))


def with_created_ts(summaries: DataFrame) -> DataFrame:
    """Summaries whose ``created`` reads as a time, with ``created_ts`` added."""
    return summaries.withColumn("created_ts", parse_created(F.col("created"))).where(
        F.col("created_ts").isNotNull()
    )


def hashtag_counts(summaries: DataFrame) -> DataFrame:
    """Per tag: uses (repeats counted) and posts containing it."""
    tags = tag_list(F.col("hashtags"))
    per_post = summaries.select(
        F.explode(
            F.transform(
                F.array_distinct(tags),
                lambda t: F.struct(
                    t.alias("hashtag"), F.size(F.filter(tags, lambda x: x.eqNullSafe(t))).alias("n")
                ),
            )
        ).alias("e")
    )
    return per_post.groupBy(F.col("e.hashtag").alias("hashtag")).agg(
        F.sum("e.n").cast("bigint").alias("n_uses"), F.count(F.lit(1)).alias("n_posts")
    )


def hourly_counts(summaries: DataFrame) -> DataFrame:
    timed = with_created_ts(summaries).withColumn("hour", utc_hour(F.col("created_ts")))
    return (
        distinct_tags(timed, "hour")
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def daily_counts(summaries: DataFrame) -> DataFrame:
    timed = with_created_ts(summaries).withColumn("day", utc_date(F.col("created_ts")))
    return (
        distinct_tags(timed, "day").groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    )


def top_per_day(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags with the most posts on each UTC day, ties by tag.

    The rank filter lets Spark keep only the top ``k`` of each day before the
    window's shuffle (window group limit), so a day's full tag list is never
    sorted in one task.
    """
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("hashtag").asc())
    return (
        daily_counts(summaries)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")
    )


def first_seen(summaries: DataFrame) -> DataFrame:
    timed = with_created_ts(summaries)
    return (
        distinct_tags(timed, "created_ts", "_id")
        .groupBy("hashtag")
        .agg(F.min(F.struct("created_ts", "_id")).alias("f"), F.count(F.lit(1)).alias("n_posts"))
        .select("hashtag", F.col("f.created_ts").alias("first_ts"), F.col("f._id").alias("first_id"), "n_posts")
    )


def daily_growth(summaries: DataFrame) -> DataFrame:
    """Per (tag, day): posts, the previous calendar day's posts and their ratio.

    The lag runs over the daily counts, where a tag has at most one row per
    day, so a window partition is bounded by the number of days, not by how
    many posts use the tag.
    """
    daily = daily_counts(summaries)
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_count = F.lag("n_posts").over(w)
    prev_n = F.when(prev_day == F.date_sub(F.col("day"), 1), prev_count).otherwise(F.lit(0)).cast("bigint")
    with_prev = daily.select("hashtag", "day", "n_posts", prev_n.alias("prev_n"))
    return with_prev.select(
        "hashtag",
        "day",
        "n_posts",
        "prev_n",
        F.when(F.col("prev_n") > 0, F.col("n_posts") / F.col("prev_n")).alias("growth"),
    )


def cooccurrence(summaries: DataFrame) -> DataFrame:
    """Unordered pairs of different tags sharing a post, with post counts."""
    tags = F.array_sort(F.array_distinct(tag_list(F.col("hashtags"))))
    n = F.size(tags)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.transform(
                F.slice(tags, i + 2, n),
                lambda b: F.struct(F.element_at(tags, i + 1).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    with_pairs = summaries.select(F.when(n >= 2, pairs).alias("pairs")).where(F.col("pairs").isNotNull())
    return (
        with_pairs.select(F.explode("pairs").alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def location_counts(summaries: DataFrame) -> DataFrame:
    return (
        distinct_tags(summaries, "location")
        .groupBy("location", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def user_activity(summaries: DataFrame) -> DataFrame:
    """Per user: posts, tag uses, distinct tags and most used tag (ties by tag).

    One pass: tags are exploded with their position, counted per (user, tag)
    (a post is counted at its first tag), then rolled up per user. Both
    aggregations are partial on the map side, so a very active user is never
    gathered in one task. A null user name is a group of its own.
    """
    exploded = summaries.select(
        "user_name", F.posexplode_outer(tag_list(F.col("hashtags"))).alias("pos", "hashtag")
    )
    per_tag = exploded.groupBy("user_name", "hashtag").agg(
        F.count("hashtag").alias("n"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("firsts"),
    )
    top = F.min(F.when(F.col("hashtag").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("hashtag"))))
    return per_tag.groupBy("user_name").agg(
        F.sum("firsts").cast("bigint").alias("n_posts"),
        F.sum("n").cast("bigint").alias("n_tag_uses"),
        F.count("hashtag").alias("n_distinct_tags"),
        top["hashtag"].alias("top_tag"),
    )


def approx_users_per_tag(summaries: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per tag (HyperLogLog++, relative error ``rsd``)."""
    return (
        distinct_tags(summaries, "user_name")
        .groupBy("hashtag")
        .agg(F.approx_count_distinct("user_name", rsd).cast("double").alias("n_users_est"))
    )


def heavy_hitters(summaries: DataFrame, support: float = 0.0075) -> DataFrame:
    """Tags whose share of all tag uses is at least ``support``.

    Counts are exact: per-tag counting with map-side partial aggregation
    shuffles one row per tag and task, which is cheaper than a sketch that
    would still need a second pass to bound its error. The total comes from
    a scalar subquery over the same counts.
    """
    counts = (
        summaries.select(F.explode(tag_list(F.col("hashtags"))).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select(
        "hashtag", F.col("n").cast("double").alias("est_uses")
    )


def trend_zscores(summaries: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per (tag, hour with posts): the count's z-score against the trailing hours.

    The baseline is the ``window_hours`` hours before, hours without posts
    counting as zero; ``z`` is null when the baseline does not vary. The
    window runs over hourly counts, so a partition holds at most one row per
    hour of the tag's history, whatever the tag's volume.
    """
    hourly = hourly_counts(summaries).withColumn("t", F.unix_seconds("hour"))
    w = Window.partitionBy("hashtag").orderBy("t").rangeBetween(-3600 * window_hours, -3600)
    total = F.coalesce(F.sum("n_posts").over(w), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n_posts") * F.col("n_posts")).over(w), F.lit(0))
    with_base = hourly.select(
        "hashtag",
        "hour",
        "n_posts",
        (total / window_hours).alias("mean"),
        (squares / window_hours).alias("mean_sq"),
    )
    std = F.sqrt(F.greatest(F.col("mean_sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return with_base.select(
        "hashtag",
        "hour",
        "n_posts",
        F.col("mean").alias("baseline_mean"),
        std.alias("baseline_std"),
        F.when(std > 0, (F.col("n_posts") - F.col("mean")) / std).alias("z"),
    )
