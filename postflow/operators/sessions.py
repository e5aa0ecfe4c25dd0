"""Sessionisation of each user's posts without a per-user partition.

A session is a maximal run of a user's posts with no gap above ``gap_s``
seconds; posts at equal times share a session. A plain window partitioned by
user would put a very active account's whole history into one task, so the
work is split by time instead:

1. Posts collapse to distinct (user, time) with a count.
2. A post starts a session when no earlier post of the user lies within
   ``gap_s`` before it. That earlier post, if any, lies in the same or the
   previous ``gap_s`` bucket, so a window over (user, bucket) plus the
   previous bucket's latest time decides it; a bucket holds at most
   ``gap_s`` distinct seconds of one user.
3. Each post's session start is the latest start at or before it: the
   running latest start within its (user, day), or else the latest start of
   the user's earlier days, carried over a table of one row per active
   (user, day).
4. Sessions are a grouped aggregate on (user, session start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_DAY = 86400


def sessions(posts: DataFrame, user_col: str, ts_col: str, gap_s: int = 1800) -> DataFrame:
    """``(user, session_start, session_end, n_posts)`` for posts ``(user, ts)``."""
    secs = posts.select(
        F.col(user_col).alias("u"), F.unix_seconds(F.col(ts_col)).alias("t")
    ).where(F.col("u").isNotNull() & F.col("t").isNotNull())
    times = secs.groupBy("u", "t").agg(F.count(F.lit(1)).alias("c"))
    times = times.withColumn("b", F.floor(F.col("t") / gap_s))

    latest = times.groupBy("u", "b").agg(F.max("t").alias("prev_bucket_max"))
    latest = latest.withColumn("b", F.col("b") + 1)
    in_bucket = Window.partitionBy("u", "b").orderBy("t")
    flagged = times.withColumn("prev", F.lag("t").over(in_bucket)).join(latest, ["u", "b"], "left")
    prev = F.coalesce(F.col("prev"), F.col("prev_bucket_max"))
    flagged = flagged.select(
        "u", "t", "c", (prev.isNull() | ((F.col("t") - prev) > gap_s)).alias("is_start")
    ).withColumn("d", F.floor(F.col("t") / _DAY))

    start_t = F.when(F.col("is_start"), F.col("t"))
    in_day = Window.partitionBy("u", "d").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("local_start", F.max(start_t).over(in_day))

    day_last = flagged.groupBy("u", "d").agg(F.max(start_t).alias("day_start"))
    earlier = Window.partitionBy("u").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    carried = day_last.select("u", "d", F.max("day_start").over(earlier).alias("carry_start"))

    assigned = local.join(carried, ["u", "d"], "left").select(
        "u", "t", "c", F.coalesce("local_start", "carry_start").alias("s")
    )
    return assigned.groupBy("u", "s").agg(
        F.max("t").alias("e"), F.sum("c").alias("n")
    ).select(
        F.col("u").alias(user_col),
        F.timestamp_seconds("s").alias("session_start"),
        F.timestamp_seconds("e").alias("session_end"),
        F.col("n").cast("bigint").alias("n_posts"),
    )
