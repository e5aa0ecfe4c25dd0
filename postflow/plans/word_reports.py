"""Reports on the words of posts: what tags are about, who mentions whom, search, and word-list upkeep."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import clean_text, hashtag_list, words
from postflow.operators import messages as msg
from postflow.operators import pipeline
from postflow.operators.archive import dedupe_archive, valid_archive_lines
from postflow.operators.sentiment import label_expr, score_with
from postflow.plans.language_jobs import language_model
from postflow.plans.sentiment_jobs import sentiment_all_labels, word_lists
from postflow.sources import tables
from postflow.sources.lexicons import WordLists, load_word_lists
from postflow.workspace import reliable_checkpoint

HANDLE = "@([A-Za-z0-9_]+)"
SEARCH_PHRASES = ("late train", "new music festival", "coffee")


def _best(df: DataFrame, group: str, most: int, *order) -> DataFrame:
    """The first ``most`` rows of each group, numbered by ``rank``; each task passes on no more than that."""
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= most)


def hashtag_keywords(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The ten words most characteristic of the posts that carry each hashtag.

    A word scores the share of the tag's posts that have it, times the
    logarithm of how rare it is among all posts.
    """
    posts = msg.distinct_posts(tables.topic_messages(spark, data_dir)).select("id", "text")
    shown = F.filter(F.split("text", " ", -1), lambda t: ~(t.startswith("#") | t.startswith("@") | F.lower(t).startswith("http")))
    terms = F.array_distinct(words(clean_text(F.array_join(shown, " "))))
    posts = reliable_checkpoint(posts.select(F.array_distinct(hashtag_list(F.col("text"))).alias("tags"), terms.alias("terms")))
    stops = tables.stop_words(spark, data_dir).where("word is not null").select("word").distinct()
    total = posts.count()
    with_word = posts.select(F.explode("terms").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    with_tag = posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("t"))
    both = posts.where(F.size("tags") > 0).select("tags", F.explode("terms").alias("word")).select(F.explode("tags").alias("hashtag"), "word")
    counts = both.groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("n_posts")).join(stops, "word", "left_anti")
    score = F.round(F.col("n_posts") / F.col("t") * F.log(F.lit(total) / F.col("d")), 9)
    scored = counts.join(with_word, "word").join(with_tag, "hashtag").withColumn("score", score)
    return _best(scored, "hashtag", most, F.desc("score"), "word").select("hashtag", "rank", "word", "n_posts", "score")


def mention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who mentions and retweets whom: posts per user and mentioned handle."""
    posts = msg.distinct_posts(tables.topic_messages(spark, data_dir)).where("user_name is not null")
    found = F.regexp_extract_all("text", F.lit(f"(?<![A-Za-z0-9_]){HANDLE}"), F.lit(1))
    handles = F.array_distinct(F.transform(found, F.lower))
    retweeted = F.lower(F.regexp_extract("text", f"^RT {HANDLE}", 1))
    each = posts.select("user_name", retweeted.alias("retweeted"), F.explode(handles).alias("handle"))
    return each.groupBy("user_name", "handle").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("handle") == F.col("retweeted")).alias("n_retweets")
    )


def archive_search(spark: SparkSession, data_dir: str, phrases: tuple[str, ...] = SEARCH_PHRASES, most: int = 10) -> DataFrame:
    """The ten archived posts that match each search phrase best, by BM25.

    Posts are reduced to their length and the counts of the words searched for;
    texts are only fetched for the posts found.
    """
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").distinct()
    asked = {r.phrase: r.words for r in asked.select("phrase", F.array_distinct(words(clean_text(F.col("phrase")))).alias("words")).collect()}
    terms = sorted({w for found in asked.values() for w in found})
    archive = tables.archive_lines(spark, data_dir)

    def texts(lines: DataFrame) -> DataFrame:
        return valid_archive_lines(dedupe_archive(lines).select("value")).select("id", "text")

    tokens = texts(archive).select("id", words(clean_text(F.col("text"))).alias("words"))
    counts = [F.size(F.array_remove("words", F.lit(t))) for t in terms]
    counts = [(F.size("words") - others).alias(f"f{k}") for k, others in enumerate(counts)]
    posts = reliable_checkpoint(tokens.select("id", F.size("words").alias("length"), *counts))
    n, mean, *having = posts.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col(f"f{k}") > 0) for k in range(len(terms))]).first()

    def score(phrase: str):
        total = F.lit(0.0)
        for k, d in ((terms.index(w), having[terms.index(w)]) for w in asked[phrase]):
            f = F.col(f"f{k}")
            part = math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / mean)
            total = total + F.when(f > 0, part).otherwise(0.0)
        return F.struct(F.lit(phrase).alias("phrase"), F.round(total, 9).alias("score"))

    none = spark.createDataFrame([], "phrase string, rank int, id bigint, text string, score double")
    if not n or not terms:
        return none
    scored = posts.select("id", F.inline(F.array(*map(score, asked)))).where("score > 0")
    best = reliable_checkpoint(_best(scored, "phrase", most, F.desc("score"), "id"))
    # At most ``most`` ids for each phrase.
    ids = F.broadcast(best.select("id").distinct())
    wanted = valid_archive_lines(archive).join(ids, "id", "left_semi").select("value", "run_file")
    return best.join(texts(wanted), "id").select("phrase", "rank", "id", "text", "score")


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in neither polarity list, with how much more often positive posts have them than negative ones."""
    labelled = sentiment_all_labels(spark, data_dir).where(F.col("sentiment").isin("positive", "negative"))
    # A null beside a line's words counts the lines themselves.
    each = F.explode(F.array_append(F.array_distinct(words(F.col("text"))), F.lit(None).cast("string")))
    counts = labelled.select("sentiment", each.alias("word")).groupBy("word").agg(
        F.count_if(F.col("sentiment") == "positive").alias("n_positive"), F.count_if(F.col("sentiment") == "negative").alias("n_negative")
    )
    counts = reliable_checkpoint(counts)
    lines = counts.where("word is null").first()
    p, n = (lines.n_positive, lines.n_negative) if lines else (0, 0)
    listed = tables.polarity_words(spark, data_dir).where("word is not null").select("word").distinct()
    yes, no = F.col("n_positive"), F.col("n_negative")
    odds = ((yes + 0.5) * (F.lit(n) - no + 0.5)) / ((F.lit(p) - yes + 0.5) * (no + 0.5))
    return counts.where("word is not null").join(listed, "word", "left_anti").select("word", "n_positive", "n_negative", odds.alias("odds_ratio"))


def changed_labels(lines: DataFrame, old: WordLists, new: WordLists, model) -> DataFrame:
    """``(id, old_sentiment, new_sentiment)`` of the decoded lines that two sets of word lists label differently.

    Both judge a line in the same pass; only lines on which they differ go on to the language detection.
    """
    rows = lines.select("id", F.col("text").alias(pipeline.RAW_TEXT))
    for lists, name in ((old, "old_sentiment"), (new, "new_sentiment")):
        scored = score_with(pipeline.stop_free(rows.withColumn("text", F.col(pipeline.RAW_TEXT)), lists.stop), lists)
        rows = scored.select(*rows.columns, F.when((F.col("pos_count") > 0) & (F.col("neg_count") > 0), label_expr()).alias(name))
    changed = rows.where(~F.col("old_sentiment").eqNullSafe(F.col("new_sentiment")))
    english = model.detect(changed, text_col=pipeline.RAW_TEXT, out_col="_lang").where(F.col("_lang") == pipeline.ENGLISH)
    return english.select("id", "old_sentiment", "new_sentiment")


def without_conflicts(stop_words: DataFrame, polarity_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists without words of both polarities, and without stop words that carry a polarity."""
    both = polarity_words.groupBy("word").agg(F.count_distinct("polarity").alias("n")).where("n > 1").select("word")
    return stop_words.join(polarity_words.select("word"), "word", "left_anti"), polarity_words.join(both, "word", "left_anti")


def word_list_change_impact(spark: SparkSession, data_dir: str, stop_words: DataFrame | None = None, polarity_words: DataFrame | None = None) -> DataFrame:
    """Archived lines whose sentiment would change under revised word lists.

    Without revised lists, the current ones freed of their conflicts are tried.
    Nothing is written.
    """
    stops, polar = without_conflicts(tables.stop_words(spark, data_dir), tables.polarity_words(spark, data_dir))
    revised = load_word_lists(stop_words or stops, polarity_words or polar)
    lines = valid_archive_lines(tables.archive_lines(spark, data_dir))
    return changed_labels(lines, word_lists(spark, data_dir), revised, language_model(spark, data_dir))
