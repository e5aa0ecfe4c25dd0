"""Lexicon scoring and sentiment labels.

Scores count, per post, the tokens that equal an entry of the positive list
and of the negative list (every occurrence; a word in both lists counts for
both) and divide by the post's token count. Entries compare exactly.

The lists are validated and bounded (``sources.lexicons``), so they are
inlined as hash-set membership tests that run per token inside the JVM with
no shuffle. Labels compare the integer counts: the two ratios share their
denominator, so comparing counts is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.literals import is_in
from postflow.functions.text import score_tokens
from postflow.workspace import reliable_checkpoint


def _count_in(tokens: Column, words) -> Column:
    if not words:
        return F.lit(0)
    return F.size(F.filter(tokens, lambda t: is_in(t, words)))


def lexicon_scores(df: DataFrame, positive, negative, text_col: str = "text") -> DataFrame:
    """Add ``pos_count``, ``neg_count``, ``n_tokens``, ``pos_ratio``, ``neg_ratio``."""
    tokens = score_tokens(F.col(text_col))
    scored = df.withColumn("_tokens", tokens).select(
        "*",
        _count_in(F.col("_tokens"), positive).cast("int").alias("pos_count"),
        _count_in(F.col("_tokens"), negative).cast("int").alias("neg_count"),
        F.size("_tokens").cast("int").alias("n_tokens"),
    )
    return scored.drop("_tokens").select(
        "*",
        (F.col("pos_count") / F.col("n_tokens")).alias("pos_ratio"),
        (F.col("neg_count") / F.col("n_tokens")).alias("neg_ratio"),
    )


def lexicon_scores_joined(
    df: DataFrame, polarity: DataFrame, text_col: str = "text", key_cols: list[str] | None = None
) -> DataFrame:
    """``lexicon_scores`` for polarity lists too large to inline.

    Tokens are exploded with a row key and joined with the distinct
    ``(word, polarity)`` entries (Spark picks the join and may broadcast the
    entries when they are small); matches are counted per row and joined
    back. Rows are keyed as in ``LanguageModel.detect``: by ``key_cols``, or
    by a generated id on checkpointed rows.
    """
    if key_cols:
        key, keyed = list(key_cols), df
    else:
        key = ["_row"]
        keyed = reliable_checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    entries = (
        polarity.select("word", "polarity")
        .distinct()
        .groupBy("word")
        .agg(
            F.max((F.col("polarity") == "positive").cast("int")).alias("is_pos"),
            F.max((F.col("polarity") == "negative").cast("int")).alias("is_neg"),
        )
    )
    tokens = keyed.select(*key, F.explode(score_tokens(F.col(text_col))).alias("word"))
    counts = (
        tokens.join(entries, "word")
        .groupBy(*key)
        .agg(F.sum("is_pos").alias("_p"), F.sum("is_neg").alias("_n"))
    )
    n_tokens = F.size(score_tokens(F.col(text_col)))
    joined = keyed.join(counts, key, "left").select(
        *df.columns,
        F.coalesce("_p", F.lit(0)).cast("int").alias("pos_count"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("neg_count"),
        n_tokens.cast("int").alias("n_tokens"),
    )
    return joined.select(
        "*",
        (F.col("pos_count") / F.col("n_tokens")).alias("pos_ratio"),
        (F.col("neg_count") / F.col("n_tokens")).alias("neg_ratio"),
    )


def score_with(df: DataFrame, lists, text_col: str = "text", key_cols: list[str] | None = None) -> DataFrame:
    """Score with validated ``WordLists``: inlined sets, or the join for large lists."""
    if lists.inline:
        return lexicon_scores(df, lists.positive, lists.negative, text_col)
    return lexicon_scores_joined(df, lists.polarity_table, text_col, key_cols)


def mixed_polarity(scored: DataFrame) -> DataFrame:
    """Scored rows with at least one positive and one negative token."""
    return scored.where((F.col("pos_count") > 0) & (F.col("neg_count") > 0))


def label_expr() -> Column:
    return (
        F.when(F.col("pos_count") > F.col("neg_count"), F.lit("positive"))
        .when(F.col("pos_count") < F.col("neg_count"), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def label(scored: DataFrame, *keep: str) -> DataFrame:
    """``id``, ``text`` and ``sentiment`` by the larger count; a tie is neutral."""
    return scored.select("id", "text", label_expr().alias("sentiment"), *keep)
