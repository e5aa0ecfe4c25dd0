"""The batch layer's text chain: clean, drop stop words, score, label.

Every step is a per-row column expression, so the steps commute with each
other's filters. The chain therefore runs the cheap mixed-polarity filter
before the language detection, the costliest step, which only sees the rows
that can still be labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_text
from postflow.operators.archive import valid_archive_lines
from postflow.operators.language import LanguageModel
from postflow.operators.sentiment import label_expr, mixed_polarity, score_with
from postflow.operators.stopwords import remove_stop_words_expr
from postflow.sources.lexicons import WordLists

ENGLISH = "en"
# Name under which the uncleaned post text can be kept beside the labels.
RAW_TEXT = "raw_text"


def with_materialized(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    The value is produced by a generator over a one-element array. Catalyst
    cannot substitute a generator's output into later filters, so an
    expensive expression (the stop-word fold) is not copied into pushed-down
    predicates that read columns derived from it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def cleaned(lines: DataFrame) -> DataFrame:
    """Valid lines with ``text`` replaced by its cleaned form."""
    return lines.withColumn("text", clean_text(F.col("text")))


def stop_free(lines: DataFrame, stop_list) -> DataFrame:
    """Valid lines with ``text`` cleaned and stop words removed (computed once)."""
    base = lines.withColumn("_clean", clean_text(F.col("text"))).drop("text")
    return with_materialized(base, "text", remove_stop_words_expr(F.col("_clean"), stop_list)).drop(
        "_clean"
    )


def label_lines(
    lines: DataFrame,
    lists: WordLists,
    model: LanguageModel | None,
    mixed_only: bool = True,
    keep: tuple[str, ...] = (),
    key_cols: list[str] | None = None,
) -> DataFrame:
    """Label decoded post lines: ``id``, ``text``, ``sentiment`` and ``keep`` columns.

    ``lines`` holds the decoded post fields; ``keep`` may name ``raw_text``,
    the uncleaned text. ``key_cols``, when given, identify lines uniquely and
    must be kept; without them ``lines`` must come from a scan through
    row-wise steps (see ``LanguageModel.detect``). With a ``model``, only lines whose
    raw text is detected as English are kept; with ``mixed_only``, only lines
    with both a positive and a negative token.
    """
    extra = [c for c in keep if c != RAW_TEXT]
    carried = lines.select("id", F.col("text").alias(RAW_TEXT), *extra, F.col("text"))
    scored = score_with(stop_free(carried, lists.stop), lists, key_cols=key_cols)
    if mixed_only:
        scored = mixed_polarity(scored)
    if model is not None:
        scored = model.detect(scored, text_col=RAW_TEXT, out_col="_lang", key_cols=key_cols).where(
            F.col("_lang") == ENGLISH
        )
    return scored.select("id", "text", label_expr().alias("sentiment"), *keep)


def label_archive(
    archive: DataFrame,
    lists: WordLists,
    model: LanguageModel | None,
    mixed_only: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Label the valid lines of an archive ``(value, run_file)``."""
    return label_lines(valid_archive_lines(archive), lists, model, mixed_only, keep)
