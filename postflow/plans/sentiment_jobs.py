"""Batch sentiment jobs over the raw archive.

The batch layer reads the whole archive, keeps valid English posts, cleans
their text, removes stop words, scores the rest against the positive and
negative lists, keeps posts with both polarities and labels them. Word lists
are validated before any output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.literals import is_in
from postflow.functions.messages import decoded_messages_sql
from postflow.functions.text import hashtag_list, score_tokens, words
from postflow.functions.timefmt import parse_created, utc_date
from postflow.operators import pipeline
from postflow.operators.archive import valid_archive_lines
from postflow.operators.language import LanguageModel, fit_profiles
from postflow.operators.sentiment import label, mixed_polarity, score_with
from postflow.operators.stopwords import remove_stop_tokens_expr
from postflow.plans.language_jobs import language_model
from postflow.sinks import tables as table_sink
from postflow.sinks.incremental import FileIncrementalTable
from postflow.sources import tables
from postflow.sources.archive import run_file_number, text_archive
from postflow.sources.lexicons import load_stop_list, load_word_list_files, load_word_lists
from postflow.workspace import fresh_dir, reliable_checkpoint


def word_lists(spark: SparkSession, data_dir: str):
    """The validated stop, positive and negative lists."""
    return load_word_lists(
        tables.stop_words(spark, data_dir), tables.polarity_words(spark, data_dir)
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_archive_lines(tables.archive_lines(spark, data_dir))


def stop_list(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """The validated, ordered stop list (for jobs that need no polarity list)."""
    return load_stop_list(tables.stop_words(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived post text reduced to lower-case ASCII letters and white space."""
    return pipeline.cleaned(_lines(spark, data_dir)).select("id", "text")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned archive text with the ordered stop list applied as patterns."""
    return pipeline.stop_free(_lines(spark, data_dir).select("id", "text"), stop_list(spark, data_dir))


def remove_stop_words_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned archive text without any token equal to a stop-list entry."""
    stops = stop_list(spark, data_dir)
    return pipeline.cleaned(_lines(spark, data_dir)).select(
        "id", remove_stop_tokens_expr(F.col("text"), stops).alias("text")
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = word_lists(spark, data_dir)
    stop_free = pipeline.stop_free(_lines(spark, data_dir).select("id", "text"), lists.stop)
    return score_with(stop_free, lists)


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative token counts and ratios of every valid archived post."""
    return _scored(spark, data_dir)


def mixed_polarity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts with at least one positive and one negative token."""
    return mixed_polarity(_scored(spark, data_dir))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of all mixed-polarity archived posts, without the language filter."""
    return label(mixed_polarity(_scored(spark, data_dir)))


def labelled_english(
    spark: SparkSession, data_dir: str, mixed_only: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Batch-layer labels of the archive, computed without writing."""
    lists = word_lists(spark, data_dir)
    model = language_model(spark, data_dir)
    return pipeline.label_archive(
        tables.archive_lines(spark, data_dir), lists, model, mixed_only, keep
    )


def batch_layer(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Label English archived posts and write them as the sentiment table.

    The lists are validated first; the table at ``output`` (a fresh folder by
    default) is overwritten, so a rerun leaves the same table.
    """
    path = output or fresh_dir(spark, "sentiment")
    table_sink.overwrite(labelled_english(spark, data_dir), path)
    return table_sink.read(spark, path)


def batch_layer_from_files(
    spark: SparkSession,
    archive: str,
    stop_file: str,
    positive_file: str,
    negative_file: str,
    samples: DataFrame,
    output: str | None = None,
) -> DataFrame:
    """The batch layer over a folder of archive text files, with word lists from text files.

    ``samples`` ``(lang, text)`` fit the language profiles. A word file that is
    missing or empty fails the job before it writes anything.
    """
    lists = load_word_list_files(spark, stop_file, positive_file, negative_file)
    model = LanguageModel(fit_profiles(samples))
    path = output or fresh_dir(spark, "sentiment")
    table_sink.overwrite(pipeline.label_archive(text_archive(spark, archive), lists, model), path)
    return table_sink.read(spark, path)


def sentiment_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The sentiment table after writing the batch-layer result twice in a row."""
    path = output or fresh_dir(spark, "sentiment")
    rows = labelled_english(spark, data_dir)
    table_sink.overwrite(rows, path)
    table_sink.overwrite(rows, path)
    return table_sink.read(spark, path)


def sentiment_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every English archived post, one polarity or none included."""
    return labelled_english(spark, data_dir, mixed_only=False)


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels per hashtag of the original post text."""
    rows = labelled_english(spark, data_dir, keep=(pipeline.RAW_TEXT,))
    tags = F.array_distinct(hashtag_list(F.col(pipeline.RAW_TEXT)))
    return (
        rows.select(F.explode(tags).alias("hashtag"), "sentiment")
        .groupBy("hashtag", "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels per profile location, exactly as given."""
    rows = labelled_english(spark, data_dir, keep=("location",))
    return rows.groupBy("location", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def sentiment_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels per user name, exactly as given (null is a group)."""
    rows = labelled_english(spark, data_dir, keep=("user_name",))
    return rows.groupBy("user_name", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels per UTC creation day."""
    rows = labelled_english(spark, data_dir, keep=("created",))
    day = utc_date(parse_created(F.col("created")))
    return rows.groupBy(day.alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("n"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of English archived posts after cleaning and stop-word removal."""
    stops = stop_list(spark, data_dir)
    english = language_model(spark, data_dir).detect(
        _lines(spark, data_dir).select("id", "text")
    ).where(F.col("lang") == "en")
    toks = words(F.col("text"))
    stop_free = pipeline.stop_free(english.select("id", "text"), stops)
    # Every occurrence counts once towards n, every distinct token of a line
    # once towards n_lines; one shuffle serves both.
    marks = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("line"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("line"))),
    )
    return (
        stop_free.select(F.explode(marks).alias("m"))
        .groupBy(F.col("m.token").alias("token"))
        .agg(F.sum("m.occ").cast("bigint").alias("n"), F.sum("m.line").cast("bigint").alias("n_lines"))
    )


def lexicon_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each positive and negative entry scores in the archive."""
    lists = word_lists(spark, data_dir)
    stop_free = pipeline.stop_free(_lines(spark, data_dir).select("id", "text"), lists.stop)
    entries = (
        tables.polarity_words(spark, data_dir)
        .where(F.col("polarity").isin("positive", "negative") & F.col("word").isNotNull())
        .select("polarity", "word")
        .distinct()
    )
    tokens = score_tokens(F.col("text"))
    if lists.inline:
        polar = lists.positive | lists.negative
        tokens = F.filter(tokens, lambda t: is_in(t, polar))
    # Every occurrence counts once towards hits, every distinct token of a
    # line once towards n_lines; one shuffle serves both.
    marks = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("line"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("line"))),
    )
    occurrences = stop_free.select(F.explode(marks).alias("m")).select("m.*")
    if not lists.inline:
        occurrences = occurrences.join(entries.select("word").distinct(), "word", "left_semi")
    counts = occurrences.groupBy("word").agg(
        F.sum("occ").cast("bigint").alias("hits"), F.sum("line").cast("bigint").alias("n_lines")
    )
    return entries.join(counts, "word", "left").select(
        "polarity",
        "word",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def batch_layer_run(
    spark: SparkSession,
    archive: DataFrame,
    lists,
    model,
    state_root: str,
    max_files: int | None = None,
) -> int:
    """One incremental run: label the archive files not processed before.

    Takes all pending files, or the oldest ``max_files`` of them, writes their labelled rows, then records
    them as done. Returns the number of files.
    """
    table = FileIncrementalTable(spark, state_root)
    pending = table.pending_files(archive).withColumn("_run", run_file_number(F.col("run_file")))
    if max_files:
        pending = pending.orderBy("_run", "run_file").limit(max_files)
    files = reliable_checkpoint(pending.select("run_file"))
    n_files = files.count()
    if not n_files:
        return 0
    lines = archive.join(files, "run_file", "left_semi")
    rows = pipeline.label_archive(lines, lists, model, keep=("run_file",))
    table.write_rows(rows)
    table.record_done(files)
    return n_files


def batch_layer_incremental(
    spark: SparkSession, data_dir: str, state_root: str | None = None, runs: int = 3
) -> DataFrame:
    """Label the archive file by file over several runs and return the table.

    The archive's files are split over ``runs`` runs (oldest first); a final
    run finds nothing new and adds nothing. Lists are validated up front.
    """
    root = state_root or fresh_dir(spark, "sentiment-incremental")
    lists = word_lists(spark, data_dir)
    model = language_model(spark, data_dir)
    archive = tables.archive_lines(spark, data_dir).select("value", "run_file")
    n_files = archive.select(F.count_distinct("run_file")).first()[0]
    per_run = max(1, -(-n_files // runs))
    while batch_layer_run(spark, archive, lists, model, root, per_run):
        pass
    table = FileIncrementalTable(spark, root).read()
    if table is None:
        return spark.createDataFrame([], "id bigint, text string, sentiment string")
    return table.select("id", "text", "sentiment")


# DuckDB statements of the same results, for tests. The fold is a list_reduce over the
# stop list in position order, with the cleaned text as the initial value.
_CLEANED_SQL = f"""WITH dec AS ({decoded_messages_sql('archive_lines')}),
cleaned AS (
  SELECT id, lower(trim(regexp_replace(text, '[^a-zA-Z \\t\\n\\v\\f\\r]', '', 'g'),
                        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS text
  FROM dec WHERE reason IS NULL)"""

_STOP_FREE_SQL = f"""{_CLEANED_SQL},
stops AS (SELECT list(word ORDER BY pos) AS words FROM stop_words WHERE word IS NOT NULL),
stop_free AS (
  SELECT id, list_reduce(list_prepend(text, stops.words),
                         lambda acc, w: regexp_replace(acc, '\\b ' || w || ' \\b', ' ', 'g')) AS text
  FROM cleaned, stops)"""

_SCORED_SQL = f"""{_STOP_FREE_SQL},
lists AS (
  SELECT list(DISTINCT word) FILTER (WHERE polarity = 'positive') AS pos,
         list(DISTINCT word) FILTER (WHERE polarity = 'negative') AS neg
  FROM polarity_words WHERE word IS NOT NULL),
tok AS (
  SELECT id, text,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
  FROM stop_free),
scored AS (
  SELECT id, text,
         CAST(len(list_filter(tokens, lambda t: list_contains(lists.pos, t))) AS INTEGER) AS pos_count,
         CAST(len(list_filter(tokens, lambda t: list_contains(lists.neg, t))) AS INTEGER) AS neg_count,
         CAST(len(tokens) AS INTEGER) AS n_tokens
  FROM tok, lists)"""

CLEAN_TEXT_SQL = f"{_CLEANED_SQL}\nSELECT id, text FROM cleaned"

REMOVE_STOP_WORDS_SQL = f"{_STOP_FREE_SQL}\nSELECT id, text FROM stop_free"

REMOVE_STOP_WORDS_TOKENS_SQL = f"""{_CLEANED_SQL},
stops AS (SELECT list(word) AS words FROM stop_words WHERE word IS NOT NULL)
SELECT id, array_to_string(list_filter(string_split(text, ' '), lambda t: NOT list_contains(stops.words, t)), ' ')
       AS text
FROM cleaned, stops"""

LEXICON_SCORES_SQL = f"""{_SCORED_SQL}
SELECT id, text, pos_count, neg_count, n_tokens,
       pos_count / n_tokens AS pos_ratio, neg_count / n_tokens AS neg_ratio
FROM scored"""

MIXED_POLARITY_FILTER_SQL = f"{LEXICON_SCORES_SQL}\nWHERE pos_count > 0 AND neg_count > 0"

SENTIMENT_LABEL_SQL = f"""{_SCORED_SQL}
SELECT id, text,
       CASE WHEN pos_count > neg_count THEN 'positive' WHEN pos_count < neg_count THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM scored WHERE pos_count > 0 AND neg_count > 0"""

LEXICON_WORD_HITS_SQL = f"""{_SCORED_SQL},
entries AS (SELECT DISTINCT polarity, word FROM polarity_words
            WHERE word IS NOT NULL AND polarity IN ('positive', 'negative')),
lines AS (SELECT id, text, tokens, row_number() OVER () AS line FROM tok),
hits AS (SELECT line, unnest(tokens) AS token FROM lines)
SELECT e.polarity, e.word, count(h.token) AS hits, count(DISTINCT h.line) AS n_lines
FROM entries e LEFT JOIN hits h ON h.token = e.word
GROUP BY e.polarity, e.word"""
