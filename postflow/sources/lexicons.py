"""Word lists: the ordered stop list and the positive and negative lists.

Lists are tables, used exactly as given (no trimming or case folding). The
stop list is ordered by ``pos`` and keeps repeats, because its entries are
applied one after another. The polarity lists are sets.

The stop list is applied in order inside each row, so every task needs the whole
of it: it is the one table that a job brings to the Spark driver at any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.workspace import path_exists

# Polarity lists up to this size are inlined as hash sets; larger ones are joined.
MAX_INLINE_ENTRIES = 100_000

LIST_NAMES = ("stop", "positive", "negative")


class WordListError(ValueError):
    """A word list is missing or empty."""


@dataclass(frozen=True)
class WordLists:
    """Validated lists. The polarity lists are sets on the driver when small
    enough to inline; otherwise ``polarity_table`` holds them as a DataFrame
    ``(word, polarity)`` and scoring joins against it."""

    stop: tuple[str, ...]
    positive: frozenset[str]
    negative: frozenset[str]
    polarity_table: DataFrame | None = None

    @property
    def inline(self) -> bool:
        return self.polarity_table is None


def lexicon_table(stop_words: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """All lists as one table ``(list, pos, word)``.

    One row per stop-list row with its ``pos`` (repeats kept), plus one row per
    distinct ``(polarity, word)`` pair with a null ``pos``.
    """
    stop = stop_words.select(
        F.lit("stop").alias("list"), F.col("pos").cast("int").alias("pos"), "word"
    )
    polar = (
        polarity_words.where(F.col("polarity").isin("positive", "negative"))
        .select(F.col("polarity").alias("list"), F.lit(None).cast("int").alias("pos"), "word")
        .distinct()
    )
    return stop.unionByName(polar)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A word-list file, one entry per line, as ``(pos, word)`` with pos from 1.

    Entries are taken as they are; the line break that ends the file starts no
    further one. The file is read whole so that line order is kept exactly.
    Raises ``WordListError`` naming a file that is missing or empty.
    """
    if not path_exists(spark, path):
        raise WordListError(f"word list file {path} is missing")
    whole = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    if whole.isEmpty():
        raise WordListError(f"word list file {path} is empty")
    text = F.regexp_replace("value", r"(?:\r\n|\n|\r)\z", "")
    lines = whole.select(F.posexplode(F.split(text, r"\r\n|\n|\r", -1)).alias("i", "word"))
    return lines.select((F.col("i") + 1).cast("int").alias("pos"), "word")


def load_word_list_files(spark: SparkSession, stop: str, positive: str, negative: str) -> WordLists:
    """The validated lists of three text files."""
    polar = [text_lines(spark, path).select("word", F.lit(name).alias("polarity")) for path, name in ((positive, "positive"), (negative, "negative"))]
    return load_word_lists(text_lines(spark, stop), polar[0].unionByName(polar[1]))


def load_word_lists(stop_words: DataFrame | None, polarity_words: DataFrame | None) -> WordLists:
    """Validate the three lists and bring the small ones to the driver.

    One aggregate job counts every list; polarity lists beyond
    ``MAX_INLINE_ENTRIES`` stay distributed and are joined. Raises
    ``WordListError`` naming a list that is missing or empty, so that a batch
    job fails before it writes anything.
    """
    if stop_words is None:
        raise WordListError("word list 'stop' is missing")
    if polarity_words is None:
        raise WordListError("word lists 'positive' and 'negative' are missing")
    table = lexicon_table(
        stop_words.where(F.col("word").isNotNull()), polarity_words.where(F.col("word").isNotNull())
    )
    counts = {r["list"]: r["n"] for r in table.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name in LIST_NAMES:
        if not counts.get(name):
            raise WordListError(f"word list '{name}' is missing or empty")
    inline_polarity = max(counts["positive"], counts["negative"]) <= MAX_INLINE_ENTRIES
    wanted = table if inline_polarity else table.where(F.col("list") == "stop")
    rows = wanted.collect()
    stop = tuple(r["word"] for r in sorted((r for r in rows if r["list"] == "stop"), key=lambda r: r["pos"]))
    if not inline_polarity:
        polar = table.where(F.col("list") != "stop").select("word", F.col("list").alias("polarity"))
        return WordLists(stop=stop, positive=frozenset(), negative=frozenset(), polarity_table=polar)
    positive = frozenset(r["word"] for r in rows if r["list"] == "positive")
    negative = frozenset(r["word"] for r in rows if r["list"] == "negative")
    return WordLists(stop=stop, positive=positive, negative=negative)


def load_stop_list(stop_words: DataFrame | None) -> tuple[str, ...]:
    """Validate the stop list alone and bring it to the driver, in order."""
    if stop_words is None:
        raise WordListError("word list 'stop' is missing")
    rows = (
        stop_words.where(F.col("word").isNotNull())
        .select("pos", "word")
        .collect()
    )
    if not rows:
        raise WordListError("word list 'stop' is missing or empty")
    return tuple(r["word"] for r in sorted(rows, key=lambda r: r["pos"]))
