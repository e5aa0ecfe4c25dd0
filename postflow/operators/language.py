"""Language detection by character-trigram profiles.

Following Cavnar and Trenkle's n-gram text categorisation (1994): text is
lower-cased, each maximal run of Unicode letters is a word written as
``_word_``, and all its overlapping three-character substrings are its grams
(a one-letter word gives one). A language profile ``q_L`` holds the relative
frequency of every gram over that language's samples; a text's ``p`` holds
its own relative gram frequencies.

The detected language minimises the squared distance
``sum p^2 + sum q_L^2 - 2 sum p q_L``, rounded to 12 decimal places, ties to
the smaller language code; a language that shares no gram with the text still
competes. Text without letters is ``unknown``.

Fitting is an explode and a grouped count. Detecting scores each row where it
is, in Arrow batches against the profile table that every task holds, so rows
are neither shuffled nor copied. A profile table over ``SENT_FREQUENCIES`` is
not sent to tasks but joined with the rows' grams, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import reliable_checkpoint

UNKNOWN = "unknown"
# Profile tables up to this size (grams times languages, 8 bytes each) are sent to tasks.
SENT_FREQUENCIES = 4_000_000


# A gram is a three-character window of ``_word_`` for a run of letters.
# Writing the words as ``_w1__w2_`` makes the grams exactly the windows of
# that string without two adjacent underscores, which one look-ahead regular
# expression enumerates.
_GRAM_WINDOWS = r"(?=(_\p{L}_|_\p{L}\p{L}|\p{L}\p{L}_|\p{L}\p{L}\p{L}))"


def trigrams(text: Column) -> Column:
    """Gram occurrences of a text, in order, repeats kept (empty for no letters)."""
    padded = F.concat(
        F.lit("_"), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", "__"), F.lit("_")
    )
    return F.regexp_extract_all(padded, F.lit(_GRAM_WINDOWS), 1)


def fit_profiles(samples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, gram, freq)``: each language's relative trigram frequencies."""
    grams = samples.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.explode(trigrams(F.col(text_col))).alias("gram")
    )
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return counts.join(totals, "lang").select(
        "lang", "gram", (F.col("n") / F.col("total")).alias("freq")
    )


def _nearest(langs: list[str], q2: list[float], grams: pa.Array, freqs: np.ndarray):
    """A function from a column of gram lists to the nearest language of each.

    ``freqs`` has a row for each of ``grams`` and one of zeros for all others,
    and a column for each language.
    """

    @F.arrow_udf("string")
    def nearest(texts: pa.Array) -> pa.Array:
        own = texts.flatten().dictionary_encode()
        row = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy(zero_copy_only=False))
        size = max(len(own.dictionary), 1)
        pairs, times = np.unique(row * size + own.indices.to_numpy(zero_copy_only=False), return_counts=True)
        row, gram = pairs // size, pairs % size
        known = pc.fill_null(pc.index_in(own.dictionary, value_set=grams), len(grams)).to_numpy(zero_copy_only=False)
        total = lambda weights: np.bincount(row, weights, len(texts))
        n, squares = total(times), total(times * times)
        some = np.maximum(n, 1)
        distances = [
            np.round(squares / (some * some) + q2[k] - 2 * total(times * freqs[known[gram], k]) / some, 12)
            for k in range(len(langs))
        ]
        best = pa.array(langs, pa.string()).take(pa.array(np.argmin(distances, axis=0)))
        return pc.if_else(pa.array(n > 0), best, UNKNOWN)

    return nearest


class LanguageModel:
    """Fitted profiles, ready to label texts.

    Construction reads each language's ``sum q^2`` and checkpoints the profile
    table in wide form (one row per gram with a frequency per language).
    """

    def __init__(self, profiles: DataFrame, sent_frequencies: int = SENT_FREQUENCIES):
        stats = profiles.groupBy("lang").agg(F.sum(F.col("freq") * F.col("freq")).alias("q2")).orderBy("lang").collect()
        self.langs = [r["lang"] for r in stats]
        self.q2 = [float(r["q2"]) for r in stats]
        self.nearest = None
        if not self.langs:
            return
        columns = [f"q{i}" for i in range(len(self.langs))]
        wide = profiles.groupBy("gram").agg(
            *[F.sum(F.when(F.col("lang") == lang, F.col("freq")).otherwise(0.0)).alias(q) for lang, q in zip(self.langs, columns)]
        )
        self.wide = reliable_checkpoint(wide)
        if self.wide.count() * len(self.langs) <= sent_frequencies:
            table = self.wide.toArrow().combine_chunks()
            freqs = np.column_stack([np.append(table[q].to_numpy(), 0.0) for q in columns])
            self.nearest = _nearest(self.langs, self.q2, pa.array(table["gram"].to_pylist(), pa.string()), freqs)

    def detect(
        self,
        df: DataFrame,
        text_col: str = "text",
        out_col: str = "lang",
        key_cols: list[str] | None = None,
    ) -> DataFrame:
        """Add ``out_col`` with the nearest language of ``text_col`` to every row.

        ``key_cols`` may name columns that identify rows uniquely. Only a
        profile table too large for tasks needs them; see ``_detect_joined``.
        """
        if not self.langs:
            return df.withColumn(out_col, F.lit(UNKNOWN))
        if self.nearest is None:
            return self._detect_joined(df, text_col, out_col, key_cols)
        # Generated, so that a filter on the language isn't pushed below the steps that made the text, repeating them.
        return df.select("*", F.explode(F.array(self.nearest(trigrams(F.col(text_col))))).alias(out_col))

    def _detect_joined(self, df: DataFrame, text_col: str, out_col: str, key_cols: list[str] | None) -> DataFrame:
        """``detect`` by joining each row's counted grams with the profile table.

        Without ``key_cols`` each row gets a generated id and the keyed rows are
        checkpointed: the ids then survive a lost executor. Rows are shuffled by
        key once; counting, summing and joining back keep that partitioning.
        """
        if key_cols:
            key = list(key_cols)
            keyed = df.repartition(*[F.col(c) for c in key])
        else:
            key = ["_row"]
            keyed = reliable_checkpoint(
                df.withColumn("_row", F.monotonically_increasing_id()).repartition(F.col("_row"))
            )
        counts = (
            keyed.select(*key, F.explode(trigrams(F.col(text_col))).alias("gram"))
            .groupBy(*key, "gram")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        k = len(self.langs)
        sums = (
            counts.join(self.wide, "gram", "left")
            .groupBy(*key)
            .agg(
                F.sum("c").alias("_n"),
                F.sum(F.col("c") * F.col("c")).alias("_c2"),
                *[F.sum(F.col("c") * F.coalesce(F.col(f"q{i}"), F.lit(0.0))).alias(f"_s{i}") for i in range(k)],
            )
        )
        joined = keyed.join(sums, key, "left")
        n_col = F.col("_n")
        p2 = F.col("_c2") / (n_col * n_col)
        dists = [
            F.struct(
                F.round(p2 + F.lit(self.q2[i]) - 2 * F.col(f"_s{i}") / n_col, 12).alias("d"),
                F.lit(lang).alias("lang"),
            )
            for i, lang in enumerate(self.langs)
        ]
        best = F.array_min(F.array(*dists))["lang"]
        lang = F.when(F.coalesce(n_col, F.lit(0)) > 0, best).otherwise(F.lit(UNKNOWN))
        return joined.select(*df.columns, lang.alias(out_col))
