"""Quality rules whose cutoffs carry a guarantee on how much good text they reject.

Each rule rejects texts in which some share (of symbols, repeated words, ...)
reaches a cutoff. Cutoffs are chosen per stratum from labelled documents. They
join a set one by one in a fixed order, the strictest of each share first, and
an exact binomial test must show that the set as a whole rejects fewer than a
given part of all good texts. The first failure ends the sequence, so the tests
of a stratum need no correction for their number; the level is only divided by
the number of strata. Whatever is chosen from a proven set rejects no more than
the set, so for each share the cutoff that separates the labelled texts best is
used. A stratum with too few labels to prove anything rejects nothing.

Everything is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.running import written

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
WINDOW_WORDS = 8
#: At most this part of a stratum's good texts may be rejected, over all rules together.
FALSE_REJECTION = 0.05
#: Chance that the rules of some stratum reject more than that, at most.
ERROR_LEVEL = 0.05
#: Cutoffs tried for each share, as hundredths.
CUTOFFS = {
    "symbol_share": (2, 5, 10, 15, 20, 30, 50),
    "mark_share": (6, 8, 10, 15, 20, 30, 50),
    "capital_share": (10, 15, 20, 30, 50, 80),
    "repeat_share": (5, 10, 15, 20, 25, 30),
    "dup_line_share": (10, 20, 30, 40, 50, 70),
}
#: The order in which cutoffs join the tested set: the highest of each share, then the next ones.
SEQUENCE = [
    (share, cuts[-rank] / 100) for rank in range(1, max(map(len, CUTOFFS.values())) + 1) for share, cuts in CUTOFFS.items() if rank <= len(cuts)
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of eight found at least twice in the text."""
    step = F.lit(WINDOW_WORDS)

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(step, p - F.get(places, k - 1)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, step))

    def repeated(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = lambda rows: F.filter(
            rows, lambda r, k: F.coalesce(F.get(rows, k - 1)["h"] == r["h"], F.lit(False)) | F.coalesce(F.get(rows, k + 1)["h"] == r["h"], F.lit(False))
        )
        places = _let(ranked, lambda rows: F.array_sort(F.transform(twice(rows), lambda r: r["k"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(places, covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW_WORDS + 1), lambda k: F.xxhash64(F.slice(h, k, WINDOW_WORDS)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(_let(hashes, windows), repeated))


def _length_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def measures(text: Column) -> Column:
    """Counts of one text as a struct of longs; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _length_of(text, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_lines": F.size(lines),
            "n_marks": F.length(F.regexp_replace(text, rf"[\p{{L}}\p{{M}}\p{{N}}{WHITE_SPACE}]+", "")),
            "n_capitals": _length_of(text, r"\p{Lu}"),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])

    return _let(words, lambda w: _let(lines, lambda ln: counted(w, ln)))


def _shares() -> dict[str, Column]:
    """Each rule's share of a measured text, from 0."""
    over = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": over("n_symbols", "word_chars"),
        "mark_share": over("n_marks", "word_chars"),
        "capital_share": over("n_capitals", "word_chars"),
        "repeat_share": over("n_repeat_words", "n_words"),
        "dup_line_share": over("n_dup_lines", "n_lines"),
    }


def base_failed() -> Column:
    """Texts under 20 words, or with over 30% of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws of chance ``p``, summed exactly, in logarithms."""
    odds = F.lit(p / (1 - p))
    first = n * F.log1p(F.lit(-p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add, lambda state: state["total"]))


def choose_cutoffs(labelled: DataFrame) -> DataFrame:
    """``(stratum, <share>...)``: each stratum's proven cutoff for each share, null where none is.

    ``labelled`` has the columns of ``measures``, ``stratum`` and ``good`` (boolean).
    """
    rows = labelled.where(~base_failed()).select("stratum", "good", *[value.alias(share) for share, value in _shares().items()])
    reached = [F.col(share) >= cut for share, cut in SEQUENCE]
    # The first of the sequence that rejects a text; all sets from there on do.
    rows = rows.withColumn("first", F.coalesce(*[F.when(hit, k) for k, hit in enumerate(reached)], F.lit(len(SEQUENCE))))
    counts = rows.groupBy("stratum").agg(
        F.count_if("good").alias("n"),
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"), F.lit(share).alias("share"), F.lit(cut).alias("cutoff"), F.count_if(F.col("good") & (F.col("first") <= k)).alias("rejected"),
                    F.count_if(F.col("good") & hit).alias("wrong"), F.count_if(~F.col("good") & hit).alias("right"),
                )
                for k, ((share, cut), hit) in enumerate(zip(SEQUENCE, reached))
            ]
        ).alias("tried"),
    )
    # One row for each stratum.
    strata = counts.withColumn("level", F.lit(ERROR_LEVEL) / F.count("*").over(Window.partitionBy()))
    each = strata.select("stratum", "n", "level", F.inline("tried"))
    # Where as many good texts as the limit are rejected, no test can prove the set.
    possible = F.col("rejected") < FALSE_REJECTION * F.col("n")
    shown = F.when(possible, binomial_tail(F.col("rejected"), F.col("n"), FALSE_REJECTION) <= F.col("level")).otherwise(False)
    until = Window.partitionBy("stratum").orderBy("k")
    proven = each.withColumn("proven", F.min(shown).over(until)).where(F.col("proven") & (F.col("right") > F.col("wrong")))
    best = lambda share: F.max_by(F.when(F.col("share") == share, F.col("cutoff")), F.when(F.col("share") == share, F.struct(F.col("right") - F.col("wrong"), F.col("cutoff"))))
    return proven.groupBy("stratum").agg(*[best(share).alias(share) for share in CUTOFFS])


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Documents with a
    null stratum form one of their own; null and empty texts fail the base rule.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = docs.select("doc_id", "text", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"))
    # Each text is measured once; only its counts are joined with the labels.
    counted = written(rows.select("doc_id", "stratum", measures(F.col("text")).alias("m")).select("doc_id", "stratum", "m.*"), "measures")
    cutoffs = choose_cutoffs(counted.join(known, "doc_id"))
    # One row for each stratum.
    ruled = counted.join(cutoffs, "stratum", "left")
    fails = F.lit(False)
    for share, value in _shares().items():
        fails = fails | F.coalesce(value >= F.col(share), F.lit(False))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~fails).alias("kept"),
    )
