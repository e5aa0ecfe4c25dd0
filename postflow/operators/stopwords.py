"""Stop-word removal from cleaned text.

Pattern mode (the default) applies the ordered stop list entry by entry: for
each entry, every non-overlapping left-to-right match of ``\\b <entry> \\b``
(a word boundary, one space, the entry read as a regular expression, one
space, a word boundary) becomes one space. First and last tokens therefore
survive, ``x the the y`` keeps one ``the``, and list order and repeats change
the result.

The fold runs as one ``aggregate`` higher-order function inside the JVM. To
keep it cheap, each row first narrows the list, in order, to the entries that
can match it: a plain word (letters, digits, underscore) is kept only when it
is one of the row's space-separated tokens. That is exact, because replacing
`` <x> `` by one space never creates a token that was not already there.
Entries with any other character are always applied.

Token mode drops every space-separated token equal to a listed entry.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.literals import int_array, is_in, json_literal, lookup

_PLAIN = re.compile(r"^\w+$", re.ASCII)


def _plan_list(stop_list):
    """Positions (1-based) of each plain word, and of every other entry."""
    positions: dict[str, list[int]] = {}
    always = []
    for i, w in enumerate(stop_list, start=1):
        if _PLAIN.match(w):
            positions.setdefault(w, []).append(i)
        else:
            always.append(i)
    return positions, always


def remove_stop_words_expr(text: Column, stop_list) -> Column:
    """Text with the ordered stop list applied as patterns (see module doc).

    The row's candidate entries are its plain stop words, found by looking
    each token up in the list's hash table, plus every entry that is not a
    plain word; they are applied in list order with repeats. A lookup takes as
    long for a long list as for a short one.
    """
    if not stop_list:
        return text
    positions, always = _plan_list(stop_list)
    entries = json_literal(list(stop_list), "array<string>")
    always_pos = int_array(always)
    if positions:
        tokens = F.array_distinct(F.split(text, " ", -1))
        found = F.filter(F.transform(tokens, lookup(positions, "array<int>")), lambda p: p.isNotNull())
        order = F.array_sort(F.concat(F.flatten(found), always_pos))
    else:
        order = always_pos
    candidates = F.transform(order, lambda p: F.element_at(entries, p))
    return F.aggregate(
        candidates,
        text,
        lambda acc, w: F.regexp_replace(acc, F.concat(F.lit("\\b (?:"), w, F.lit(") \\b")), F.lit(" ")),
    )


def remove_stop_words(df: DataFrame, stop_list, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by its stop-word-free form (pattern mode)."""
    return df.withColumn(text_col, remove_stop_words_expr(F.col(text_col), stop_list))


def remove_stop_tokens_expr(text: Column, stop_list) -> Column:
    """Drop every single-space-separated token equal to a stop entry."""
    tokens = F.split(text, " ", -1)
    return F.array_join(F.filter(tokens, lambda t: ~is_in(t, stop_list)), " ")


def remove_stop_tokens(df: DataFrame, stop_list, text_col: str = "text") -> DataFrame:
    return df.withColumn(text_col, remove_stop_tokens_expr(F.col(text_col), stop_list))
