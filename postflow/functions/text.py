"""Text rules for posts: sanitising, hashtags, cleaning and tokens.

All rules are built-in Spark column expressions, so they run inside the JVM
and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space Java's ``\s`` and ``String.trim`` of cleaned text cover:
# space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_MAX_LEN = 2147483647


def sanitize_text(text: Column) -> Column:
    """Newlines become spaces and colons are deleted; all else stays.

    Applying it twice changes nothing more.
    """
    return F.translate(text, "\n:", " ")


def hashtag_list(text: Column) -> Column:
    """Hashtags of a post text, in text order with repeats.

    Trailing spaces are removed and the text is split at every single space
    (tabs do not separate). A text of fewer than two tokens has no tags;
    otherwise every token starting with ``#`` gives one tag, the token minus
    that first character. A null text has no tags.
    """
    tokens = F.split(F.rtrim(text), " ", -1)
    tags = F.transform(
        F.filter(tokens, lambda t: t.startswith("#")),
        lambda t: F.substring(t, 2, _MAX_LEN),
    )
    return F.when(text.isNotNull() & (F.size(tokens) >= 2), tags).otherwise(
        F.array().cast("array<string>")
    )


def clean_text(text: Column) -> Column:
    """Keep ASCII letters and white space, trim both ends, lower-case.

    Other characters are deleted, not replaced; inner white space is kept.
    """
    kept = F.regexp_replace(text, r"[^a-zA-Z\s]", "")
    return F.lower(F.btrim(kept, F.lit(WHITESPACE)))


def score_tokens(text: Column) -> Column:
    """Tokens of a text split at each single space, as a list scorer sees them.

    Empty tokens are dropped only at the end of the text; inner empty tokens
    stay, and the empty text is one empty token.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def words(text: Column) -> Column:
    """Non-empty tokens of a text split at runs of white space."""
    return F.filter(F.split(text, r"\s+", -1), lambda t: t != "")
