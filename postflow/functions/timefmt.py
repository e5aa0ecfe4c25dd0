"""The post creation-time text and its conversions.

Posts carry their creation time as text in the form
``EEE MMM dd HHmmss UTC yyyy``, e.g. ``Mon Mar 02 000352 UTC 2026``: a
date-to-string rendering with the colons deleted. All conversions here are
independent of the session time zone: instants are turned into UTC fields
with epoch arithmetic, and the text is parsed with its ``UTC`` zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday and month names of the creation-time text.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

CREATED_PATTERN = (
    "^(" + "|".join(WEEKDAYS) + ") (" + "|".join(MONTHS) + r") [0-9]{2} [0-9]{6} UTC [0-9]{4}$"
)

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def format_created(ts: Column) -> Column:
    """Render an instant as ``EEE MMM dd HHmmss UTC yyyy`` in UTC."""
    secs = F.unix_seconds(ts)
    day = utc_date(ts)
    sod = secs - F.floor(secs / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    hhmmss = F.format_string(
        "%02d%02d%02d",
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.concat_ws(
        " ",
        F.date_format(day, "EEE MMM dd"),
        hhmmss,
        F.lit("UTC"),
        F.date_format(day, "yyyy"),
    )


def parse_created(created: Column) -> Column:
    """The instant written in a creation-time text, or null if it does not fit.

    The weekday is checked for form only, not against the date.
    """
    fits = created.rlike(CREATED_PATTERN)
    return F.when(
        fits,
        F.try_to_timestamp(F.substring(created, 5, 64), F.lit("MMM dd HHmmss zzz yyyy")),
    )


def created_ts_sql(created: str) -> str:
    """DuckDB expression reading a creation-time text as a UTC instant, for tests."""
    return (
        f"CASE WHEN regexp_full_match({created}, '{CREATED_PATTERN[1:-1]}') "
        f"THEN try_strptime(substr({created}, 5), '%b %d %H%M%S UTC %Y') END"
    )
