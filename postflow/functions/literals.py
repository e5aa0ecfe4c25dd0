"""Literal columns built in one call each.

Inlining a word list with one ``lit`` per entry costs one round trip to the
JVM per entry; these helpers build the whole literal as one SQL expression.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def int_array(values: Iterable[int]) -> Column:
    values = [int(v) for v in values]
    if not values:
        return F.array().cast("array<int>")
    return F.expr("array(" + ", ".join(str(v) for v in values) + ")")


def json_literal(value: object, kind: str) -> Column:
    """A value of Spark type ``kind``, sent as one string whatever its length."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def lookup(mapping: dict[str, object], kind: str) -> Callable[[Column], Column]:
    """What ``mapping`` holds for a key, of Spark type ``kind``; null for other keys.

    Spark searches a map from its start, so entries are dealt into small maps by
    the checksum of their key.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(2 * len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    table = json_literal(buckets, f"array<map<string, {kind}>>")
    return lambda key: F.try_element_at(F.get(table, (F.crc32(key) % len(buckets)).cast("int")), key)


def is_in(col: Column, values: Iterable[str]) -> Column:
    """``col IN (values)``, a hash-set test once the list is long."""
    values = sorted(set(values))
    if not values:
        return F.lit(False)
    return col.isin(*values)
