"""Row normalisation for comparing Spark results with expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def norm(v, digits: int = 9):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows, digits: int = 9) -> list:
    return sorted((norm(r, digits) for r in rows), key=repr)


def spark_rows(df) -> list:
    return multiset(df.collect())


def duck_rows(con, sql: str) -> list:
    return multiset(con.sql(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    """The Spark DataFrame and the DuckDB statement give the same rows and names."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = spark_rows(df), multiset(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
