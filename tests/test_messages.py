"""Message decoding against a plain-Python statement of the validity rule."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from postflow.functions.messages import decode_messages
from postflow.operators import messages as msg
from postflow.sources import tables
from tests.conftest import data_dir


def plain_reason(value):
    if value is None or value == "":
        return "empty"
    try:
        doc = json.loads(value)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    i = doc.get("id")
    if type(i) is not int or not (-(2**63) <= i < 2**63):
        return "bad_id"
    if not isinstance(doc.get("text"), str):
        return "no_text"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_plain_python(spark, folder):
    path = data_dir(folder)
    topic = pd.read_parquet(f"{path}/topic_messages.parquet")
    want = {
        (p, o): plain_reason(v) for p, o, v in zip(topic["partition"], topic["offset"], topic["value"])
    }
    got = {(r.partition, r.offset): r.reason for r in msg.reject_invalid(tables.topic_messages(spark, path)).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_made_up_values(spark):
    # Values made up for this test, one per rule.
    values = [
        ('{"id":7,"text":"a"}', None),
        ('{"id":"7","text":"a"}', "bad_id"),
        ('{"id":1.0,"text":"a"}', "bad_id"),
        ('{"id":1e3,"text":"a"}', "bad_id"),
        ('{"id":9223372036854775807,"text":"a"}', None),
        ('{"id":9223372036854775808,"text":"a"}', "bad_id"),
        ('{"id":-9223372036854775808,"text":"a"}', None),
        ('{"id":1,"text":5}', "no_text"),
        ('{"id":1,"text":null}', "no_text"),
        ('{"id":1}', "no_text"),
        ('{"text":"a"}', "bad_id"),
        ("[1,2]", "bad_json"),
        ('"just a string"', "bad_json"),
        ('{"id":1,"te', "bad_json"),
        ('{"id":1,"text":"a"} trailing', "bad_json"),
        ('{"id":1,"text":"a"}{"id":2}', "bad_json"),
        (' \t{"id":1,"text":"a"}\n', None),
        ("", "empty"),
        (None, "empty"),
    ]
    df = spark.createDataFrame(
        [(0, i, v) for i, (v, _) in enumerate(values)], "partition int, offset bigint, value string"
    )
    got = {r.offset: r.reason for r in msg.reject_invalid(df).collect()}
    for i, (v, want) in enumerate(values):
        assert got.get(i) == want, v
        assert plain_reason(v) == want, v


def test_fields_are_strings_or_null(spark):
    # A value made up for this test: non-string optional fields become null.
    df = spark.createDataFrame(
        [(0, 0, '{"id":3,"text":"t\\u00e9","created":5,"user_name":null,"location":{"a":1},"geo":1}')],
        "partition int, offset bigint, value string",
    )
    r = msg.parse_tweets(df).first()
    assert (r.id, r.text, r.created, r.user_name, r.location) == (3, "té", None, None, None)


@pytest.mark.parametrize(
    "value, reason",
    [
        ('{"id":1,"text":"a"}', None),
        (' {"id":1,"text":"a"} ', None),
        ('{"id":1,"text":"a"}] junk', "bad_json"),
        ('{"id":1,"text":"a"},1] junk', "bad_json"),
        ('{"id":1,"text":"a"}{}', "bad_json"),
        ('{"id":1,"text":"a","geo":{"x":1,"x":2}}', None),
        ("[1]", "bad_json"),
    ],
)
def test_only_one_whole_object_is_valid(spark, value, reason):
    df = decode_messages(spark.createDataFrame([(value,)], "value string"))
    assert df.first().reject_reason == reason
