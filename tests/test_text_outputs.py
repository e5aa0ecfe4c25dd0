"""Re-encoded JSON and term counts against plain-Python statements."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
import pytest

from postflow.plans import language_jobs, sentiment_jobs, topic_reports
from tests.conftest import data_dir
from tests.test_text_rules import plain_clean, plain_fold


def parses(value):
    if value is None:
        return False
    try:
        json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reserialized_json_is_the_same_document(spark, folder):
    path = data_dir(folder)
    topic = pd.read_parquet(f"{path}/topic_messages.parquet")
    want = {(p, o): json.loads(v) for p, o, v in zip(topic["partition"], topic["offset"], topic["value"]) if parses(v)}
    got = {(r.partition, r.offset): r.value for r in topic_reports.reserialize_json(spark, path).collect()}
    assert set(got) == set(want)
    for k, v in got.items():
        assert json.loads(v) == want[k]
        assert not re.search(r'[:,]\s|\s[{}\[\]:,]', re.sub(r'"(\\.|[^"\\])*"', '""', v))


def test_term_frequencies_count_english_tokens(spark):
    path = data_dir("sf0.01")
    stop = sentiment_jobs.stop_list(spark, path)
    n, lines = Counter(), Counter()
    for r in language_jobs.english_filter(spark, path).collect():
        tokens = [t for t in re.split(r"\s+", plain_fold(plain_clean(r.text), stop)) if t]
        n.update(tokens)
        lines.update(set(tokens))
    got = {r.token: (r.n, r.n_lines) for r in sentiment_jobs.term_frequencies(spark, path).collect()}
    assert got == {t: (n[t], lines[t]) for t in n}
