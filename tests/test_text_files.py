"""The batch layer over text files."""

from __future__ import annotations

import json

import pytest

from postflow.plans import sentiment_jobs
from postflow.sources.lexicons import WordListError, text_lines


@pytest.fixture
def files(tmp_path):
    # Posts and lists made up for this test.
    posts = [{"id": 1 << 40, "text": "the good and the bad day"}, {"id": 2 << 40, "text": "der gute und der gute tag"}]
    lines = [json.dumps(p | {"created": "x", "user_name": "u"}) for p in posts]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "+1").write_text(f"{lines[0]}\nnot a message\n")
    (tmp_path / "archive" / "+2").write_text(f"{lines[0]}\r\n\n{lines[1]}")
    for name, text in {"stop": "and\nthe\n", "positive": "good\r\ngute\r\n", "negative": "bad\n\ngute"}.items():
        (tmp_path / name).write_text(text, newline="")
    return tmp_path


def run(spark, files):
    samples = spark.createDataFrame([("en", "the good and the bad day"), ("de", "der gute und der tag")], "lang string, text string")
    paths = [str(files / name) for name in ("archive", "stop", "positive", "negative")]
    return sentiment_jobs.batch_layer_from_files(spark, *paths, samples, output=str(files / "out"))


def test_every_file_of_the_archive_is_labelled(spark, files):
    assert [tuple(r) for r in run(spark, files).collect()] == [(1 << 40, "the good bad day", "neutral")] * 2


def test_entries_are_lines_as_they_are(spark, files):
    (files / "stop").write_text("b \r\n\na\nb \n", newline="")
    assert [tuple(r) for r in text_lines(spark, str(files / "stop")).orderBy("pos").collect()] == [(1, "b "), (2, ""), (3, "a"), (4, "b ")]


@pytest.mark.parametrize("name", ["stop", "positive", "negative"])
def test_a_missing_or_empty_word_file_fails_before_output(spark, files, name):
    (files / name).write_text("")
    with pytest.raises(WordListError, match=f"{name} is empty"):
        run(spark, files)
    (files / name).unlink()
    with pytest.raises(WordListError, match=f"{name} is missing"):
        run(spark, files)
    assert not (files / "out").exists()
