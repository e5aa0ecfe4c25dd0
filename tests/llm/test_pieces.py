"""Encoding, decoding and token counts against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postflow.llm import codec, token_counts
from postflow.llm.queries import piece_model

ODD = ["", " ", "  a  b ", "a\tb\r\nc\x00", "<s> </s> <0x41>", "日本語の文章です。" * 30, "=" * 300, "a" * 500, " " * 90, "𝔸 ﬁ é́", "x " * 9000 + "end"]


@pytest.fixture(scope="module")
def model():
    return piece_model()


def made_up(n: int) -> list[str]:
    draw = random.Random(5)
    letters = "etaoin shrdlu éü日.,-=/01ABC\n"
    return ["".join(draw.choice(letters[: draw.randint(2, len(letters))]) for _ in range(draw.randint(1, 120))) for _ in range(n)]


def test_ids_counts_and_text_equal_the_library(model):
    coder, counter = codec.Codec(model), token_counts.TokenCounter(model)
    library = coder.vocabulary.processor
    for text in ODD + made_up(2000):
        want = library.encode(text)
        assert codec.np.frombuffer(next(coder.encode_all([text])), codec.np.int32).tolist() == want
        assert (counter.counts(text) or [0])[-1] == len(want)
        assert coder.decode(next(coder.encode_all([text]))) == text


def test_little_memory_gives_the_same_ids(model):
    texts = ODD + made_up(300)
    assert list(codec.Codec(model, 1 << 12).encode_all(texts)) == list(codec.Codec(model).encode_all(texts))


def test_chunk_maps_compose_in_any_order(model, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    counter = token_counts.TokenCounter(model)
    for text in ODD[:-1] + made_up(200):
        assert (counter.counts(text) or [0])[-1] == len(counter.vocabulary.processor.encode(text))


def test_each_character_of_a_text_without_spaces_is_read_once(model, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 100)
    counter, read = token_counts.TokenCounter(model), []
    run = counter.run
    monkeypatch.setattr(counter, "run", lambda text, state=0: read.append(len(text)) or run(text, state))
    text = "".join(w.replace(" ", "") for w in made_up(300))
    assert counter.counts(text)[-1] == len(counter.vocabulary.processor.encode(text))
    assert sum(read) <= 2 * len(text)


def test_pieces_are_given_out_before_a_long_segment_ends(model):
    vocabulary = codec.PieceVocabulary(model)
    parts = list(codec.committed(vocabulary, "abc" * 2000))
    assert len(parts) > 10 and max(map(len, parts)) < 200


def test_columns(spark, model):
    rows = spark.createDataFrame([(1, "two words", "kept"), (2, None, None), (3, "", "x")], "doc_id long, text string, ids string")
    got = rows.select("doc_id", codec.encode(F.col("text"), model).alias("e"), token_counts.token_counts(F.col("text"), model).alias("n"))
    got = {r.doc_id: r for r in got.select("*", codec.decode(F.col("e"), model).alias("t")).collect()}
    assert got[1].t == "two words" and got[1].n == [len(got[1].e)]
    assert got[2].e == got[3].e == got[2].n == [] and got[2].t == ""
    assert rows.limit(0).select(codec.encode(F.col("text"), model)).count() == 0
