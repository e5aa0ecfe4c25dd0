"""A quality score from compression: which of two dictionaries shortens a text more.

One zstandard dictionary is built from text labelled good, one from text
labelled bad. A text is compressed in blocks under both, so that the
dictionaries matter as much at its end as at its start; the difference of the
sizes over the text's own size is its advantage for the good side. A logistic
curve, fitted on labelled texts that built neither dictionary, turns the
advantage into the chance that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 110 << 10
#: Blocks of each label that its dictionary is built from, at most.
DICTIONARY_BLOCKS = 4000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=1)
    return zstandard.ZstdCompressor(
        dict_data=ready, level=1, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def advantage(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes saved by the good dictionary against the bad one, per byte of text; 0 for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    under_good, under_bad = _compressor(good).compress, _compressor(bad).compress
    saved = 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        saved += len(under_bad(block)) - len(under_good(block))
    return saved / max(len(data), 1)


def _advantages(text: Column, good: bytes, bad: bytes) -> Column:
    @F.arrow_udf("double")
    def advantages(texts: pa.Array) -> pa.Array:
        return pa.array([advantage(t.as_py(), good, bad) for t in texts], pa.float64())

    return advantages(text)


def _dictionary(texts: DataFrame) -> bytes:
    """Built from at most DICTIONARY_BLOCKS blocks, taken by hash from all of the texts."""
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / BLOCK_BYTES).cast("int"))
    blocks = (
        texts.where(F.length("text") > 0)
        .select("doc_id", "text", F.explode(starts).alias("k"))
        .select(F.xxhash64("doc_id", "k").alias("h"), F.substring("text", F.col("k") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)).alias("b"))
    )
    samples = [r["b"].encode("utf-8", "replace") for r in blocks.orderBy("h", "b").limit(DICTIONARY_BLOCKS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text: the text itself serves as the dictionary
        return b"".join(samples)[:DICTIONARY_BYTES] or b" " * 8


def fit(sample: DataFrame) -> QualityModel:
    """Fit on ``(doc_id, text, quality)`` rows with quality 1 or 0: a bounded sample of labelled documents.

    Half of the rows, by hash, build the dictionaries, the others the curve.
    Without rows of both labels, every text scores their share of good ones, or 0.5.
    """
    builds = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    model = QualityModel(*(_dictionary(sample.where(builds & (F.col("quality") == q))) for q in (1, 0)))
    curve = sample.where(~builds).select(
        F.col("quality").cast("double").alias("label"),
        _advantages(F.col("text"), model.good, model.bad).alias("advantage"),
    )
    curve = curve.select("label", array_to_vector(F.array("advantage")).alias("features")).persist()
    try:
        seen = {r["label"]: r["count"] for r in curve.groupBy("label").count().collect()}
        if len(seen) < 2:
            return QualityModel(model.good, model.bad, 0.0, {0.0: -4.0, 1.0: 4.0}.get(*seen, 0.0) if seen else 0.0)
        fitted = LogisticRegression(maxIter=100).fit(curve)
        return QualityModel(model.good, model.bad, float(fitted.coefficients[0]), float(fitted.intercept))
    finally:
        curve.unpersist()


def score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a text is good; null scores as the empty text."""
    z = _advantages(text, model.good, model.bad) * model.slope + model.offset
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
