"""Language identification in two steps: the family first, then the language within it.

Both steps are one-versus-one duels between linear support vector machines over
hashed character n-grams of the whole text. Closely related languages are only
ever compared with each other, so their machines can use the few n-grams that
tell them apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import reliable_checkpoint

#: Families of common languages by ISO 639-1 code. A language that is not listed is its own family.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb yi",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "indic": "hi ur bn pa gu mr ne si",
    "iranian": "fa ku ps tg",
    "turkic": "tr az kk ky uz tk",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms tl jv",
}
UNDETERMINED = "und"
N_FEATURES = 2048
#: Texts that are turned into features at a time, and code points, to bound memory.
BLOCK_TEXTS, BLOCK_CHARS = 256, 1 << 22


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter or a mark on one, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in points], points, 0).astype(np.uint32)


def _counts(texts: list[str | None]) -> np.ndarray:
    """Occurrences of each hashed 1-, 2- and 3-gram of letters and word ends, a row for each text."""
    lowered = [f" {t.lower()} " if t else " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letters = _letters()[points]
    keep = (letters > 0) | (np.append(1, letters[:-1]) > 0)  # one mark between words
    letters, row = letters[keep].astype(np.uint64), row[keep]
    total = np.zeros(len(texts) * N_FEATURES)
    gram = np.zeros(len(letters), np.uint64)
    for n in range(3):
        gram = gram[: len(letters) - n] * np.uint64(0x100000001B3) + letters[n:] + np.uint64(1)
        mixed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 11)
        whole = row[n:] == row[: len(row) - n]
        if n == 0:
            whole = letters > 0
        total += np.bincount(row[n:][whole] * N_FEATURES + mixed[whole].astype(np.int64), minlength=len(total))
    return total.reshape(len(texts), N_FEATURES)


def features(texts: list[str | None]) -> np.ndarray:
    """Square roots of n-gram shares: unit vectors, all zero for a text without a letter.

    A text longer than a block is counted in pieces and summed.
    """
    counts = np.zeros((len(texts), N_FEATURES))
    pieces = [(k, t[at : at + BLOCK_CHARS]) for k, t in enumerate(texts) if t for at in range(0, len(t), BLOCK_CHARS)]
    while pieces:
        size, chars = 0, 0
        while size < len(pieces) and (not size or chars + len(pieces[size][1]) <= BLOCK_CHARS):
            chars += len(pieces[size][1])
            size += 1
        rows, part = zip(*pieces[:size])
        np.add.at(counts, list(rows), _counts(list(part)))
        pieces = pieces[size:]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Duels:
    """One-versus-one machines between ``names``; a positive margin is for the first of a pair."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the index of the winner, and how sure its closest duel is (0 to 1)."""
        wins = np.zeros((len(x), len(self.names)))
        least = np.full((len(x), len(self.names)), np.inf)
        for (a, b), w, c in zip(self.pairs, self.weights, self.offsets):
            margin = x @ w + c
            for k, own in ((a, margin), (b, -margin)):
                wins[:, k] += (own > 0) + 1e-3 * np.tanh(own)
                least[:, k] = np.minimum(least[:, k], own)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    families: Duels
    languages: list[Duels]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.families.names:
            return langs, scores.tolist()
        x = features(texts)
        known = np.flatnonzero(x.any(axis=1))
        family, sure = self.families.decide(x[known])
        for k, duels in enumerate(self.languages):
            own = known[family == k]
            lang, surer = duels.decide(x[own])
            scores[own] = np.minimum(sure[family == k], surer)
            for row, name in zip(own, lang):
                langs[row] = duels.names[name]
        return langs, scores.tolist()


def _fit_duels(sample: DataFrame, column: str, names: list[str]) -> Duels:
    duels = Duels(names)
    for a, b in combinations(range(len(names)), 2):
        pair = sample.where(F.col(column).isin(names[a], names[b])).select(
            "features", (F.col(column) == names[a]).cast("double").alias("label")
        )
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        duels.pairs.append((a, b))
        duels.weights.append(machine.coefficients.toArray().astype(np.float32))
        duels.offsets.append(machine.intercept)
    return duels


def fit(sample: DataFrame) -> LanguageModel:
    """Fit on ``(text, lang)`` rows: a bounded sample of labelled documents."""

    @F.arrow_udf("array<float>")
    def vector(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        blocks = [features(rows[at : at + BLOCK_TEXTS]) for at in range(0, len(rows), BLOCK_TEXTS)]
        flat = np.concatenate(blocks).ravel() if blocks else np.zeros(0, np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * N_FEATURES, pa.int32()), pa.array(flat))

    rows = reliable_checkpoint(sample.select("lang", vector("text").alias("vector")))
    langs = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for lang in langs:
        members.setdefault(family_of(lang), []).append(lang)
    of = F.create_map(*[F.lit(x) for lang in langs for x in (lang, family_of(lang))]) if langs else F.create_map()
    ready = rows.select("lang", array_to_vector("vector").alias("features"))
    if langs:
        ready = ready.withColumn("family", of[F.col("lang")])
    ready = ready.persist()
    try:
        families = _fit_duels(ready, "family", list(members))
        return LanguageModel(families, [_fit_duels(ready, "lang", names) for names in members.values()])
    finally:
        ready.unpersist()


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for null and for texts without a letter."""

    @F.arrow_udf("struct<lang string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(texts), BLOCK_TEXTS):
            some = model.predict(texts.slice(at, BLOCK_TEXTS).to_pylist())
            langs += some[0]
            scores += some[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predicted(text)
