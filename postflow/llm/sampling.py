"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of one label are ranked before the best of all parts are.
PARTS = 256


def fold(doc_id: Column, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``per_label`` labelled documents for each label.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null label take no
    part. The choice depends on the ids alone. The chosen ids are few enough to
    broadcast (``per_label`` for each label), so only their texts are read.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    # A common label may have most of all rows: no task ranks more than one part of them.
    for group in ([label, F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))], [label]):
        ranked = chosen.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        chosen = ranked.where(F.col("_rank") <= per_label).drop("_rank")
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
