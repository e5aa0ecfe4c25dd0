"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
one before it kept, and is written as Parquet before the next begins, so that a
lost executor costs no more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import codec, compression_quality, mixing, near_dedup, queries, unit_dedup
from postflow.sources.tables import read_table
from postflow.workspace import fresh_dir

#: Bytes of words that a Python worker remembers; it stays alive, with them, for later stages.
ENCODING_MEMO = 16 << 20


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose compression score marks them as good."""
    model = queries.quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(compression_quality.score(F.col("text"), model) >= queries.GOOD_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each class of near-duplicates."""
    classes = near_dedup.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that held nothing else go."""
    cut = unit_dedup.remove_repeats(docs).where((F.size("removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often, and as far, as the mix of sources takes them."""
    sizes = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    mixed = mixing.mixed_documents(docs, mixing.mix(sizes, mixing.targets(sizes)))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    encoded = docs.withColumn("ids", codec.encode(F.col("text"), queries.piece_model(), ENCODING_MEMO))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
