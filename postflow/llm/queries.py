"""Each operator applied to its whole table: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    codec,
    compression_quality,
    language_id,
    manifest,
    mixing,
    near_dedup,
    nearest_neighbours,
    phrases,
    quality_rules,
    sharding,
    site_templates,
    token_counts,
    unit_dedup,
)
from postflow.llm.running import written
from postflow.llm.sampling import fold, labelled_sample
from postflow.sources.tables import read_table

#: Languages and quality are learned from at most this many documents for each label.
PER_LABEL = 1500
TOKEN_LIMIT = 4096
GOOD_SCORE = 0.7
SHARDS = 40
TOP_PHRASES = 2000


def piece_model(folder: str | None = None) -> bytes:
    """The vocabulary file ``piece_bpe_32k.model`` of ``folder``, by default TOKENIZER_DIR.

    The process that builds the query reads it; tasks get its bytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text they decode to."""
    model, docs = piece_model(), read_table(spark, data_dir, "documents")
    done = docs.select("doc_id", codec.round_trip(F.col("text"), model).alias("r"))
    return done.select("doc_id", F.size("r.ids").cast("long").alias("n_tokens"), "r.ids", "r.text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four folds of five."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.fit(labelled_sample(docs, docs.where(~held_out), "lang", PER_LABEL))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 4,096 tokens."""
    counts = token_counts.token_counts(F.col("text"), piece_model())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, data_dir, "documents").select("doc_id", n_bytes.alias("n_bytes"), counts.alias("c"))
    n_tokens = F.coalesce(F.try_element_at("c", F.lit(-1)), F.lit(0)).cast("long")
    return docs.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def quality_model(docs: DataFrame, labels: DataFrame) -> compression_quality.QualityModel:
    """Learned from the labels of three folds of four."""
    known = labels.where((fold(F.col("doc_id"), 4) != 2) & F.col("quality").isin(0, 1))
    return compression_quality.fit(labelled_sample(docs, known, "quality", 2 * PER_LABEL))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), compression_quality.score(F.col("text"), model).alias("score")
    )
    return scored.select("*", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality_rules.apply_rules(docs, labels)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one has, and where they were."""
    return unit_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    goals = mixing.targets(sizes)
    taken = mixing.mix(sizes, goals).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    known = sizes.alias("s").join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
    return known.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return site_templates.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(text) + 16).cast("long"), F.crc32(text).cast("long")
    docs = read_table(spark, data_dir, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.md5("text").alias("link"))
    placed = sharding.sharded(written(docs, "sizes"), "link", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether it tells a third of them, put in lower case, from the originals."""
    docs = read_table(spark, data_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    leaf, seen = (manifest.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), altered))
    leaves = written(docs.select("doc_id", "lang", leaf.alias("leaf"), seen.alias("seen")), "leaves")
    proved = manifest.proofs(leaves, "lang", "doc_id").withColumn("folded_root", manifest.folded(F.col("seen"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
    return phrases.top_phrases(found, TOP_PHRASES).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
