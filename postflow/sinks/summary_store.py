"""Keyed stores of hashtag summaries, one row or one JSON document per post id.

A store is a Parquet table. A merge adds a row only for ids
the store does not hold yet and never rewrites a stored row, so repeating a
merge (for instance when a micro-batch is replayed after a failure) adds
nothing: the anti-join against the store makes the write idempotent.
``replace`` and ``erase`` are the only ways to change or remove stored rows.

Rows are partitioned by ``id_block``, the post id shifted right by
``ID_BLOCK_BITS``. The block is a function of the id alone, so a repeated id
always lands in the same partition, and a merge reads only the blocks that its
batch has ids in (the ``_id`` column only). Post ids are
time-ordered, so recent micro-batches span few blocks however large the store
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postflow.schemas import DOCUMENT_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from postflow.sinks.partitions import finish_replacing, replace_partitions
from postflow.workspace import path_exists, reliable_checkpoint

# 2^48 ids per block: about 18.6 hours of time-ordered post ids. A 64-bit id
# leaves 65,536 blocks at most.
ID_BLOCK_BITS = 48


def id_block(id_col):
    return F.shiftright(id_col, ID_BLOCK_BITS)


class SummaryStore:
    """Summary table at ``path``."""

    schema = SUMMARY_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.stored_schema = StructType([*self.schema.fields, StructField("id_block", LongType())])

    def _shaped(self, summaries: DataFrame) -> DataFrame:
        """Summaries in the columns of the store."""
        return summaries.select(*SUMMARY_COLUMNS)

    def _raw(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(self.path).where(F.col("_id").isNotNull())

    def read(self) -> DataFrame:
        """The stored rows."""
        return self._raw().select(*self.schema.fieldNames())

    def seed(self, summaries: DataFrame) -> None:
        """Write existing summaries (already one row per id) as the initial store.

        A store that was written stays as it is; one whose seeding did not end
        gets the rows it lacks.
        """
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            self._append(self._unstored(summaries.withColumn("id_block", id_block(F.col("_id")))))

    def _append(self, rows: DataFrame) -> None:
        """Write rows in ranges of blocks and ids, so that a block gets few files."""
        ranged = self._shaped(rows).withColumn("id_block", id_block(F.col("_id"))).repartitionByRange("id_block", "_id")
        ranged.sortWithinPartitions("id_block", "_id").write.mode("append").partitionBy("id_block").parquet(self.path)

    def _one_per_id(self, summaries: DataFrame, order_cols: list[str] | None) -> DataFrame:
        candidates = summaries.withColumn("id_block", id_block(F.col("_id")))
        order = F.struct(*order_cols) if order_cols else F.lit(0)
        payload = F.struct(*[c for c in SUMMARY_COLUMNS if c != "_id"])
        return candidates.groupBy("_id", "id_block").agg(F.min_by(payload, order).alias("p")).select("_id", "p.*", "id_block")

    def _in_blocks_of(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all blocks that ``rows`` has ids in; other folders aren't read."""
        blocks = [r.id_block for r in rows.select("id_block").distinct().collect()]
        return self._raw().where(F.col("id_block").isin(blocks))

    def _unstored(self, one_per_id: DataFrame) -> DataFrame:
        stored = self._in_blocks_of(one_per_id).select("_id", "id_block")
        return one_per_id.join(stored, ["_id", "id_block"], "left_anti")

    def new_rows(self, summaries: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
        """Rows of ``summaries`` whose id is not stored, one per id.

        With ``order_cols``, the first row of each id in that order is taken;
        otherwise any one of its rows.
        """
        return self._unstored(self._one_per_id(summaries, order_cols))

    def merge(self, summaries: DataFrame, order_cols: list[str] | None = None) -> None:
        """Append one row for each id of ``summaries`` the store lacks.

        The per-id candidates are persisted for the merge, so the job that
        finds the touched blocks and the write share one computation.
        """
        candidates = self._one_per_id(summaries, order_cols).persist()
        try:
            self._append(self._unstored(candidates))
        finally:
            candidates.unpersist()

    def _rewrite(self, rows: DataFrame, touched: DataFrame) -> None:
        replace_partitions(rows, touched, self.path, "id_block", self.stored_schema)

    def finish(self) -> None:
        """Complete a replacement or erasure that a crash interrupted."""
        finish_replacing(self.spark, self.path, "id_block", self.stored_schema)

    def replace(self, summaries: DataFrame) -> None:
        """Let each of ``summaries`` (one per id) take the place of the stored row of its id, or be added.

        Only blocks with a row that differs are rewritten, so a second run
        writes nothing.
        """
        self.finish()
        new = reliable_checkpoint(self._shaped(summaries).withColumn("id_block", id_block(F.col("_id"))))
        stored = self._in_blocks_of(new)
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in self.stored_schema.fieldNames() if c not in ("_id", "id_block")]
        keys = (F.col("n._id") == F.col("s._id")) & (F.col("n.id_block") == F.col("s.id_block"))
        for condition in same:
            keys = keys & condition
        changed = reliable_checkpoint(new.alias("n").join(stored.alias("s"), keys, "left_anti"))
        kept = self._in_blocks_of(changed).join(changed.select("_id", "id_block"), ["_id", "id_block"], "left_anti")
        self._rewrite(kept.unionByName(changed), changed)

    def erase(self, ids: DataFrame) -> None:
        """Remove the rows whose id is in the ``_id`` column of ``ids``; only their blocks are rewritten."""
        self.finish()
        wanted = ids.select("_id", id_block(F.col("_id")).alias("id_block"))
        gone = reliable_checkpoint(self._raw().select("_id", "id_block").join(wanted, ["_id", "id_block"], "left_semi"))
        self._rewrite(self._in_blocks_of(gone).join(gone, ["_id", "id_block"], "left_anti"), gone)


class DocumentStore(SummaryStore):
    """The same store with one JSON document per post, the form in which a document store serves it.

    A document has the fields of a summary; null fields are left out.
    """

    schema = DOCUMENT_SCHEMA

    def _shaped(self, summaries: DataFrame) -> DataFrame:
        return summaries.select("_id", F.to_json(F.struct(*SUMMARY_COLUMNS)).alias("document"))
