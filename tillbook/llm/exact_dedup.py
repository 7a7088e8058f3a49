"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest, so a new batch
meets it in a sort-merge anti-join that never shuffles what is already indexed. Digests the
index lacks are appended; every row then learns which row keeps its text.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.storage import written


class DigestIndex:
    """Digests seen so far, with the id that keeps each text and the batch that brought it.

    ``location`` is a folder every executor can reach. The same location opened in a later
    session continues the same index; ``id_type`` (the SQL type of the ids) and ``buckets`` are fixed
    when the index is created. Choose about a bucket for each million of texts you expect.
    """

    def __init__(self, spark: SparkSession, location: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:20]}"
        quoted = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_missing(self, digests: DataFrame, batch: str) -> None:
        """Add the rows (digest, keep_id) whose digest is new, under the name of their batch."""
        new = digests.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id", F.lit(batch)).repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", salts: int = 64, batch: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical; null counts as empty. Of equal texts new to the index, the
    row with the largest id is kept (null ids are smallest); texts the index already holds keep
    the row it names, and no row of this batch. ``group_size`` counts the equal rows of this
    batch.

    The index is written before the caller has stored the result. So give each batch a name of its own
    and repeat a failed one under the same name: what the index learned from it still counts as new.
    Without ``batch``, every call is a new batch. Rows repeating both id and text cannot be told apart and share one decision. Other
    columns are ignored, and an empty table gives an empty result.

    A text may fill a third of the table: counts are combined before each shuffle, and the rows
    of one text are spread over ``salts`` groups when they meet their decision.
    """
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("salt"),
        ),
        "digests",
    )
    parts = rows.groupBy("digest", "salt").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    texts = parts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    batch = batch or uuid.uuid4().hex
    index.append_missing(texts, batch)
    decided = texts.drop("keep_id").join(index.read(), "digest")
    spread = parts.select("digest", "salt").join(decided, "digest")
    return rows.join(spread, ["digest", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("batch") == batch)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _row_key(row_id: Column, digest: Column) -> Column:
    """Id and digest as one string that is never null."""
    return F.concat(F.coalesce(F.concat(F.lit("="), row_id.cast("string")), F.lit("-")), F.lit(":"), digest)


def without_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, one for each text, with all their columns."""
    decisions = deduplicate(docs, index, id_col, text_col, batch=batch)
    key = "_".join(["row_key", *docs.columns])  # no column has this name
    kept = decisions.filter("kept").select(_row_key(F.col(id_col), F.col("text_sha256")).alias(key))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    keyed = docs.withColumn(key, _row_key(F.col(id_col), digest))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
