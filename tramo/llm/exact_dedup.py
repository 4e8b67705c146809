"""Exact duplicates through a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest.  A new batch is
reduced to one row per text, joined against the index without moving the index
(sort-merge on its buckets), and what is not there yet is appended.

Two texts are equal when they are identical without white space.  Of equal
texts the longest original stays, then the smallest id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramo.llm.common import WHITE_SPACE, documents, saved, text_or_empty
from tramo.session import run_dir


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 (32 bytes) of the text without white space; null counts as empty."""
    bare = F.translate(text_or_empty(text), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare, 256))


class DigestIndex:
    """Digests of all texts seen so far, the id of the document that stayed and the batch that brought it.

    ``path`` lies on storage that all executors share; an existing index there
    is reopened.  ``buckets`` is fixed when the index is created: open it with
    the same number, about one bucket per 100 million texts to come.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self._spark = spark
        self._table = f"digest_index_{uuid.uuid4().hex}"
        self._buckets = buckets
        spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self._spark.table(self._table)

    def append_new(self, texts: DataFrame, batch: str = "") -> None:
        """Add (digest, keep_id) rows whose digest the index lacks.

        Running it again with the same rows adds nothing, so a job that was
        interrupted after the append can simply be repeated.
        """
        known = self.read().select("digest").hint("merge")
        fresh = texts.join(known, "digest", "left_anti").select("digest", "keep_id", F.lit(batch).alias("batch"))
        fresh.repartition(self._buckets, "digest").write.insertInto(self._table)
        self._spark.catalog.refreshTable(self._table)


def classify(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per input row: which document stays for its text.

    Returns doc_id, keep_id, group_size (rows of this batch with the text),
    kept and text_digest.  A text that an earlier batch brought in keeps that
    batch's document, so all its new rows are dropped.  Null texts count as
    empty.  Of rows repeated with the same id, one is kept.  Other columns are
    ignored.
    """
    rows = saved(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.length(text_or_empty()).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    # min over a struct: longest text, then smallest id; combined before the shuffle.
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    texts = saved(
        rows.groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
        .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"),
        "texts",
    )
    index.append_new(texts)
    settled = texts.withColumnRenamed("keep_id", "batch_id").join(index.read().drop("batch").hint("merge"), "digest")
    is_first = (F.col("row") == F.col("keep_row")) & F.col("batch_id").eqNullSafe(F.col("keep_id"))
    return rows.join(settled, "digest").select(
        "doc_id", "keep_id", "group_size", is_first.alias("kept"), F.col("digest").alias("text_digest")
    )


def new_documents(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents whose text is new, one per text, with all their columns.

    The texts are added to the index under the name of their ``batch``.  A job that
    failed before it stored the result can call this again with the same batch and gets
    the same documents.  Null texts count as empty.  Of equal texts the longest original
    stays, then the smallest id; rows without an id come last, and of rows that are
    alike in both any one stays.
    """
    row = docs.select(F.struct("*").alias("doc"), text_digest(docs["text"]).alias("digest"))
    best = Window.partitionBy("digest").orderBy(
        F.length(text_or_empty(F.col("doc.text"))).desc(), F.col("doc.doc_id").asc_nulls_last()
    )
    # The rank limit also applies before the shuffle, so each task sends one row per text.
    firsts = row.withColumn("rank", F.row_number().over(best)).where("rank = 1")
    known = index.read().where(~F.col("batch").eqNullSafe(F.lit(batch))).select("digest").hint("merge")
    fresh = saved(firsts.join(known, "digest", "left_anti").select("doc", "digest"), "new-documents")
    index.append_new(fresh.select("digest", F.col("doc.doc_id").alias("keep_id")), batch)
    return fresh.select("doc.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document against a fresh index.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    return classify(documents(spark, data_dir), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256")
    )
