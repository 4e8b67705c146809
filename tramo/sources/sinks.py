"""Sinks: warehouse tables that must already exist, daily merge tables,
evidence archives, and idempotent per-batch writes for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tramo.session import stored


class TableSchemaError(RuntimeError):
    """The target table is missing or its columns differ from what the job writes."""


def _schema_map(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_table(spark: SparkSession, table: str, expected: StructType | str) -> list[str]:
    """Verify that ``table`` exists with exactly the expected columns and types.

    Column order may differ.  Returns the table's column order.  Raises
    :class:`TableSchemaError` otherwise; nothing is created or written.
    """
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    if not spark.catalog.tableExists(table):
        raise TableSchemaError(f"table {table} does not exist; it is never created by this job")
    actual = spark.table(table).schema
    want, have = _schema_map(expected), _schema_map(actual)
    if want != have:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        raise TableSchemaError(
            f"table {table} does not match: missing {missing}, extra {extra}, wrong type {wrong}"
        )
    return [f.name for f in actual.fields]


def append_to_table(df: DataFrame, table: str, expected: StructType | str | None = None) -> None:
    """Append rows to an existing table, never creating it.

    ``insertInto`` matches columns by position, so the columns are first put
    in the table's order.
    """
    spark = df.sparkSession
    order = check_table(spark, table, expected if expected is not None else df.schema)
    df.select(*order).write.insertInto(table)


def write_batch_idempotently(
    df: DataFrame, root: str, batch_id: int, within: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write one micro-batch so that a retry of the same batch replaces, not duplicates.

    Rows land in ``root/batch_id=<id>``, below one folder level for each column
    of ``within``; with dynamic partition overwrite a retried batch overwrites
    only its own partitions.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, "batch_id")
        .format(fmt)
        .save(root)
    )


def write_new_messages(df: DataFrame, root: str, batch_id: int) -> None:
    """Like :func:`write_batch_idempotently`, one row per ``seq`` over all batches.

    ``df`` is computed once, as it may decode a whole micro-batch to find a few messages.
    """
    df = df.persist()
    try:
        new = df.dropDuplicates(["seq"])
        if path_exists(df.sparkSession, root):
            bounds = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
            stored = df.sparkSession.read.schema("seq BIGINT, batch_id BIGINT").parquet(root)
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("seq").between(bounds["lo"], bounds["hi"]))
            new = new.join(earlier.select("seq"), "seq", "left_anti").select(*df.columns)
        write_batch_idempotently(new, root, batch_id)
    finally:
        df.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows of one batch written by :func:`write_batch_idempotently` (empty if none)."""
    path = f"{root}/batch_id={int(batch_id)}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


EVIDENCE_SCHEMA = (
    "radar_id STRING, vehicle_id STRING, window_start TIMESTAMP, photo_id BIGINT, image_url STRING, image BINARY"
)


def read_evidence(spark: SparkSession, path: str) -> DataFrame:
    """Photos archived per camera, by :func:`write_evidence` or a live job; camera ids stay strings."""
    columns = StructType.fromDDL(EVIDENCE_SCHEMA).fieldNames()
    return spark.read.schema(EVIDENCE_SCHEMA).parquet(path).select(*columns)


def write_evidence(notices: DataFrame, path: str) -> None:
    """Archive photos of ticketed passes as Parquet partitioned by ``radar_id``."""
    (
        notices.select("radar_id", "vehicle_id", "window_start", "photo_id", "image_url", "image")
        .write.mode("append")
        .partitionBy("radar_id")
        .parquet(path)
    )


def store_photos(photos: DataFrame, table: str, buckets: int) -> None:
    """Add photos to a table bucketed by ``photo_id``, which is created if it is new.

    Looking up photos by id in it moves the ids to the images, never the images: each
    task reads one bucket.  Choose ``buckets`` so that one holds some hundred MB.
    """
    dealt = photos.repartition(buckets, "photo_id")
    dealt.write.mode("append").bucketBy(buckets, "photo_id").sortBy("photo_id").saveAsTable(table)


class DailyTable:
    """A Parquet table partitioned by ``day`` whose rows are replaced key by key.

    ``schema`` lists the columns beside ``day``.  A merge rewrites only the days that it
    changes.  If it fails half way, running it again completes it.  One merge may run at
    a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"{schema}, day DATE"
        self.columns = StructType.fromDDL(self.schema).fieldNames()

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        # A day that lost all its rows keeps one without values.
        return self.spark.read.schema(self.schema).parquet(self.root).na.drop("all", subset=self.columns[:-1])

    def merge_replacing(self, updates: DataFrame, keys: list[str], since: DataFrame | None = None) -> None:
        """Replace, for every key present in ``updates``, all rows of that key on all days.

        Keys absent from ``updates`` keep their rows.  Repeating a merge writes nothing.
        ``since`` has one row per key to replace and, beside the keys, a column of the
        table: rows with a smaller value in it stay as well.
        """
        new = stored(updates.select(*self.columns), "updates")
        since = new.select(*keys).distinct() if since is None else since
        replaced = since.select(*[F.col(c).alias(f"_{c}") for c in since.columns])
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        for column in set(since.columns) - set(keys):
            same_key &= F.col(column) >= F.col(f"_{column}")
        old = self.read()
        both = new.withColumn("_n", F.lit(1)).unionByName(old.join(replaced, same_key, "left_semi").withColumn("_n", F.lit(-1)))
        differing = both.groupBy(*self.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
        changed = stored(differing.select("day").distinct(), "changed-days")
        if not changed.head(1):
            return
        merged = old.join(replaced, same_key, "left_anti").unionByName(new).join(changed, "day", "right")
        # Stored first, as the days that are read here are overwritten below.
        staged = stored(merged.select(*self.columns).hint("rebalance", "day"), "merged-days")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.root)
