"""Message stream sources and small helpers to drive streaming queries.

A message stream is any streaming DataFrame with the envelope
``seq BIGINT, ts TIMESTAMP, <source id> STRING, value BINARY``.  On a cluster
it usually comes from a broker (``format("kafka")`` with the envelope
projected from key/value/offset/timestamp); here the file source is used, one
file per arrival batch, read in arrival order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def message_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of message files as a stream, oldest file first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def message_number(partition: Column, offset: Column) -> Column:
    """One number per message of a topic, from its partition and offset."""
    return F.shiftleft(partition.cast("long"), 48) + offset


def message_position(number: Column) -> tuple[Column, Column]:
    """Partition and offset of a :func:`message_number`; offsets may be negative."""
    partition = F.shiftright(number + F.lit(1 << 47), 48)
    return partition.cast("int"), number - F.shiftleft(partition, 48)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, source_col: str) -> DataFrame:
    """Read a Kafka topic as the message envelope (needs the Kafka connector).

    ``seq`` holds the partition in its upper 16 bits and the offset below, so
    messages of different partitions never share one; it follows the order of
    arrival within a partition.  ``ts`` is the record timestamp; the key holds
    the source id.
    """
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "subscribe", topic
    ).load()
    return raw.select(
        message_number(F.col("partition"), F.col("offset")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias(source_col),
        F.col("value"),
    )


#: Let Spark choose the number of tasks by the size of the data, also for persisted results.
_SIZED_BY_DATA = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def sized_by_data(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` handler so that its queries get as many tasks as their data needs.

    Spark turns adaptive execution off in streaming queries, as their state has a fixed
    number of partitions.  What a handler does with a finished micro-batch has no
    state, yet would run and write files in that many tasks, however few rows there are.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {key: conf.get(key) for key in _SIZED_BY_DATA}
        for key, value in _SIZED_BY_DATA.items():
            conf.set(key, value)
        try:
            handle(batch, batch_id)
        finally:
            for key, value in before.items():
                conf.set(key, value)

    return run


@contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in at most two parts per core.

    Each part costs files and time in every micro-batch, however little it holds.  A query
    keeps its number of parts for good; a restart takes it from the checkpoint.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    parts = min(int(before), 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def drain(query: StreamingQuery, stop: bool = True) -> StreamingQuery:
    """Process everything available now (including the batches that close
    windows after the watermark moved), then optionally stop the query."""
    try:
        query.processAllAvailable()
    finally:
        if stop:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


class LateRowCounter(StreamingQueryListener):
    """Counts the rows that stateful operators drop as late, over all batches.

    Register it with ``spark.streams.addListener`` before the query starts.
    Spark reports batches shortly after they end.
    """

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()

    def dropped(self, query: StreamingQuery) -> int:
        return self._dropped[str(query.runId)]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self._dropped[str(progress.runId)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
