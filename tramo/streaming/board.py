"""A live board of every camera, kept from published verdict messages alone.

Messages may come in any order and more than once.  Each micro-batch stores the
verdicts that no earlier batch had, then writes the whole board anew: the last
board plus those verdicts.  A display reads one row per camera.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tramo.functions.messages import ISO_TIMESTAMP
from tramo.sources.sinks import path_exists, read_batch, write_batch_idempotently
from tramo.sources.streams import sized_by_data
from tramo.streaming.enforcement import NOTICE_SCHEMA, VERDICT_KEY, time_range

_TICKET = (
    "last_fined_at TIMESTAMP, vehicle_id STRING, avg_speed DOUBLE, coordinates ARRAY<DOUBLE>, "
    "license_plate STRING, image_url STRING"
)
_BOARD = f"radar_id STRING, passes BIGINT, fined BIGINT, ticket STRUCT<{_TICKET}>"


def decode_verdicts(messages: DataFrame) -> DataFrame:
    """Verdicts of published messages; messages that hold none are left out."""
    options = {"timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"}
    verdict = F.from_json(F.col("value").cast("string"), NOTICE_SCHEMA, options)
    return messages.select(verdict.alias("verdict")).select("verdict.*").dropna(subset=VERDICT_KEY)


@dataclass(frozen=True)
class CameraBoard:
    """The board stored under ``root``, a folder that all executors share."""

    spark: SparkSession
    root: str

    def _last_batch(self, before: int | None = None) -> int:
        path = f"{self.root}/boards"
        if not path_exists(self.spark, path):
            return -1
        batches = self.spark.read.schema("batch_id BIGINT").parquet(path)
        if before is not None:
            batches = batches.where(F.col("batch_id") < before)
        last = batches.agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def _board(self, batch_id: int) -> DataFrame:
        return read_batch(self.spark, f"{self.root}/boards", batch_id, StructType.fromDDL(_BOARD))

    def _new_verdicts(self, messages: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/verdicts"
        new = decode_verdicts(messages).dropDuplicates(VERDICT_KEY)
        schema = new.schema
        if path_exists(self.spark, path):
            first, last = time_range(new, "window_start", "window_start")
            stored = self.spark.read.schema(f"{NOTICE_SCHEMA}, batch_id BIGINT").parquet(path)
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("window_start").between(first, last))
            new = new.join(earlier.select(*VERDICT_KEY), VERDICT_KEY, "left_anti")
        write_batch_idempotently(new, path, batch_id)
        return read_batch(self.spark, path, batch_id, schema)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Count the verdicts of one micro-batch; running it again changes nothing."""
        ticket = F.struct(
            F.col("window_end").alias("last_fined_at"),
            "vehicle_id", "avg_speed", "coordinates", "license_plate", "image_url",
        )
        new = self._new_verdicts(messages, batch_id).select(
            "radar_id",
            F.lit(1).cast("bigint").alias("passes"),
            F.col("is_Ticketed").cast("bigint").alias("fined"),
            F.when(F.col("is_Ticketed"), ticket).alias("ticket"),
        )
        old = self._board(self._last_batch(before=batch_id))
        board = old.unionByName(new).groupBy("radar_id").agg(
            F.sum("passes").alias("passes"), F.sum("fined").alias("fined"), F.max("ticket").alias("ticket")
        )
        write_batch_idempotently(board, f"{self.root}/boards", batch_id)

    def start(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sized_by_data(self.add)).start()

    def read(self) -> DataFrame:
        """One row per camera: its passes, its tickets, and its latest ticket (nulls if none)."""
        return self._board(self._last_batch()).select("radar_id", "passes", "fined", "ticket.*")
