"""Streaming temperature windows and the exact per-message lateness rule."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tramo.operators.decode import extract_temperatures
from tramo.operators.windows import hold_open, original_times, sliding, tumbling, watermark_met
from tramo.sources import sinks

DEFAULT_DELAY_SECONDS = 3 * 3600.0


def temperature_stream(messages: DataFrame, delay_seconds: float, hold_seconds: float) -> DataFrame:
    """Valid temperatures of a message stream, copies dropped, with times moved by :func:`hold_open`."""
    wm = hold_open(messages.select("seq", "ts", "sensor_id", "value"), "ts", delay_seconds, hold_seconds)
    t = extract_temperatures(wm.dropDuplicates(["seq", "ts"]), dedupe=False)
    return t.filter(F.col("temp").isNotNull())


def _sums():
    return (F.sum("temp").alias("temp_sum"), F.count(F.lit(1)).alias("n"))


def tumbling_stream(messages: DataFrame, size_seconds: float = 10.0, delay_seconds: float = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """10 s window sums of all sensors, each window emitted once when it closes."""
    temps = temperature_stream(messages, delay_seconds, size_seconds)
    return original_times(tumbling(temps, "ts", size_seconds, [], *_sums()), size_seconds)


def sliding_stream(
    messages: DataFrame,
    size_seconds: float = 60.0,
    period_seconds: float = 20.0,
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Per-sensor sliding sums, each window emitted once when it closes."""
    hold = math.ceil(size_seconds / period_seconds) * period_seconds  # keeps the windows' alignment
    temps = temperature_stream(messages, delay_seconds, hold)
    return original_times(sliding(temps, "ts", size_seconds, period_seconds, ["sensor_id"], *_sums()), hold)


def windows_without_late(
    temperatures: DataFrame, size_seconds: float = 10.0, progress: int | None = None
) -> DataFrame:
    """Tumbling sums under a watermark that moves with every message, without allowed lateness.

    ``temperatures`` holds decoded messages, invalid ones with a null ``temp``.
    A message is late when its window ends at or before the largest ts of all
    earlier messages; ``progress`` is that ts before the first one, in microseconds.  Returns, for
    each window with messages, ``temp_sum`` and ``n`` of those in time and how many
    valid ones were ``dropped``.
    """
    met = watermark_met(temperatures, progress)
    size_us = int(size_seconds * 1_000_000)
    ts_us = F.unix_micros("ts")
    window_end_us = ts_us - F.pmod(ts_us, F.lit(size_us)) + F.lit(size_us)
    late = F.coalesce(window_end_us <= F.unix_micros("watermark_ts"), F.lit(False))
    valid = F.col("temp").isNotNull()
    return tumbling(
        met,
        "ts",
        size_seconds,
        [],
        F.sum(F.when(~late, F.col("temp"))).alias("temp_sum"),
        F.count_if(valid & ~late).alias("n"),
        F.count_if(valid & late).alias("dropped"),
    )


#: The largest seq and time (in microseconds) of all messages so far.
PROGRESS = "seq BIGINT, latest BIGINT"


def start_windows_without_late(
    messages: DataFrame, path: str, checkpoint: str, size_seconds: float = 10.0
) -> StreamingQuery:
    """Run :func:`windows_without_late` on a stream that arrives in seq order.

    Each micro-batch stores its share of the windows under ``path``; read them
    with :func:`window_sums`.  How far it came goes beside the checkpoint, and the next
    one reads only that.  A message whose seq an earlier batch has passed is a copy.
    Query listeners receive the number of late messages of each batch as the metric
    ``dropped`` of ``late_messages``.
    """
    reached = f"{checkpoint.rstrip('/')}-progress"

    def process(batch: DataFrame, batch_id: int) -> None:
        last = sinks.read_batch(batch.sparkSession, reached, batch_id - 1, StructType.fromDDL(PROGRESS)).first()
        seq, latest = last or (None, None)
        new = batch if seq is None else batch.where(F.col("seq") > seq)
        windows = windows_without_late(extract_temperatures(new), size_seconds, latest)
        counted = windows.observe("late_messages", F.sum("dropped").alias("dropped"))
        sinks.write_batch_idempotently(counted, path, batch_id)
        now = new.agg(F.greatest(F.max("seq"), F.lit(seq)).alias("seq"), F.greatest(F.unix_micros(F.max("ts")), F.lit(latest)).alias("latest"))
        sinks.write_batch_idempotently(now, reached, batch_id)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).start()


def window_sums(parts: DataFrame) -> DataFrame:
    """Window sums of all messages in time, from the shares of all micro-batches."""
    sums = parts.groupBy("window_start", "window_end").agg(F.sum("temp_sum").alias("temp_sum"), F.sum("n").alias("n"))
    return sums.where("n > 0")
