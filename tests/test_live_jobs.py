"""Warehouse ingest and the enforcement job: tables, restarts, retries and photos that arrive late."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest

from tramo import tables
from tramo.sources.streams import drain, message_stream
from tramo.streaming import  temperature

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.fixture
def base(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def _table(spark, base, schema):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{base}/table'")
    return name


# Made-up messages; the second is broken on purpose.
GOOD = b'{"vehicle_id": "A", "speed": 50, "location": [1, 2]}'
BAD = b"{broken"


def _send(spark, base, *messages):
    rows = [(seq, EPOCH + timedelta(seconds=seq), "cam", bytearray(body)) for seq, body in messages]
    spark.createDataFrame(rows, tables.RADAR_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
    return message_stream(spark, f"{base}/in", tables.RADAR_MESSAGE_SCHEMA, max_files_per_trigger=1)


def test_copy_in_a_later_batch_counts_once(spark, base):
    def send(*messages):
        rows = [(seq, EPOCH + timedelta(seconds=at), "s", bytearray(b'{"temp": 1}')) for seq, at in messages]
        schema = tables.TEMPERATURE_MESSAGE_SCHEMA
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/source")
        stream = message_stream(spark, f"{base}/source", schema)
        drain(temperature.start_windows_without_late(stream, f"{base}/windows", f"{base}/checkpoint"))
        return {r.window_start.second: r.n for r in temperature.window_sums(spark.read.parquet(f"{base}/windows")).collect()}

    assert send((1, 1), (2, 2), (2, 2)) == {0: 2}
    assert send((2, 2), (1, 1), (3, 3), (4, 31), (5, 4)) == {0: 3, 30: 1}  # the last one is late
    assert send((6, 35), (7, 5)) == {0: 3, 30: 2}
