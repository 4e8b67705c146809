"""Streaming verdicts on small built streams: late data, batches equal batch job."""

from __future__ import annotations

import json
import os
import time
import uuid
from datetime import datetime, timedelta, timezone

from tramo import tables
from tramo.operators.decode import valid_readings
from tramo.operators.traffic import speed_verdicts
from tramo.sources.streams import  message_number

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _write_file(spark, folder, rows):
    """rows: (seq, t_seconds, vehicle, speed); one file per call, in order."""
    data = [
        (
            seq,
            EPOCH + timedelta(seconds=t),
            "cam",
            bytearray(json.dumps({"vehicle_id": v, "speed": s, "location": [1.0, float(seq)]}).encode()),
        )
        for seq, t, v, s in rows
    ]
    spark.createDataFrame(data, tables.RADAR_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_partitions_with_equal_offsets_keep_their_messages(spark):
    df = spark.createDataFrame([(0, 5), (1, 5), (1, 6)], "partition int, offset long")
    assert df.select(message_number(df["partition"], df["offset"])).distinct().count() == 3
