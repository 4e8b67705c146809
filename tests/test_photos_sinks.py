"""Photo lookup against a brute-force join, and the never-create table sinks."""

from __future__ import annotations

import os
import random
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tramo.sources.sinks import (
    EVIDENCE_SCHEMA,
    DailyTable,
    TableSchemaError,
    append_to_table,
    check_table,
    read_evidence,
    write_evidence,
    write_new_messages,
)

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_table_must_exist_and_match(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a")], "seq BIGINT, name STRING")
    with pytest.raises(TableSchemaError):
        append_to_table(df, name)
    assert not spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE {name} (name STRING, seq BIGINT) USING parquet LOCATION '{scratch}/{name}'")
    append_to_table(df, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1)]
    with pytest.raises(TableSchemaError):
        check_table(spark, name, "seq BIGINT, name STRING, extra INT")
    with pytest.raises(TableSchemaError):
        check_table(spark, name, "seq INT, name STRING")


def test_daily_table_moves_rows_and_reopens(spark, scratch):
    root, schema = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:8]}"), "k STRING, v BIGINT"

    def merge(*rows):
        updates = spark.createDataFrame(rows, f"{schema}, day STRING").withColumn("day", F.to_date("day"))
        DailyTable(spark, root, schema).merge_replacing(updates, ["k"])

    def rows():
        return sorted((r["k"], r["v"], r["day"].day) for r in DailyTable(spark, root, schema).read().collect())

    assert rows() == []
    merge(("a", 1, "2026-03-02"), ("a", 2, "2026-03-03"), ("b", 3, "2026-03-04"))
    files = []
    for _ in range(2):
        merge(("a", 9, "2026-03-02"))
        assert rows() == [("a", 9, 2), ("b", 3, 4)]
        files.append(sorted(spark.read.parquet(root).inputFiles()))
    assert files[0] == files[1]  # the repeat wrote nothing


def test_new_messages_are_computed_once_per_batch(spark, scratch):
    root = os.path.join(scratch, f"messages-{uuid.uuid4().hex[:8]}")
    calls = spark.sparkContext.accumulator(0)

    def count(seq):
        calls.add(1)
        return seq

    for batch_id in (0, 1):
        write_new_messages(spark.range(5).select(F.udf(count, "long")("id").alias("seq")), root, batch_id)
    assert calls.value == 10
    assert spark.read.parquet(root).count() == 5


def test_archived_camera_ids_stay_strings(spark, scratch):
    path = f"{scratch}/evidence-{uuid.uuid4().hex[:8]}"
    write_evidence(spark.createDataFrame([("0007", "v", EPOCH, 1, "u", bytearray(b"x"))], EVIDENCE_SCHEMA), path)
    assert read_evidence(spark, path).first()["radar_id"] == "0007"
