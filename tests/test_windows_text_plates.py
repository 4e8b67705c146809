"""Time windows, tokens and case mapping, plates, batched inference."""

from __future__ import annotations

from datetime import timezone

import pytest
from pyspark.sql import functions as F
from tramo.functions.text import tokens
from tramo.operators.udfs import BatchSizeError, batched_inference
from tramo.plans.radar import utc_day, utc_hour
from tramo.plans.text import tokenize, uppercase


def _temps(spark):
    rows = [(0, 3), (9, 4), (10, 5), (35, 7)]
    return spark.createDataFrame(rows, "t BIGINT, temp BIGINT").select(
        F.timestamp_seconds("t").alias("ts"), "temp"
    )


def _secs(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def test_tokens_split_on_all_white_space(spark):
    line = "a\tb  c d\u001ce f　g\u0085h ¿Qué? casa, "
    df = spark.createDataFrame([(1, line), (2, ""), (3, " \t ")], "line_no BIGINT, value STRING")
    got = [(r["line_no"], r["pos"], r["token"]) for r in tokenize(df).orderBy("line_no", "pos").collect()]
    assert [t for _, _, t in got] == line.split()
    assert [p for _, p, _ in got] == list(range(len(line.split())))


def test_uppercase_full_case_mapping(spark):
    df = spark.createDataFrame([(1, 0, "straße"), (1, 1, "vivía"), (1, 2, "ñu,")], "line_no BIGINT, pos INT, token STRING")
    got = [r["word"] for r in uppercase(df).orderBy("pos").collect()]
    assert got == ["STRASSE", "VIVÍA", "ÑU,"]


def test_batched_inference_limits_batches(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "x BIGINT").coalesce(1)

    def load():
        return lambda batch: [x * 10 if len(batch) <= 2 else None for x in batch]

    out = batched_inference(df, load, "x", "y", "bigint", batch_size=2).orderBy("x").collect()
    assert [r["y"] for r in out] == [0, 10, 20, 30, 40]


def test_batched_inference_rejects_wrong_count(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "x BIGINT")
    with pytest.raises(Exception, match="results for"):
        batched_inference(df, lambda: (lambda b: b[:-1]), "x", "y", "bigint", batch_size=2).collect()
    assert BatchSizeError.__name__ == "BatchSizeError"


def test_tokens_expression(spark):
    (toks,) = spark.createDataFrame([("  a  b ",)], "v STRING").select(tokens(F.col("v"))).first()
    assert toks == ["a", "b"]



def test_batched_inference_keeps_nulls_from_the_model(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x bigint")
    out = batched_inference(df, lambda: (lambda b: [v + 1 for v in b]), "x", "y", "bigint", batch_size=2)
    assert {(r["x"], r["y"]) for r in out.collect()} == {(1, 2), (None, None), (3, 4)}


def test_hours_and_days_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT TIMESTAMP '2026-03-02 01:30:00+00:00' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off
    try:
        row = df.select(F.unix_seconds(utc_hour("ts")).alias("h"), utc_day("ts").cast("string").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["h"] % 3600, row["d"]) == (0, "2026-03-02")
