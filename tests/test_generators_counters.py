"""Row generator (UDTF), observed verdict counters, section waypoints, sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import udtf
from tramo.operators.traffic import observe_verdict_counts
from tramo.operators.udfs import generate_rows
from tramo.sources.files import console_stream, literal_table, read_text, show
from tramo.sources.streams import drain


@udtf(returnType="pos INT, text STRING")
class SplitTexts:
    def eval(self, texts):
        for i, t in enumerate(texts or []):
            yield i, t


def test_generate_rows_keeps_order_and_skips_empty(spark):
    df = spark.createDataFrame([(1, ["A", "B"]), (2, []), (3, None)], "photo_id BIGINT, texts ARRAY<STRING>")
    out = generate_rows(df, SplitTexts, "texts", keep=("photo_id",)).orderBy("photo_id", "pos").collect()
    assert [tuple(r) for r in out] == [(1, 0, "A"), (1, 1, "B")]


def test_observed_counters_count_once(spark, scratch):
    df = spark.createDataFrame([(True,), (False,), (False,)], "is_Ticketed BOOLEAN")
    observed, obs = observe_verdict_counts(df)
    observed.write.mode("overwrite").parquet(os.path.join(scratch, "observed"))
    assert obs.get == {"fined": 1, "non_fined": 2}


def test_text_and_literal_sources(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("En un lugar de la Mancha,\nen  otra\n")
    assert [r["value"] for r in read_text(spark, path).collect()] == ["En un lugar de la Mancha,", "en  otra"]
    assert literal_table(spark, [("User1", 1)], "user STRING, value BIGINT").count() == 1


def test_console_shows_whole_values(spark, scratch, capsys):
    rows = literal_table(spark, [("a" * 40,), ("b",)], "value STRING")
    show(rows, n=1)
    assert "a" * 40 in capsys.readouterr().out
    folder = os.path.join(scratch, "console")
    rows.write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("value STRING").parquet(f"{folder}/in")
    query = drain(console_stream(stream, f"{folder}/checkpoint"))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
