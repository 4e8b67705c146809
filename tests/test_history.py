"""The verdict history: only passes that new readings can change are judged again."""

from __future__ import annotations

from pyspark.sql import functions as F

from tramo import session
from tramo.operators import traffic
from tramo.plans import history
from tramo.sources.sinks import DailyTable

MIDNIGHT = 1_772_496_000  # 2026-03-03 00:00:00 UTC


def _readings(spark, *rows):
    """Readings made up for the test: vehicle and seconds after midnight, numbered in order of arrival."""
    numbered = [(seq, vehicle, MIDNIGHT + at, 30.0 + seq) for seq, (vehicle, at) in enumerate(rows)]
    readings = spark.createDataFrame(numbered, "seq BIGINT, vehicle_id STRING, at BIGINT, speed DOUBLE")
    place = F.array(F.lit(1.0), F.col("speed")).alias("location")
    return readings.select("seq", F.timestamp_seconds("at").alias("ts"), F.lit("cam-1").alias("radar_id"), "vehicle_id", "speed", place)


def _rows(df):
    return sorted(map(tuple, df.select(*traffic.VERDICT_COLUMNS).collect()))


def test_late_readings_join_extend_and_move_passes(spark):
    arrivals = [("a", -100), ("a", -8), ("a", 9), ("b", 5), ("c", -50), ("c", 60)]
    arrivals += [("a", 0), ("b", -4), ("c", 70)]  # joins two passes, moves one to the day before, starts a new one
    arrivals += [("b", -4), ("a", 18), ("d", 1)]
    readings = _readings(spark, *arrivals).localCheckpoint()
    table = DailyTable(spark, session.run_dir(spark, "history-test"), history.VERDICT_SCHEMA)
    for lo, hi in ((0, 6), (6, 9), (6, 9), (9, 12)):  # one run is repeated
        history.merge_verdicts(table, readings.where(f"seq < {lo}"), readings.where(f"seq >= {lo} AND seq < {hi}"))
        assert _rows(table.read()) == _rows(traffic.speed_verdicts(readings.where(f"seq < {hi}")))


def test_finished_passes_are_not_judged_again(spark):
    readings = _readings(spark, ("a", 0), ("a", 100), ("a", 105), ("b", 0), ("a", 112), ("b", 50)).localCheckpoint()
    earlier, new = readings.where("seq < 4"), readings.where("seq >= 4")
    table = DailyTable(spark, session.run_dir(spark, "history-test"), history.VERDICT_SCHEMA)
    history.merge_verdicts(table, readings.limit(0), earlier)
    again = history.readings_since(earlier, history.changed_since(table, new))
    assert sorted(r["seq"] for r in again.collect()) == [1, 2]
