"""Session cutting and speed verdicts, against fixtures and a brute-force model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tramo.operators.sessions import session_summaries
from tramo.operators.traffic import speed_verdicts, verdict_counts

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _readings(spark, rows):
    """rows: (vehicle, t_seconds, seq, speed, radar)."""
    data = [
        (radar, v, EPOCH + timedelta(seconds=t), seq, float(speed), [float(seq), -float(seq)])
        for v, t, seq, speed, radar in rows
    ]
    return spark.createDataFrame(
        data, "radar_id STRING, vehicle_id STRING, ts TIMESTAMP, seq BIGINT, speed DOUBLE, location ARRAY<DOUBLE>"
    )


FIXTURE = [
    ("slow01", 0, 1, 30, "r"), ("slow01", 1, 2, 35, "r"),
    ("edge40", 0, 3, 30, "r"), ("edge40", 1, 4, 50, "r"),
    ("fast01", 0, 5, 30, "r"), ("fast01", 1, 7, 45, "r"), ("fast01", 1, 6, 60, "r"),
    ("twice1", 0, 8, 80, "r"), ("twice1", 10, 9, 20, "r"),
]


def test_fixture_verdicts(spark):
    out = speed_verdicts(_readings(spark, FIXTURE), gap_seconds=10, limit=40).collect()
    got = {
        (r["vehicle_id"], int((r["window_start"].replace(tzinfo=timezone.utc) - EPOCH).total_seconds())): (
            int((r["window_end"].replace(tzinfo=timezone.utc) - EPOCH).total_seconds()),
            r["avg_speed"],
            r["coordinates"][0],
            r["is_Ticketed"],
            r["n_readings"],
        )
        for r in out
    }
    assert got == {
        ("slow01", 0): (11, 32.5, 2.0, False, 2),
        ("edge40", 0): (11, 40.0, 4.0, False, 2),
        ("fast01", 0): (11, 45.0, 7.0, True, 3),
        ("twice1", 0): (10, 80.0, 8.0, True, 1),
        ("twice1", 10): (20, 20.0, 9.0, False, 1),
    }
    counts = verdict_counts(speed_verdicts(_readings(spark, FIXTURE))).first()
    assert (counts["fined"], counts["non_fined"]) == (2, 3)


def _brute_force(rows, gap):
    """Sessions by a plain sort and scan, in integer milliseconds."""
    by_key = {}
    for v, t, seq, speed, radar in rows:
        by_key.setdefault((radar, v), []).append((round(t * 1000), seq, speed))
    gap_ms = gap * 1000
    out = set()

    def emit(key, cur):
        out.add((key, cur[0][0] / 1000, (cur[-1][0] + gap_ms) / 1000, len(cur), cur[0][1], cur[-1][1]))

    for key, evs in by_key.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] < gap_ms:
                cur.append(e)
            else:
                emit(key, cur)
                cur = [e]
        emit(key, cur)
    return out


def test_matches_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    for v in ["000000", "aa", "bb", "Bb"]:
        t = 0.0
        for _ in range(400 if v == "000000" else 60):
            t += rnd.choice([0.5, 1, 3, 9.999, 10, 10.001, 25, 0])
            seq += 1
            rows.append((v, round(t, 3), seq, rnd.uniform(20, 90), rnd.choice(["r1", "r2"])))
    df = _readings(spark, rows)
    want = _brute_force(rows, 10)
    for bucket in (10, 30, 3600):
        got = session_summaries(df, ["radar_id", "vehicle_id"], gap_seconds=10, bucket_seconds=bucket).collect()
        got_set = {
            (
                (r["radar_id"], r["vehicle_id"]),
                round((r["window_start"].replace(tzinfo=timezone.utc) - EPOCH).total_seconds(), 3),
                round((r["window_end"].replace(tzinfo=timezone.utc) - EPOCH).total_seconds(), 3),
                r["n_readings"],
                r["first_seq"],
                r["last_seq"],
            )
            for r in got
        }
        assert got_set == want, f"bucket {bucket}"


def test_result_does_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [("v%d" % (i % 5), i * 0.7, i, rnd.uniform(25, 90), "r") for i in range(500)]
    df = _readings(spark, rows)

    def rows_of(d):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in speed_verdicts(d).collect()}

    a = rows_of(df)
    assert a == rows_of(df.repartition(7, F.rand(1))) == rows_of(df.coalesce(1))


def test_session_plan_shuffles_hot_key_by_bucket(spark):
    rows = [("000000", i * 0.5, i, 50.0, "r") for i in range(200)]
    plan = speed_verdicts(_readings(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(radar_id" in plan and "_b" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_very_large_speeds_are_averaged(spark):
    rows = [("a", 0, 1, 1e25, "r"), ("a", 1, 2, 3e25, "r"), ("b", 0, 3, -1e20, "r"), ("b", 1, 4, 50, "r")]
    got = {r["vehicle_id"]: r["avg_speed"] for r in speed_verdicts(_readings(spark, rows)).collect()}
    assert got == {"a": 2e25, "b": -5e19}


def test_readings_are_scanned_once(spark, scratch):
    path = f"{scratch}/readings-once"
    _readings(spark, FIXTURE).write.mode("overwrite").parquet(path)
    plan = speed_verdicts(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
