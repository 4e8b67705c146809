"""Tracks from a caller's generator, stored summaries and numbered text files."""

from __future__ import annotations

import math
import os
from itertools import groupby

import pytest

from tramo.functions.messages import field_types, parse_any_fields
from tramo.plans import radar, tracks, traffic_flow
from tramo.sources.files import numbered_lines


def _passes(spark, data_dir):
    rows = radar.readings(spark, data_dir).where("vehicle_id <> '000000'").collect()
    rows.sort(key=lambda r: (r.radar_id, r.vehicle_id, r.ts, r.seq))
    for _, group in groupby(rows, key=lambda r: (r.radar_id, r.vehicle_id)):
        current = []
        for r in group:
            if current and (r.ts - current[-1].ts).total_seconds() >= 10:
                yield current
                current = []
            current.append(r)
        yield current


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thin_tracks(spark, data_root, folder):
    data_dir, want = os.path.join(data_root, folder), []
    for readings in _passes(spark, data_dir):
        start = readings[0].ts
        readings = [r for r in readings if abs(r.location[0]) <= 90 and abs(r.location[1]) <= 180]
        kept = readings[:1]
        for r in readings[1:-1]:
            if tracks.metres_between(kept[-1].location, r.location) > 50:
                kept.append(r)
        kept += readings[1:][-1:]
        want += [(r.radar_id, r.vehicle_id, start, i, r.seq) for i, r in enumerate(kept)]
    assert sorted(tuple(r)[:5] for r in tracks.thin_vehicle_tracks(spark, data_dir).collect()) == sorted(want)


def test_any_generator_can_be_used(spark, sf0001):
    def ends(readings):
        if len(readings) > 1:
            yield readings[0].seq, readings[-1].seq
            yield readings[-1].seq, readings[0].seq

    found = {tuple(r) for r in tracks.vehicle_tracks(spark, sf0001, ends, "a BIGINT, b BIGINT").collect()}
    pairs = [(p[0].seq, p[-1].seq) for p in _passes(spark, sf0001) if len(p) > 1]
    assert found == {*pairs, *[(b, a) for a, b in pairs]}


def test_district_profile_is_within_its_bounds(spark, sf001):
    district = {r.radar_id: r.district for r in spark.read.parquet(f"{sf001}/radar_sites.parquet").collect()}
    groups = {}
    for r in radar.readings(spark, sf001).collect():
        groups.setdefault((district.get(r.radar_id), r.ts.hour), []).append(r)
    rows = traffic_flow.district_traffic_profile(spark, sf001).collect()
    assert {(r.district, r.hour_of_day): r.readings for r in rows} == {k: len(g) for k, g in groups.items()}
    for r in rows:
        group = groups[r.district, r.hour_of_day]
        speeds = sorted(x.speed for x in group)
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, speed in enumerate(speeds, 1) if speed == value]
            assert ranks and min(abs(i - math.ceil(q * len(speeds))) for i in ranks) <= 0.01 * len(speeds)
        exact = len({x.vehicle_id for x in group})
        assert abs(r.approx_vehicles - exact) <= round(0.05 * exact)


def test_lines_are_numbered_over_split_files(spark, tmp_path):
    lines = [["a", "", " x\ty\u0085z ", " ", "é" * 5000] * 40, ["", ""], [], ["one\r", "last"]]
    for i, part in enumerate(lines):
        with open(f"{tmp_path}/part-{i}.txt", "w", newline="") as file:
            file.write("".join(f"{line}\n" for line in part))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")  # cuts the first file into some fifteen pieces
    try:
        found = sorted(tuple(r) for r in numbered_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == list(enumerate(line for part in lines for line in part))


def test_field_types_of_odd_bodies(spark):
    bodies = [
        b'{"a": 1, "A ": "x", "\\u00e9": null, "n": NaN, "o": {"b": 1}, "l": [1], "t": true}', b'{"a": 1, "a": "last"}',
        b"{}", b"[1]", b"null", b'{"a": 1} x', b'{"a": ', b"\xff", b"", None,
    ]
    df = spark.createDataFrame([(i, None if b is None else bytearray(b)) for i, b in enumerate(bodies)], "i INT, value BINARY")
    parsed = df.withColumn("parsed", parse_any_fields(df.value))
    found = {r.i: r.f and dict(r.f) for r in parsed.select("i", field_types(parsed.parsed, parsed.value).alias("f")).collect()}
    assert found[0] == {"a": "number", "A ": "string", "é": "null", "n": "number", "o": "object", "l": "array", "t": "boolean"}
    assert found[1] == {"a": "string"} and not any(found[i] for i in range(2, 10))
