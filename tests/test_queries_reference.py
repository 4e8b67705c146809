"""Every job with reference SQL equals it on the sf0.01 tables (and the odd tables)."""

from __future__ import annotations

import os

import pytest

import oracle
from tramo.plans import (
    radar,
    text,
)


def test_quantiles_within_rank_rule(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    speeds = {}
    for r in radar.readings(spark, data_dir).select("radar_id", "speed").collect():
        speeds.setdefault(r["radar_id"], []).append(r["speed"])
    import math

    for r in radar.reading_speed_quantiles(spark, data_dir).collect():
        xs = sorted(speeds[r["radar_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_vehicles_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in radar.readings(spark, data_dir).select("radar_id", "ts", "vehicle_id").collect():
        exact.setdefault((r["radar_id"], r["ts"].date()), set()).add(r["vehicle_id"])
    for r in radar.distinct_vehicles_per_radar_day(spark, data_dir).collect():
        want = len(exact[(r["radar_id"], r["day"])])
        assert abs(r["approx_vehicles"] - want) <= round(0.05 * want)
