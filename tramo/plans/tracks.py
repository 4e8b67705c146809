"""Where and how fast vehicles drive within a section, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramo import tables
from tramo.functions.geometry import waypoints
from tramo.operators.sessions import MICROS, exact_part, large_part, mean, session_summaries
from tramo.operators.traffic import DEFAULT_GAP_SECONDS, DEFAULT_LIMIT, PASS_KEYS
from tramo.operators.udfs import generate_from_groups
from tramo.plans.radar import EARTH_RADIUS, UNKNOWN_VEHICLE, great_circle_km, readings


def on_earth(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def section_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified vehicle's speed from distance and time, beside the mean its camera reported.

    A camera whose ``ratio`` is far from 1 for most vehicles measures wrongly.  The
    distance is that between the first and last reading of a pass; speeds are km/h.
    """
    located = readings(spark, data_dir).where(F.col("vehicle_id") != UNKNOWN_VEHICLE).select(
        *PASS_KEYS, "ts", "seq",
        exact_part(F.col("speed")).alias("exact"), large_part(F.col("speed")).alias("large"),
        F.col("location")[0].alias("lat"), F.col("location")[1].alias("lon"),
    )
    passes = session_summaries(located, PASS_KEYS, sums=["exact", "large"], lasts=["lat", "lon"], firsts=["lat", "lon"])
    start, end = ((F.col(f"{at}_lat"), F.col(f"{at}_lon")) for at in ("first", "last"))
    micros = F.unix_micros("window_end") - int(DEFAULT_GAP_SECONDS * MICROS) - F.unix_micros("window_start")
    speed = great_circle_km(*start, *end) / (micros / (3600 * MICROS))
    return passes.select(
        *PASS_KEYS,
        "window_start",
        mean(F.col("sum_exact"), F.col("sum_large"), F.col("n_readings")).alias("avg_speed"),
        F.when((micros > 0) & on_earth(*start) & on_earth(*end), speed).alias("section_speed"),
    ).withColumn("ratio", F.when(F.col("section_speed") > 0, F.col("avg_speed") / F.col("section_speed")))


def section_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean speed and readings above the limit at every point of every section.

    A reading belongs to the nearest point of its camera's section.  The points of a
    camera travel as one list, so each reading is joined once, not once per point.
    """
    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id", "i_lat", "i_lon", "f_lat", "f_lon", "points")
    points = waypoints(sites, check=False)
    sections = points.groupBy("radar_id").agg(F.collect_list(F.struct("i", "lat", "lon")).alias("points"))
    lat, lon = F.col("location")[0], F.col("location")[1]
    nearest = F.array_min(
        F.transform("points", lambda p: F.struct(great_circle_km(lat, lon, p["lat"], p["lon"]).alias("km"), p["i"].alias("i")))
    )
    by_point = (
        readings(spark, data_dir).where(on_earth(lat, lon))
        .join(sections, "radar_id")
        .groupBy("radar_id", nearest["i"].alias("i"))
        .agg(
            F.count("*").alias("readings"),
            mean(F.sum(exact_part(F.col("speed"))), F.sum(large_part(F.col("speed"))), F.count("*")).alias("mean_speed"),
            F.count_if(F.col("speed") > DEFAULT_LIMIT).alias("over_limit"),
        )
    )
    return points.join(by_point, ["radar_id", "i"], "left").na.fill(0, ["readings", "over_limit"])


def metres_between(a: Iterable[float], b: Iterable[float]) -> float:
    """Great-circle distance of two [lat, lon] in degrees."""
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2000 * EARTH_RADIUS * math.asin(math.sqrt(min(h, 1.0)))


TRACK_FIELDS = (
    "radar_id STRING, vehicle_id STRING, window_start TIMESTAMP, pos INT, seq BIGINT, ts TIMESTAMP, location ARRAY<DOUBLE>"
)


def thinned_track(metres: float) -> Callable[[list], Iterator[tuple]]:
    """A generator that keeps a pass's first and last reading and, between them, one every ``metres`` or more."""

    def thin(pass_readings: list) -> Iterator[tuple]:
        last, kept, pos = pass_readings[-1], None, 0
        for r in pass_readings:
            if kept is None or r is last or metres_between(kept.location, r.location) > metres:
                yield r.radar_id, r.vehicle_id, r.window_start, pos, r.seq, r.ts, r.location
                kept, pos = r, pos + 1

    return thin


def vehicle_tracks(
    spark: SparkSession, data_dir: str, generate: Callable[[list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Rows that the caller's generator makes of each identified vehicle's passes.

    It gets one pass at a time, as a list of its readings in order of (ts, seq), with
    ``radar_id``, ``vehicle_id``, ``window_start``, ``seq``, ``ts`` and ``location``.
    """
    known = readings(spark, data_dir).where(F.col("vehicle_id") != UNKNOWN_VEHICLE)
    order = Window.partitionBy(*PASS_KEYS).orderBy("ts", "seq")
    silence = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order))
    first = known.withColumn("first", F.when(silence.isNull() | (silence >= int(DEFAULT_GAP_SECONDS * MICROS)), F.col("ts")))
    passes = first.withColumn("window_start", F.last("first", ignorenulls=True).over(order))
    located = passes.where(on_earth(F.col("location")[0], F.col("location")[1])).select(
        *PASS_KEYS, "window_start", "ts", "seq", "location"
    )
    return generate_from_groups(located, generate, schema, [*PASS_KEYS, "window_start"], ["ts", "seq"])


def thin_vehicle_tracks(spark: SparkSession, data_dir: str, metres: float = 50.0) -> DataFrame:
    """Each pass as a light track for maps: a reading every ``metres`` or more."""
    return vehicle_tracks(spark, data_dir, thinned_track(metres), TRACK_FIELDS)
