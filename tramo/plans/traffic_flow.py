"""How traffic flows through the city, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramo import session, tables
from tramo.plans.radar import UNKNOWN_VEHICLE, readings, speed_verdicts, utc_day, utc_hour

MINUTE = 60
#: Accuracy of a stored summary: a quantile's rank is off by less than 0.5 %, a number of vehicles by 2 %.
QUANTILE_SKETCH_SIZE = 1024
VEHICLE_SKETCH_BITS = 14


def camera_travel_times(spark: SparkSession, data_dir: str, longest_minutes: int = 60) -> DataFrame:
    """Trips, vehicles and median travel time for every pair of cameras passed one after the other."""
    passes = speed_verdicts(spark, data_dir).where(F.col("vehicle_id") != UNKNOWN_VEHICLE)
    order = Window.partitionBy("vehicle_id").orderBy("window_start", "radar_id")
    trips = passes.select(
        "vehicle_id",
        F.lag("radar_id").over(order).alias("from_radar_id"),
        F.col("radar_id").alias("to_radar_id"),
        (F.unix_micros("window_start") - F.unix_micros(F.lag("window_start").over(order))).alias("micros"),
    ).where((F.col("from_radar_id") != F.col("to_radar_id")) & (F.col("micros") <= longest_minutes * MINUTE * 1_000_000))
    return trips.groupBy("from_radar_id", "to_radar_id").agg(
        F.count("*").alias("trips"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        (F.median("micros") / 1e6).alias("median_seconds"),
    )


def peak_traffic_hours(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """The busiest span of ``minutes`` of each camera and UTC day, starting at any full minute.

    Passes are counted per minute first, so the sliding window adds up minutes, not
    passes.  The earliest busiest span begins with the day or ends with a minute that
    has passes; only those spans are compared.
    """
    length = minutes * MINUTE
    minute = F.floor(F.unix_seconds("window_start") / MINUTE) * MINUTE
    per_minute = speed_verdicts(spark, data_dir).groupBy("radar_id", minute.alias("at")).agg(
        F.count("*").alias("passes"), F.count_if("is_Ticketed").alias("fined")
    )
    day_start = F.floor(F.col("at") / 86400) * 86400

    def row(at: Column, is_span: bool) -> Column:
        counts = (F.lit(0).cast("long") if is_span else F.col(c) for c in ("passes", "fined"))
        return F.struct(at.alias("at"), F.lit(is_span).alias("is_span"), *(c.alias(n) for c, n in zip(counts, ("passes", "fined"))))

    at = F.col("at")
    spans = per_minute.select("radar_id", F.inline(F.array(row(at, False), row(at - length + MINUTE, True), row(day_start, True))))
    span = Window.partitionBy("radar_id").orderBy("at").rangeBetween(0, length - MINUTE)
    counted = spans.select(
        "radar_id", "at", "is_span", F.sum("passes").over(span).alias("passes"), F.sum("fined").over(span).alias("fined")
    )
    best = F.max(F.when(F.col("is_span"), F.struct("passes", (-F.col("at")).alias("before"), "fined")))
    return (
        counted.groupBy("radar_id", utc_day(F.timestamp_seconds("at")).alias("day"))
        .agg(best.alias("best"), F.bool_or(~F.col("is_span")).alias("has_passes"))
        .where("has_passes")
        .select(
            "radar_id", "day", F.timestamp_seconds(-F.col("best.before")).alias("peak_start"), "best.passes", "best.fined"
        )
    )


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """One small summary per camera and UTC hour; summaries of any hours and cameras can be merged.

    Columns: radar_id, hour, readings, speeds (a KLL sketch) and vehicles (a HyperLogLog
    sketch).  Add new hours to a stored table by appending the summaries of their readings.
    """
    return readings.groupBy("radar_id", utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("speed", F.lit(QUANTILE_SKETCH_SIZE)).alias("speeds"),
        F.hll_sketch_agg("vehicle_id", F.lit(VEHICLE_SKETCH_BITS)).alias("vehicles"),
    )


def typical_traffic(summaries: DataFrame, *group_by: str) -> DataFrame:
    """Readings, median and 95th percentile of speed and number of vehicles, from summaries alone."""
    merged = summaries.groupBy(*group_by).agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("speeds").alias("speeds"),
        F.hll_union_agg("vehicles").alias("vehicles"),
    )
    return merged.select(
        *group_by,
        "readings",
        *[F.kll_sketch_get_quantile_double("speeds", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))],
        F.hll_sketch_estimate("vehicles").alias("approx_vehicles"),
    )


def district_traffic_profile(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typical speeds and vehicles per district and hour of the day.

    Summaries per camera and hour are stored under ``path`` (a fresh folder by default)
    and answer the question without the readings.
    """
    path = path or session.run_dir(spark, "hourly-summaries")
    hourly_summaries(readings(spark, data_dir)).write.parquet(path)
    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id", "district")
    hours = spark.read.parquet(path).withColumn("hour_of_day", F.pmod(F.unix_seconds("hour") / 3600, F.lit(24)).cast("int"))
    return typical_traffic(hours.join(sites, "radar_id", "left"), "district", "hour_of_day")
