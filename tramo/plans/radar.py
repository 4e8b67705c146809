"""Batch jobs over the camera tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table (``radar_messages.parquet``,
``radar_sites.parquet``, ``radar_photos.parquet``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo import session, tables
from tramo.functions.messages import field_types, parse_any_fields
from tramo.operators import decode, traffic
from tramo.operators.windows import watermark_met


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RADAR_MESSAGES, "seq", "ts", "radar_id", "value")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the camera topic, one per distinct seq."""
    return decode.valid_readings(_messages(spark, data_dir))


def decode_radar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with a rejection reason for every message that is not one."""
    return decode.decode_radar_messages(_messages(spark, data_dir)).select(
        "seq", "ts", "radar_id", "vehicle_id", "speed", "location", "reason"
    )


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages with broker redeliveries collapsed; deliberate resends kept."""
    return decode.distinct_deliveries(_messages(spark, data_dir))


def quarantine_bad_readings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the messages that are not valid readings, with reason, to a quarantine; read it back.

    ``path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    path = path or session.run_dir(spark, "quarantine")
    rejected = decode.quarantine(_messages(spark, data_dir))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's passes at each camera, cut at 10 s of silence."""
    return traffic.vehicle_sessions(readings(spark, data_dir)).select(
        "radar_id", "vehicle_id", "window_start", "window_end", "n_readings", "first_seq", "last_seq"
    )


def speed_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per pass: mean speed, last position, ticketed above 40."""
    return traffic.speed_verdicts(readings(spark, data_dir))


def verdict_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts tagged with the branch (fined / non_fined) they are routed to."""
    return speed_verdicts(spark, data_dir).select(
        traffic.branch_column().alias("branch"), "radar_id", "vehicle_id", "window_start", "avg_speed", "is_Ticketed"
    )


def verdict_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketed and unticketed verdict counts, as a one-row table and as job metrics.

    Query listeners receive the metrics ``fined`` and ``non_fined`` under the name ``verdicts``.
    """
    observed, _ = traffic.observe_verdict_counts(speed_verdicts(spark, data_dir))
    return traffic.verdict_counts(observed)


def _verdicts_by_radar(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("radar_id").agg(
        F.count(F.lit(1)).alias("passes"), F.count_if(F.col("is_Ticketed")).alias("fined")
    )


def utc_hour(ts: str) -> Column:
    """Start of the hour in UTC, whatever zone the session has."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: str) -> Column:
    """Date in UTC, whatever zone the session has."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def radar_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and UTC hour: passes, tickets, mean and max of pass speeds."""
    v = speed_verdicts(spark, data_dir)
    return v.groupBy("radar_id", utc_hour("window_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("is_Ticketed")).alias("fined"),
        F.avg("avg_speed").alias("mean_avg_speed"),
        F.max("avg_speed").alias("max_avg_speed"),
    )


#: Vehicle id cameras send when they cannot identify a vehicle.
UNKNOWN_VEHICLE = "000000"


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified vehicles ticketed at least twice, with where, when and how fast."""
    v = speed_verdicts(spark, data_dir)
    fined = v.filter(F.col("is_Ticketed") & (F.col("vehicle_id") != F.lit(UNKNOWN_VEHICLE)))
    return (
        fined.groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.countDistinct("radar_id").alias("cameras"),
            F.max("avg_speed").alias("max_avg_speed"),
            F.min("window_start").alias("first_ticket"),
            F.max("window_start").alias("last_ticket"),
        )
        .filter(F.col("tickets") >= 2)
    )


def district_fined_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ticketed passes per district of the camera registry.

    Verdicts are reduced to one row per camera before the join, so the join
    and the final grouping handle a few rows per camera, not one per pass.
    Cameras missing from the registry fall in the null district.
    """
    per_radar = _verdicts_by_radar(speed_verdicts(spark, data_dir))
    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id", "district")
    joined = per_radar.join(sites, on="radar_id", how="left")
    return (
        joined.groupBy("district")
        .agg(F.sum("passes").alias("passes"), F.sum("fined").alias("fined"))
        .select(
            "district",
            F.col("passes").cast("bigint").alias("passes"),
            F.col("fined").cast("bigint").alias("fined"),
            (F.col("fined") / F.col("passes")).cast("double").alias("fined_share"),
        )
    )


def top_speeders_per_radar(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k fastest passes of each camera, ranked.

    ``row_number() <= k`` lets Spark keep only the top k per camera on the map
    side before the shuffle, so a busy camera sends k rows per task.
    """
    from pyspark.sql import Window

    v = speed_verdicts(spark, data_dir)
    w = Window.partitionBy("radar_id").orderBy(
        F.col("avg_speed").desc(), F.col("vehicle_id").asc(), F.col("window_start").asc()
    )
    return (
        v.select("radar_id", "vehicle_id", "window_start", "avg_speed", "is_Ticketed",
                 F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("radar_id", F.col("rank").cast("int").alias("rank"), "vehicle_id",
                "window_start", "avg_speed", "is_Ticketed")
    )


def reading_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per camera: exact reading count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per camera and merges
    sketches across tasks; its rank error is at most n / accuracy.
    """
    r = readings(spark, data_dir)
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return r.groupBy("radar_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "radar_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def distinct_vehicles_per_radar_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per camera and UTC day: readings and an HyperLogLog++ estimate of distinct vehicles."""
    r = readings(spark, data_dir)
    return r.groupBy("radar_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
    )


def radar_message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera: rows, distinct messages, repeats, rejected, valid, registered.

    One scan: copies are counted while they are collapsed, so raw row counts
    and distinct-message counts come out of the same aggregate.
    """
    decoded = decode.decode_readings(_messages(spark, data_dir))
    per_message = decoded.groupBy("seq", "ts", "radar_id", "vehicle_id", "speed", "location", "reason").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_radar = per_message.groupBy("radar_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id").select(
        "radar_id", F.lit(True).alias("registered")
    )
    return per_radar.join(sites, on="radar_id", how="left").select(
        "radar_id",
        F.col("rows").cast("bigint").alias("rows"),
        "messages",
        (F.col("rows") - F.col("messages")).cast("bigint").alias("repeated_rows"),
        "rejected",
        (F.col("messages") - F.col("rejected")).alias("valid"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def late_message_report(spark: SparkSession, data_dir: str, max_delay_seconds: float = 60.0) -> DataFrame:
    """Messages more than ``max_delay_seconds`` behind the largest ts of all earlier messages."""
    met = watermark_met(decode.distinct_deliveries(_messages(spark, data_dir).select("seq", "radar_id", "ts")))
    lateness = (F.unix_micros("watermark_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return met.withColumn("lateness_seconds", lateness).where(F.col("lateness_seconds") > float(max_delay_seconds))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types in each camera's messages per UTC day, and which the camera never sent before.

    Needs no list of expected fields.  Messages that are no JSON object are left out.
    """
    from pyspark.sql import Window

    parsed = _messages(spark, data_dir).withColumn("parsed", parse_any_fields(F.col("value")))
    types = field_types(F.col("parsed"), F.col("value"))
    described = parsed.select("seq", "radar_id", utc_day("ts").alias("day"), types.alias("fields"))
    fields = decode.distinct_deliveries(described).select("radar_id", "day", F.inline("fields"))
    counts = fields.groupBy("radar_id", "day", "field", "type").agg(F.count("*").alias("messages"))
    first_day = F.min("day").over(Window.partitionBy("radar_id", "field", "type"))
    return counts.withColumn("is_new", F.col("day") == first_day)


def camera_silences(spark: SparkSession, data_dir: str, longest_seconds: int = 3600) -> DataFrame:
    """When each camera sent nothing for more than ``longest_seconds``.

    Covers the time from the first to the last message of the whole topic, and
    registered cameras that never sent one.  Messages are first reduced to the
    earliest and latest of each stretch of ``longest_seconds``: no silence lies
    within one, so the window over a camera holds a row per stretch at most.
    """
    from pyspark.sql import Window

    messages = tables.read_table(spark, data_dir, tables.RADAR_MESSAGES, "radar_id", "ts")
    stretch = F.floor(F.unix_micros("ts") / (longest_seconds * 1_000_000))
    active = messages.groupBy("radar_id", stretch.alias("_stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    ).drop("_stretch")
    ends = active.agg(F.min("first").alias("start"), F.max("last").alias("end"))
    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id")
    cameras = active.select("radar_id").union(sites).distinct()
    edges = cameras.crossJoin(F.broadcast(ends)).select(  # ends is a single row
        "radar_id", F.explode(F.array("start", "end")).alias("first")
    )
    w = Window.partitionBy("radar_id").orderBy("first", "last")
    stretches = active.unionByName(edges.withColumn("last", F.col("first")))
    silences = stretches.select("radar_id", F.lag("last").over(w).alias("silent_from"), F.col("first").alias("silent_to"))
    length = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return silences.where(length > longest_seconds * 1_000_000)


#: Mean radius of the Earth in km.
EARTH_RADIUS = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points in degrees (haversine formula)."""
    up = F.sin(F.radians(lat2 - lat1) / 2)
    across = F.sin(F.radians(lon2 - lon1) / 2)
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_journeys(spark: SparkSession, data_dir: str, max_kmh: float = 200.0) -> DataFrame:
    """Vehicles seen at two cameras sooner than ``max_kmh`` allows: cloned or misread plates."""
    from pyspark.sql import Window

    lat, lon = F.col("coordinates")[0], F.col("coordinates")[1]
    seen = speed_verdicts(spark, data_dir).where(
        (F.col("vehicle_id") != UNKNOWN_VEHICLE) & lat.between(-90, 90) & lon.between(-180, 180)
    ).select(
        "vehicle_id",
        F.struct(
            (F.col("window_end") - F.expr("INTERVAL 10 SECONDS")).alias("at"), "radar_id", lat.alias("lat"), lon.alias("lon")
        ).alias("to"),
    )
    pairs = seen.withColumn("from", F.lag("to").over(Window.partitionBy("vehicle_id").orderBy("to.at", "to.radar_id")))
    hours = (F.unix_micros("to.at") - F.unix_micros("from.at")) / 3.6e9
    return (
        pairs.where(F.col("from.radar_id") != F.col("to.radar_id"))
        .select(
            "vehicle_id",
            F.col("from.radar_id").alias("from_radar_id"),
            F.col("from.at").alias("from_seen_at"),
            F.col("to.radar_id").alias("to_radar_id"),
            F.col("to.at").alias("to_seen_at"),
            great_circle_km(*[F.col(c) for c in ("from.lat", "from.lon", "to.lat", "to.lon")]).alias("distance_km"),
            hours.alias("_hours"),
        )
        .where(F.col("distance_km") > max_kmh * F.col("_hours"))
        .drop("_hours")
    )


def section_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced reading points of each camera's road section, ends included.

    Fails, naming the sites, when any site has fewer than two points.
    """
    from tramo.functions.geometry import waypoints

    sites = tables.read_table(spark, data_dir, tables.RADAR_SITES, "radar_id", "i_lat", "i_lon", "f_lat", "f_lon", "points")
    return waypoints(sites)


def cogroup_readings_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and vehicle: sorted reading seqs and sorted photo ids, no cross product."""
    from tramo.operators.grouping import cogroup

    r = readings(spark, data_dir).select("radar_id", "vehicle_id", "seq")
    p = tables.read_table(spark, data_dir, tables.RADAR_PHOTOS, "radar_id", "vehicle_id", "photo_id")
    return cogroup(
        [r.withColumnRenamed("seq", "_id"), p.withColumnRenamed("photo_id", "_id")],
        ["radar_id", "vehicle_id"],
        "_id",
        ["seqs", "photo_ids"],
    )
