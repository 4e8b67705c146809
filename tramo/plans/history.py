"""Verdicts kept per UTC day and corrected as late readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo import session
from tramo.operators import traffic
from tramo.plans import radar
from tramo.sources.sinks import DailyTable

VERDICT_SCHEMA = (
    "radar_id STRING, vehicle_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "avg_speed DOUBLE, coordinates ARRAY<DOUBLE>, n_readings BIGINT, is_Ticketed BOOLEAN"
)


def changed_since(history: DailyTable, new: DataFrame) -> DataFrame:
    """Per camera and vehicle of the ``new`` readings, the ``window_start`` from which passes can change.

    That is the first new reading (``first_ts``), or the start of the stored pass that it falls into.
    """
    keys = [*traffic.PASS_KEYS]
    first = new.groupBy(*keys).agg(F.min("ts").alias("first_ts"))
    passes = history.read().select(*keys, "window_start", "window_end")
    reached = F.min(F.when(F.col("window_end") > F.col("first_ts"), F.col("window_start")))
    starts = first.join(passes, keys, "left").groupBy(*keys, "first_ts").agg(reached.alias("_start"))
    return starts.select(*keys, F.least("first_ts", "_start").alias("window_start"), "first_ts")


def readings_since(earlier: DataFrame, since: DataFrame) -> DataFrame:
    """The ``earlier`` readings that belong to passes from :func:`changed_since` on."""
    keys = [*traffic.PASS_KEYS]
    oldest = F.timestamp_micros(F.lit(since.agg(F.unix_micros(F.min("first_ts"))).first()[0]).cast("bigint"))
    # Few passes are under way when new readings begin.  Stored apart, they are small enough
    # to be sent to the older readings, which then stay where they are.
    under_way = session.stored(since.where(F.col("window_start") < oldest), "passes-under-way")
    parts = [(earlier.where(F.col("ts") < oldest), under_way), (earlier.where(F.col("ts") >= oldest), since)]
    old, recent = (
        part.join(starts.select(*keys, "window_start"), keys).where("ts >= window_start").select(*earlier.columns)
        for part, starts in parts
    )
    return old.unionByName(recent)


def merge_verdicts(history: DailyTable, earlier: DataFrame, new: DataFrame) -> None:
    """Judge all passes that the ``new`` readings can change and replace their verdicts.

    ``earlier`` are all readings received before, whose verdicts the history holds.
    """
    since = session.stored(changed_since(history, new), "changed-since")
    verdicts = traffic.speed_verdicts(new.unionByName(readings_since(earlier, since)))
    verdicts = verdicts.withColumn("day", radar.utc_day("window_start"))
    history.merge_replacing(verdicts, ["radar_id", "vehicle_id"], since.drop("first_ts"))


def verdict_history_by_day(
    spark: SparkSession, data_dir: str, path: str | None = None, runs: int = 4
) -> DataFrame:
    """The verdict history after the topic arrived in ``runs`` parts, each merged on arrival.

    ``path`` names the history's folder; by default it is a fresh one under the
    shared checkpoint folder.  Messages are decoded once, for all runs.
    """
    readings = session.stored(radar.readings(spark, data_dir), "readings")
    cuts = readings.agg(F.percentile_approx("seq", [i / runs for i in range(1, runs)])).first()[0] or []
    history = DailyTable(spark, path or session.run_dir(spark, "history"), VERDICT_SCHEMA)
    before = F.lit(False)
    for arrived in [*[F.col("seq") <= cut for cut in cuts], F.lit(True)]:
        merge_verdicts(history, readings.where(before), readings.where(arrived & ~before))
        before = arrived
    return history.read().select("day", *traffic.VERDICT_COLUMNS)


def verdict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of an early run over half of the messages, corrected by a run over all of them."""
    return verdict_history_by_day(spark, data_dir, runs=2).drop("day")
