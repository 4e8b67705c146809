"""Batch jobs over the temperature feed, each a function of ``(spark, data_dir)``.

Valid messages are UTF-8 JSON objects whose ``temp`` is a JSON integer within
BIGINT range; one row per distinct seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo import tables
from tramo.operators import decode, grouping, windows


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TEMPERATURE_MESSAGES, "seq", "ts", "sensor_id", "value")


def extract_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message with its temperature as BIGINT (null when invalid)."""
    return decode.extract_temperatures(_messages(spark, data_dir))


def valid_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_temperature(spark, data_dir).filter(F.col("temp").isNotNull())


def _sums():
    return (F.sum("temp").alias("temp_sum"), F.count(F.lit(1)).alias("n"))


def temperature_tumbling_sum(spark: SparkSession, data_dir: str, size_seconds: float = 10.0) -> DataFrame:
    """Sum and count of all sensors' temperatures per epoch-aligned 10 s window."""
    return windows.tumbling(valid_temperatures(spark, data_dir), "ts", size_seconds, [], *_sums())


def temperature_sliding_sum(
    spark: SparkSession, data_dir: str, size_seconds: float = 60.0, period_seconds: float = 20.0
) -> DataFrame:
    """Per sensor: sums over 60 s windows starting every 20 s."""
    temps = valid_temperatures(spark, data_dir)
    return windows.sliding_sums(temps, "ts", size_seconds, period_seconds, ["sensor_id"], temp_sum=F.sum("temp"), n=F.count("*"))


def temperature_sliding_global(
    spark: SparkSession, data_dir: str, size_seconds: float = 60.0, period_seconds: float = 20.0
) -> DataFrame:
    """All sensors together: sums over 60 s windows starting every 20 s."""
    temps = valid_temperatures(spark, data_dir)
    return windows.sliding_sums(temps, "ts", size_seconds, period_seconds, [], temp_sum=F.sum("temp"), n=F.count("*"))


def global_temperature_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the total and count of valid temperatures; no row when there are none."""
    return grouping.combine_globally(
        valid_temperatures(spark, data_dir), F.sum("temp").alias("total"), F.count(F.lit(1)).alias("n")
    )


def sensor_temperature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor with valid messages: total and count of temperatures."""
    return grouping.combine_per_key(valid_temperatures(spark, data_dir), ["sensor_id"], *_sums())


def scale_temperatures(spark: SparkSession, data_dir: str, factors: tuple[int, ...] = (2, 4)) -> DataFrame:
    """Each valid temperature multiplied by the factors in turn (fails on overflow)."""
    t = valid_temperatures(spark, data_dir).select("seq", "temp")
    return grouping.scale(t, "temp", *factors, alias="scaled")
