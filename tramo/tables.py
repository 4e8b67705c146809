"""Names and schemas of the tables the jobs read.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
select only the columns a job needs so that Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RADAR_MESSAGES = "radar_messages"
RADAR_SITES = "radar_sites"
RADAR_PHOTOS = "radar_photos"
PLATE_PHOTOS = "plate_photos"
TEMPERATURE_MESSAGES = "temperature_messages"
TEXT_LINES = "text_lines"
PLACES = "places"

#: Raw message envelope as delivered by the broker.
RADAR_MESSAGE_SCHEMA = "seq BIGINT, ts TIMESTAMP, radar_id STRING, value BINARY"
TEMPERATURE_MESSAGE_SCHEMA = "seq BIGINT, ts TIMESTAMP, sensor_id STRING, value BINARY"
RADAR_PHOTO_SCHEMA = (
    "photo_id BIGINT, radar_id STRING, vehicle_id STRING, taken_at TIMESTAMP, "
    "image_url STRING, image BINARY"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; when columns are given, project to them at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
