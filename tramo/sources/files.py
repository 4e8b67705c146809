"""Batch sources and the console sink."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tramo.session import stored


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path`` (column ``value``)."""
    return spark.read.text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of large text files with their number: ``line_no`` and ``value``.

    Numbers start at 0 and go on through all files in the order of their names.  Only a
    line feed ends a line.  A file may be read in many pieces: each piece numbers its own
    lines, and the lines of all pieces before it are added up from one count per piece.
    """
    piece = ["_metadata.file_path", "_metadata.file_block_start"]
    # A task's ids follow each other, so they number the lines within a piece.  They are
    # stored, as another reading may cut the files in other places.
    read = spark.read.option("lineSep", "\n").text(path).select(*piece, F.monotonically_increasing_id().alias("id"), "value")
    lines = stored(read, "lines")
    pieces = lines.groupBy("file_path", "file_block_start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("file_path", "file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("file_path", "file_block_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_path", "file_block_start"]).select((F.col("id") + F.col("shift")).alias("line_no"), "value")


def literal_table(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """A small table from literal rows (tuples or dicts) with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def show(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch DataFrame."""
    df.show(n, truncate=False)


def console_stream(df: DataFrame, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Print each micro-batch of a streaming DataFrame."""
    return df.writeStream.format("console").outputMode(mode).option("checkpointLocation", checkpoint).start()
