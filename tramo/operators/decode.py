"""Message tables to typed tables: dedupe redeliveries, decode, quarantine.

A broker may deliver a message more than once; every delivery carries the same
``seq`` and is byte-for-byte identical.  A camera may also resend a reading on
purpose, which gives a new ``seq``.  So "one row per distinct seq" is the unit
of work, and a resent reading counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramo.functions.messages import (
    READING_FIELDS,
    parse_body,
    parse_flat_body,
    reading_reason,
    variant_as,
    variant_type,
    vehicle_text,
    whole_object,
)


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per distinct message.

    Copies share ``seq`` and are identical, so deduplicating on the whole row
    equals deduplicating on ``seq``.  Grouping on every column (rather than
    ``first()`` per ``seq``) keeps the plan a hash aggregate with a map-side
    partial step, so even a message delivered millions of times is collapsed
    before the shuffle.
    """
    return df.dropDuplicates()


def decode_readings(messages: DataFrame, body: str = "value", keep_body: bool = False) -> DataFrame:
    """Add ``vehicle_id, speed, location, reason`` decoded from the message body.

    ``reason`` is null for valid readings (see
    :data:`tramo.functions.messages.READING_REASONS`); the reading fields are
    null for the others.  Each body is parsed once, damaged ones twice.

    The reason comes out of a one-row generator (``inline``) rather than a
    plain projection.  The optimizer pushes filters through projections by
    copying the projected expressions into the predicate, which would re-run
    the parse for every reference; it never pushes a filter on generated
    columns below the generator, so ``reason IS NULL`` and the like are
    evaluated on the decoded row.
    """
    others = [c for c in messages.columns if c != body]
    kept = [*others, body] if keep_body else others
    flat = messages.select(*others, body, parse_flat_body(F.col(body), READING_FIELDS).alias("_flat"))
    is_read = F.col("_flat").isNotNull() & F.col("_flat._damaged").isNull()
    parsed = flat.select(*others, body, "_flat", F.when(~is_read, parse_body(F.col(body), READING_FIELDS)).alias("_parsed"))
    framed = whole_object(F.col("_parsed"), F.col(body)).dropFields("_end")
    objects = parsed.select(*others, body, F.when(is_read, F.col("_flat").dropFields("_damaged")).otherwise(framed).alias("_reading"))
    reading, vehicle = F.col("_reading"), F.col("_vehicle")
    named = objects.select(*others, body, "_reading", vehicle_text(reading).alias("_vehicle"))
    reason = reading_reason(F.col(body), reading, vehicle)
    speed, location = (reading.getField(f).alias(f"_{f}") for f in ("speed", "location"))
    reasoned = named.select(*kept, F.inline(F.array(F.struct(vehicle, speed, location, reason.alias("reason")))))
    ok = F.col("reason").isNull()
    return reasoned.select(
        *kept,
        *[F.when(ok, F.col(f"_{f}")).alias(name) for f, name in (("vehicle", "vehicle_id"), ("speed", "speed"), ("location", "location"))],
        "reason",
    )


def decode_radar_messages(messages: DataFrame) -> DataFrame:
    """One decoded row per distinct seq: seq, ts, radar_id, reading fields, reason.

    Bodies are decoded before deduplication so the shuffle carries the narrow
    decoded row instead of the (possibly multi-kilobyte) body, and copies are
    collapsed map-side before the shuffle.
    """
    return distinct_deliveries(decode_readings(messages.select("seq", "ts", "radar_id", "value")))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Valid readings, one per distinct seq: seq, ts, radar_id, vehicle_id, speed, location."""
    decoded = decode_readings(messages.select("seq", "ts", "radar_id", "value"))
    return distinct_deliveries(decoded.filter(F.col("reason").isNull()).drop("reason"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not valid readings, with their original bytes and reason.

    One row per distinct seq; the body is kept byte for byte (null when null).
    """
    decoded = decode_readings(messages.select("seq", "ts", "radar_id", "value"), keep_body=True)
    rejected = decoded.filter(F.col("reason").isNotNull()).select(
        "seq", "ts", "radar_id", "value", "reason"
    )
    return distinct_deliveries(rejected)


def extract_temperatures(
    messages: DataFrame,
    key: str = "sensor_id",
    field: str = "temp",
    dedupe: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per distinct seq with the JSON integer ``temp`` as BIGINT (null if invalid).

    Pass ``dedupe=False`` when the input already holds one row per seq.
    """
    parsed = messages.select(
        "seq", "ts", key, *{"value": None, **dict.fromkeys(keep)}, parse_body(F.col("value"), f"`{field}` VARIANT").alias("_parsed")
    )
    v = whole_object(F.col("_parsed"), F.col("value")).getField(field)
    ok = F.coalesce(variant_type(v) == F.lit("BIGINT"), F.lit(False))
    typed = parsed.select("seq", "ts", key, *keep, F.when(ok, variant_as(v, "bigint")).alias(field))
    return distinct_deliveries(typed) if dedupe else typed


__all__ = [
    "distinct_deliveries",
    "decode_readings",
    "decode_radar_messages",
    "valid_readings",
    "quarantine",
    "extract_temperatures",
]
