"""Decode and encode UTF-8 JSON message bodies as column expressions.

Bodies are parsed once, inside the JVM, by ``from_json``.  A VARIANT field keeps
its JSON type, so the decoder can tell the string ``"12"`` from the number
``12``, and an integer from ``12.0`` or ``1e2``, without a Python UDF.

The JVM parser stops at the end of the first JSON value and ignores what
follows.  A body is therefore parsed as the first item of a two-item array,
whose second item repeats the body's hash.  Only a body that is exactly one
JSON value leaves both items in place.  That costs about twice a plain parse, so
bodies whose only ``}`` is their last character, which nothing can follow, are
parsed as they are (:func:`parse_flat_body`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reasons a radar message is not a valid reading, in the order they are tested.
READING_REASONS = (
    "null_body",
    "bad_utf8",
    "bad_json",
    "bad_vehicle_id",
    "bad_speed",
    "bad_location",
)

#: Parser options: strict JSON except that NaN/Infinity literals are read as
#: numbers so that they can be reported as a bad speed instead of bad JSON.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

#: Fields of a camera reading.  ``vehicle_id`` keeps its JSON type because a
#: STRING field would also accept numbers.
READING_FIELDS = "vehicle_id VARIANT, speed DOUBLE, location ARRAY<DOUBLE>"


def utf8_text(body: Column) -> Column:
    """The body as a string when it is valid UTF-8, else null."""
    text = body.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def parse_body(body: Column, fields: str) -> Column:
    """Parse a message body; :func:`whole_object` reads the object from the result.

    ``fields`` is the DDL of the wanted fields.  A field of another JSON type
    becomes null and leaves the others as they are.  Put this in a projection of
    its own, so that the parse runs once per row.
    """
    text = utf8_text(body)
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(framed, f"ARRAY<STRUCT<{fields}, _end BIGINT>>", JSON_OPTIONS)


def parse_flat_body(body: Column, fields: str) -> Column:
    """Parse a body that starts with ``{`` and has its only ``}`` at the end; null for all others.

    ``_damaged`` is set in the result when anything in the body could not be read
    as asked for; :func:`parse_body` then tells what is left of it.
    """
    text = body.cast("string")
    # Cut as bytes, since positions in a string are found by counting its characters.
    before_last = F.substring(body, F.lit(1), F.octet_length(body) - 1).cast("string")
    flat = (
        F.startswith(text, F.lit("{"))
        & F.endswith(text, F.lit("}"))
        & ~F.contains(before_last, F.lit("}"))
        & F.call_function("is_valid_utf8", text)
    )
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_damaged"}
    return F.when(flat, F.from_json(text, f"{fields}, _damaged STRING", options))


def whole_object(parsed: Column, body: Column) -> Column:
    """The struct of a body that is one JSON object and nothing else, else null."""
    complete = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField("_end") == F.xxhash64(utf8_text(body)))
    return F.when(complete, F.get(parsed, F.lit(0)))


def parse_any_fields(body: Column) -> Column:
    """Like :func:`parse_body` with whatever fields the body has, as variants; see :func:`field_types`."""
    text = utf8_text(body)
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(framed, "ARRAY<MAP<STRING, VARIANT>>", JSON_OPTIONS)


def field_types(parsed: Column, body: Column) -> Column:
    """Names and JSON types of the fields of a body that is one JSON object, else null.

    ``parsed`` comes from :func:`parse_any_fields`, in a projection of its own.  Returns
    one entry per ``field`` with its ``type``: ``string``, ``number``,
    ``boolean``, ``null``, ``array`` or ``object``.  Of a repeated field the last one counts.
    """
    end = variant_as(F.element_at(F.get(parsed, F.lit(1)), F.lit("_end")), "bigint")
    complete = (F.size(parsed) == 2) & (end == F.xxhash64(utf8_text(body)))

    def json_type(value: Column) -> Column:
        name = F.regexp_extract(F.coalesce(variant_type(value), F.lit("VOID")), "^[A-Z]+", 0)
        other = F.when(name == "VOID", "null").when(name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(name))
        return other.otherwise("number")

    fields = F.map_entries(F.when(complete, F.get(parsed, F.lit(0))))
    typed = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("type")))
    return F.reduce(
        typed,
        F.array().cast("array<struct<field:string,type:string>>"),
        lambda kept, f: F.concat(F.filter(kept, lambda k: k["field"] != f["field"]), F.array(f)),
    )


def variant_type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def variant_as(v: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name))


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vehicle_text(reading: Column) -> Column:
    """The vehicle id of a reading when it is a JSON string, else null."""
    vehicle = reading.getField("vehicle_id")
    return F.when(variant_type(vehicle) == F.lit("STRING"), variant_as(vehicle, "string"))


def reading_reason(body: Column, reading: Column, vehicle: Column) -> Column:
    """Why the message is not a valid reading (null when it is one).

    ``reading`` is the body's :func:`whole_object` and ``vehicle`` its
    :func:`vehicle_text`.  The first rule that applies wins, in the order of
    READING_REASONS.
    """
    speed, location = (reading.getField(f) for f in ("speed", "location"))
    # Named one by one, as a function over the array would not be compiled.
    places = [F.coalesce(_finite(F.get(location, F.lit(i))), F.lit(False)) for i in (0, 1)]
    unread = F.when(body.isNull(), "null_body").when(utf8_text(body).isNull(), "bad_utf8").otherwise("bad_json")
    return (
        F.when(reading.isNull(), unread)
        .when(vehicle.isNull() | (vehicle == F.lit("")), F.lit("bad_vehicle_id"))
        .when(~F.coalesce(_finite(speed), F.lit(False)), F.lit("bad_speed"))
        .when(location.isNull() | (F.size(location) != 2) | ~places[0] | ~places[1], F.lit("bad_location"))
    )


#: Timestamps in published messages: ISO-8601, UTC, microseconds.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(*cols: Column | str) -> Column:
    """Encode the given columns as one UTF-8 JSON object per row.

    Null fields are written as JSON null rather than dropped, timestamps as
    ISO-8601 strings in UTC, doubles in their shortest round-trip form.
    """
    js = F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP, "timeZone": "UTC"},
    )
    return F.encode(js, "UTF-8")
