"""Decoding and encoding of message bodies."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tramo.functions.messages import READING_FIELDS, encode_json, parse_flat_body
from tramo.operators.decode import decode_radar_messages, decode_readings, extract_temperatures, quarantine, valid_readings

TS = "2026-03-02 00:00:00"


def _messages(spark, bodies):
    rows = [(i, TS, "cam-1", None if b is None else bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq BIGINT, ts STRING, radar_id STRING, value BINARY").withColumn(
        "ts", F.to_timestamp("ts")
    )


# Message bodies below are made up for the test, including deliberately broken ones.
GOOD = b'{"vehicle_id": "A", "speed": 1, "location": [1, 2]}'
CASES = [
    (b'{"vehicle_id": "ABC123", "speed": 45.5, "location": [41.3, 2.1]}', None),
    (b'{"location": [1, 2], "speed": 40, "vehicle_id": "x", "lane": 2, "note": "long"}', None),
    (b'{\n  "vehicle_id": "n1",\n  "speed": 1e1,\n  "location": [1.5, -2]\n}', None),
    (None, "null_body"),
    (b"\xffA", "bad_utf8"),
    (b"", "bad_json"),
    (b"{bad", "bad_json"),
    (b"null", "bad_json"),
    (b"[1]", "bad_json"),
    (b'"text"', "bad_json"),
    (b'{"vehicle_id": "A", "speed": 1', "bad_json"),
    (b"{}", "bad_vehicle_id"),
    (b'{"vehicle_id": "", "speed": 1, "location": [1, 2]}', "bad_vehicle_id"),
    (b'{"vehicle_id": 12, "speed": 1, "location": [1, 2]}', "bad_vehicle_id"),
    (b'{"vehicle_id": null, "speed": 1, "location": [1, 2]}', "bad_vehicle_id"),
    (b'{"vehicle_id": "A", "speed": NaN, "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": Infinity, "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": 1e400, "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": "x", "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": "45", "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": null, "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "location": [1, 2]}', "bad_speed"),
    (b'{"vehicle_id": "A", "speed": 1}', "bad_location"),
    (b'{"vehicle_id": "A", "speed": 1, "location": [1]}', "bad_location"),
    (b'{"vehicle_id": "A", "speed": 1, "location": [1, 2, 3]}', "bad_location"),
    (b'{"vehicle_id": "A", "speed": 1, "location": [1, null]}', "bad_location"),
    (b'{"vehicle_id": "A", "speed": 1, "location": [1, "2"]}', "bad_location"),
    (b'{"vehicle_id": "A", "speed": 1, "location": "1,2"}', "bad_location"),
    (b" \n" + GOOD + b"\n ", None),
    *[(GOOD + rest, "bad_json") for rest in (b" junk", GOOD, b"}", b" ]", b", " + GOOD, b"], [1", b" ] }")],
    (b"[" + GOOD + b"]", "bad_json"),
]


def test_reasons(spark):
    df = _messages(spark, [b for b, _ in CASES])
    got = {r["seq"]: r["reason"] for r in decode_radar_messages(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_valid_fields_and_nulls_for_rejects(spark):
    df = _messages(spark, [b for b, _ in CASES])
    rows = {r["seq"]: r for r in decode_radar_messages(df).collect()}
    assert rows[0]["vehicle_id"] == "ABC123" and rows[0]["speed"] == 45.5
    assert rows[0]["location"] == [41.3, 2.1]
    assert rows[2]["speed"] == 10.0 and rows[2]["location"] == [1.5, -2.0]
    for i, (_, reason) in enumerate(CASES):
        if reason is not None:
            assert rows[i]["vehicle_id"] is None and rows[i]["speed"] is None and rows[i]["location"] is None


def test_speed_is_nearest_double(spark):
    texts = ["33.53358192807849", "41.326713957901106", "0.1", "40.0000004", "1e-7", "12345678901234567890"]
    bodies = [f'{{"vehicle_id": "v", "speed": {t}, "location": [0, 0]}}'.encode() for t in texts]
    got = {r["seq"]: r["speed"] for r in valid_readings(_messages(spark, bodies)).collect()}
    assert got == {i: float(t) for i, t in enumerate(texts)}


def test_copies_collapse_but_resends_count(spark):
    body = b'{"vehicle_id": "v", "speed": 50, "location": [0, 0]}'
    rows = [(1, TS, "c", bytearray(body)), (1, TS, "c", bytearray(body)), (2, TS, "c", bytearray(body))]
    df = spark.createDataFrame(rows, "seq BIGINT, ts STRING, radar_id STRING, value BINARY").withColumn(
        "ts", F.to_timestamp("ts")
    )
    assert sorted(r["seq"] for r in valid_readings(df).collect()) == [1, 2]


def test_quarantine_keeps_bytes(spark):
    df = _messages(spark, [b for b, _ in CASES])
    q = {r["seq"]: r for r in quarantine(df).collect()}
    assert set(q) == {i for i, (_, reason) in enumerate(CASES) if reason}
    assert bytes(q[4]["value"]) == b"\xffA"
    assert q[3]["value"] is None


def test_temperature_integer_rule(spark):
    # Sensor bodies are made up for the test.
    bodies = [
        b'{"temp": 12}', b'{"temp": -5}', b' {"temp" : 7 ,\n "x": 1} ', b'{"temp": "12"}', b'{"temp": 12.5}',
        b'{"temp": 12.0}', b'{"temp": 1e2}', b'{"temp": null}', b'{"temperature": 9}',
        b'{"temp": 99999999999999999999}', b'{"temp": 9223372036854775807}', b'[7]', b'"temp"', b'', b'{"temp": 1',
    ]
    rows = [(i, TS, "s", bytearray(b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts STRING, sensor_id STRING, value BINARY").withColumn(
        "ts", F.to_timestamp("ts")
    )
    got = {r["seq"]: r["temp"] for r in extract_temperatures(df).collect()}
    want = {i: None for i in range(len(bodies))}
    want.update({0: 12, 1: -5, 2: 7, 10: 9223372036854775807})
    assert got == want


def test_encode_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("cam", "v1", 40.123456789012345, [1.5, 2.25], False, None)],
        "radar_id STRING, vehicle_id STRING, avg_speed DOUBLE, coordinates ARRAY<DOUBLE>, is_Ticketed BOOLEAN, license_plate STRING",
    ).withColumn("window_start", F.to_timestamp(F.lit("2026-03-02 10:00:00.123456")))
    cols = ["radar_id", "vehicle_id", "window_start", "avg_speed", "coordinates", "is_Ticketed", "license_plate"]
    (value,) = df.select(encode_json(*cols).alias("v")).first()
    decoded = json.loads(bytes(value).decode("utf-8"))
    assert decoded == {
        "radar_id": "cam",
        "vehicle_id": "v1",
        "window_start": "2026-03-02T10:00:00.123456Z",
        "avg_speed": 40.123456789012345,
        "coordinates": [1.5, 2.25],
        "is_Ticketed": False,
        "license_plate": None,
    }


def test_temperature_needs_a_single_object(spark):
    # Made-up bodies: only the first is one object and nothing else.
    bodies = [b'{"temp": 5} ', b'{"temp": 5} junk', b'{"temp": 5}{"temp": 6}', b'{"temp": 5}]']
    rows = extract_temperatures(_messages(spark, bodies), key="radar_id").collect()
    assert {r["seq"]: r["temp"] for r in rows} == {0: 5, 1: None, 2: None, 3: None}


def test_only_bodies_that_nothing_can_follow_are_parsed_without_a_closing_mark(spark):
    # Bodies made up for this test, the damaged ones too.
    good = '{"vehicle_id": "a", "speed": 1.5, "location": [1, 2]}'
    bodies = {
        good: (True, None),
        '{"vehicle_id": "a", "speed": "x", "location": [1, 2]}': (False, "bad_speed"),
        '{"vehicle_id": "a", "speed": 1.5, "location": [1, 2] 3}': (False, "bad_json"),
        '{"vehicle_id": "a}", "speed": 1.5, "location": [1, 2]}': (False, None),
        good + "\n": (False, None),
        good + "{": (False, "bad_json"),
        good + good: (False, "bad_json"),
    }
    rows = [(i, "r", bytearray(body.encode())) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "seq BIGINT, radar_id STRING, value BINARY")
    flat = messages.select("seq", parse_flat_body(F.col("value"), READING_FIELDS).alias("flat"))
    whole = flat.select(F.expr("flat IS NOT NULL AND flat._damaged IS NULL"), "seq").orderBy("seq").collect()
    reasons = decode_readings(messages).orderBy("seq").collect()
    assert [(w[0], r["reason"]) for w, r in zip(whole, reasons, strict=True)] == list(bodies.values())
