"""Reference SQL (DuckDB dialect) for the camera jobs.

Each constant states, independently of the Spark code, what the job of the
same name in :mod:`tramo.plans.radar` returns.  They run over views named after
the tables and are used by the tests to check the Spark jobs row for row.
"""

#: Every distinct message decoded, with the reason it is not a valid reading.
DECODED_MESSAGES = r"""
WITH m AS (SELECT DISTINCT seq, ts, radar_id, value FROM radar_messages),
t AS (SELECT *, try(decode(value)) AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM t),
f AS (
  SELECT *,
    json_type(o, '$.vehicle_id') AS vt, json_extract_string(o, '$.vehicle_id') AS vid,
    json_type(o, '$.speed') AS st, TRY_CAST(json_extract(o, '$.speed') AS DOUBLE) AS sp,
    json_type(o, '$.location') AS lt, json_array_length(o, '$.location') AS ln,
    json_type(o, '$.location[0]') AS l0t, json_type(o, '$.location[1]') AS l1t,
    TRY_CAST(json_extract(o, '$.location[0]') AS DOUBLE) AS lat,
    TRY_CAST(json_extract(o, '$.location[1]') AS DOUBLE) AS lon
  FROM j),
r AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_body'
    WHEN s IS NULL THEN 'bad_utf8'
    WHEN o IS NULL THEN 'bad_json'
    WHEN vt IS DISTINCT FROM 'VARCHAR' OR vid = '' THEN 'bad_vehicle_id'
    WHEN coalesce(st NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) OR sp IS NULL OR NOT isfinite(sp) THEN 'bad_speed'
    WHEN lt IS DISTINCT FROM 'ARRAY' OR ln <> 2
      OR coalesce(l0t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
      OR coalesce(l1t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
      OR NOT isfinite(lat) OR NOT isfinite(lon) THEN 'bad_location'
  END AS reason FROM f)
SELECT seq, ts, radar_id,
  CASE WHEN reason IS NULL THEN vid END AS vehicle_id,
  CASE WHEN reason IS NULL THEN sp END AS speed,
  CASE WHEN reason IS NULL THEN [lat, lon] END AS location,
  reason
FROM r
"""

DECODE_RADAR_MESSAGES = DECODED_MESSAGES

#: Valid readings, one per distinct seq.
READINGS = f"""
SELECT seq, ts, radar_id, vehicle_id, speed, location
FROM ({DECODED_MESSAGES}) d WHERE reason IS NULL
"""

QUARANTINE_BAD_READINGS = f"""
SELECT d.seq, d.ts, d.radar_id, m.value, d.reason
FROM ({DECODED_MESSAGES}) d
JOIN (SELECT DISTINCT seq, value FROM radar_messages) m ON m.seq = d.seq
WHERE d.reason IS NOT NULL
"""

DEDUPE_REDELIVERED_MESSAGES = "SELECT DISTINCT seq, ts, radar_id, value FROM radar_messages"

#: Readings numbered into sessions: a new session starts unless the previous
#: reading of the same camera and vehicle is less than 10 s earlier.
_SESSIONIZED = f"""
WITH r AS ({READINGS}),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 10 SECOND
                 THEN 1 ELSE 0 END AS brk
  FROM r WINDOW w AS (PARTITION BY radar_id, vehicle_id ORDER BY ts, seq))
SELECT *, sum(brk) OVER (PARTITION BY radar_id, vehicle_id ORDER BY ts, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
FROM g
"""

VEHICLE_SESSIONS = f"""
SELECT radar_id, vehicle_id, min(ts) AS window_start, max(ts) + INTERVAL 10 SECOND AS window_end,
  count(*) AS n_readings, first(seq ORDER BY ts, seq) AS first_seq, last(seq ORDER BY ts, seq) AS last_seq
FROM ({_SESSIONIZED}) s
GROUP BY radar_id, vehicle_id, sid
"""

SPEED_VERDICTS = f"""
SELECT radar_id, vehicle_id, min(ts) AS window_start, max(ts) + INTERVAL 10 SECOND AS window_end,
  CAST(sum(CAST(speed AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS avg_speed,
  last(location ORDER BY ts, seq) AS coordinates,
  count(*) AS n_readings,
  CAST(sum(CAST(speed AS DECIMAL(38, 18))) AS DOUBLE) / count(*) > 40 AS is_Ticketed
FROM ({_SESSIONIZED}) s
GROUP BY radar_id, vehicle_id, sid
"""

VERDICT_SPLIT = f"""
SELECT CASE WHEN is_Ticketed THEN 'fined' ELSE 'non_fined' END AS branch,
  radar_id, vehicle_id, window_start, avg_speed, is_Ticketed
FROM ({SPEED_VERDICTS}) v
"""

VERDICT_COUNTERS = f"""
SELECT count(*) FILTER (WHERE is_Ticketed) AS fined, count(*) FILTER (WHERE NOT is_Ticketed) AS non_fined
FROM ({SPEED_VERDICTS}) v
"""

RADAR_HOURLY_SUMMARY = f"""
SELECT radar_id, date_trunc('hour', window_start) AS hour, count(*) AS passes,
  count(*) FILTER (WHERE is_Ticketed) AS fined, avg(avg_speed) AS mean_avg_speed, max(avg_speed) AS max_avg_speed
FROM ({SPEED_VERDICTS}) v GROUP BY 1, 2
"""

REPEAT_OFFENDERS = f"""
SELECT vehicle_id, count(*) AS tickets, count(DISTINCT radar_id) AS cameras, max(avg_speed) AS max_avg_speed,
  min(window_start) AS first_ticket, max(window_start) AS last_ticket
FROM ({SPEED_VERDICTS}) v WHERE is_Ticketed AND vehicle_id <> '000000'
GROUP BY vehicle_id HAVING count(*) >= 2
"""

DISTRICT_FINED_SHARE = f"""
SELECT s.district, count(*) AS passes, count(*) FILTER (WHERE v.is_Ticketed) AS fined,
  (count(*) FILTER (WHERE v.is_Ticketed))::DOUBLE / count(*) AS fined_share
FROM ({SPEED_VERDICTS}) v LEFT JOIN radar_sites s ON s.radar_id = v.radar_id
GROUP BY s.district
"""

TOP_SPEEDERS_PER_RADAR = f"""
SELECT radar_id, rank::INTEGER AS rank, vehicle_id, window_start, avg_speed, is_Ticketed FROM (
  SELECT *, row_number() OVER (PARTITION BY radar_id ORDER BY avg_speed DESC, vehicle_id ASC, window_start ASC) AS rank
  FROM ({SPEED_VERDICTS}) v) WHERE rank <= 10
"""

RADAR_MESSAGE_QUALITY = f"""
WITH raw AS (SELECT radar_id, count(*) AS rows FROM radar_messages GROUP BY radar_id),
d AS (SELECT radar_id, count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
      FROM ({DECODED_MESSAGES}) x GROUP BY radar_id)
SELECT raw.radar_id, raw.rows, d.messages, raw.rows - d.messages AS repeated_rows, d.rejected,
  d.messages - d.rejected AS valid,
  raw.radar_id IN (SELECT radar_id FROM radar_sites) AS registered
FROM raw JOIN d ON d.radar_id = raw.radar_id
"""

LATE_MESSAGE_REPORT = """
WITH m AS (SELECT DISTINCT seq, ts, radar_id FROM radar_messages),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts FROM m)
SELECT seq, radar_id, ts, watermark_ts, (epoch_us(watermark_ts) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM w WHERE (epoch_us(watermark_ts) - epoch_us(ts)) / 1000000.0 > 60
"""

COGROUP_READINGS_PHOTOS = f"""
WITH r AS (SELECT radar_id, vehicle_id, list(seq ORDER BY seq) AS seqs FROM ({READINGS}) x GROUP BY 1, 2),
p AS (SELECT radar_id, vehicle_id, list(photo_id ORDER BY photo_id) AS photo_ids FROM radar_photos GROUP BY 1, 2)
SELECT coalesce(r.radar_id, p.radar_id) AS radar_id, coalesce(r.vehicle_id, p.vehicle_id) AS vehicle_id,
  coalesce(r.seqs, []) AS seqs, coalesce(p.photo_ids, []) AS photo_ids
FROM r FULL OUTER JOIN p ON r.radar_id = p.radar_id AND r.vehicle_id = p.vehicle_id
"""

VERDICT_HISTORY_BY_DAY = f"SELECT window_start::DATE AS day, * FROM ({SPEED_VERDICTS}) v"

CAMERA_SILENCES = """
WITH cameras AS (SELECT radar_id FROM radar_messages UNION SELECT radar_id FROM radar_sites),
p AS (SELECT min(ts) AS a, max(ts) AS b FROM radar_messages),
t AS (SELECT DISTINCT radar_id, ts FROM radar_messages
      UNION SELECT radar_id, a FROM cameras, p UNION SELECT radar_id, b FROM cameras, p),
s AS (SELECT radar_id, lag(ts) OVER (PARTITION BY radar_id ORDER BY ts) AS silent_from, ts AS silent_to FROM t)
SELECT * FROM s WHERE silent_to - silent_from > INTERVAL 1 HOUR
"""

#: The spherical law of cosines would lose short distances, so this uses chord lengths.
IMPOSSIBLE_JOURNEYS = f"""
WITH v AS (
  SELECT vehicle_id, radar_id, window_end - INTERVAL 10 SECOND AS seen,
    radians(coordinates[1]) AS lat, radians(coordinates[2]) AS lon FROM ({SPEED_VERDICTS}) x
  WHERE vehicle_id <> '000000' AND abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180),
c AS (SELECT *, cos(lat) * cos(lon) AS x, cos(lat) * sin(lon) AS y, sin(lat) AS z FROM v),
p AS (SELECT *, lag(c) OVER (PARTITION BY vehicle_id ORDER BY seen, radar_id) AS f FROM c),
d AS (SELECT *, 2 * 6371 * asin(least(1, sqrt((x - f.x) ** 2 + (y - f.y) ** 2 + (z - f.z) ** 2) / 2)) AS km
      FROM p WHERE f.radar_id <> radar_id)
SELECT vehicle_id, f.radar_id, f.seen, radar_id, seen, km FROM d
WHERE km > 200 * (epoch_us(seen) - epoch_us(f.seen)) / 3.6e9
"""

MESSAGE_FIELD_DRIFT = """
WITH m AS (SELECT DISTINCT seq, ts, radar_id, value FROM radar_messages),
t AS (SELECT *, try(decode(value)) AS s FROM m),
o AS (SELECT * FROM t WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'),
f AS (SELECT radar_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, s, unnest(json_keys(s)) AS field FROM o),
c AS (
  SELECT radar_id, day, field,
    CASE json_type(s, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type,
    count(*) AS messages
  FROM f GROUP BY ALL)
SELECT *, day = min(day) OVER (PARTITION BY radar_id, field, type) AS is_new FROM c
"""
