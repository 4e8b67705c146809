"""Reference SQL (DuckDB dialect) for the temperature jobs in :mod:`tramo.plans.temperature`."""

#: One row per distinct seq; temp is the JSON integer within BIGINT range, else null.
EXTRACT_TEMPERATURE = r"""
WITH m AS (SELECT DISTINCT seq, ts, sensor_id, value FROM temperature_messages),
t AS (SELECT *, try(decode(value)) AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM t)
SELECT seq, ts, sensor_id,
  CASE WHEN json_type(o, '$.temp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.temp') AS BIGINT) END AS temp
FROM j
"""

_VALID = f"SELECT * FROM ({EXTRACT_TEMPERATURE}) e WHERE temp IS NOT NULL"

#: Valid messages only, one per distinct seq.
VALID_TEMPERATURES = _VALID

TEMPERATURE_TUMBLING_SUM = f"""
SELECT to_timestamp(b * 10) AS window_start, to_timestamp(b * 10 + 10) AS window_end,
  sum(temp)::BIGINT AS temp_sum, count(*) AS n
FROM (SELECT *, floor(epoch_us(ts) / 10000000)::BIGINT AS b FROM ({_VALID}) v) GROUP BY b
"""

_SLIDING = f"""
SELECT v.*, (floor(epoch_us(ts) / 20000000)::BIGINT - k) AS b
FROM ({_VALID}) v CROSS JOIN range(3) r(k)
"""

TEMPERATURE_SLIDING_SUM = f"""
SELECT sensor_id, to_timestamp(b * 20) AS window_start, to_timestamp(b * 20 + 60) AS window_end,
  sum(temp)::BIGINT AS temp_sum, count(*) AS n
FROM ({_SLIDING}) s GROUP BY sensor_id, b
"""

TEMPERATURE_SLIDING_GLOBAL = f"""
SELECT to_timestamp(b * 20) AS window_start, to_timestamp(b * 20 + 60) AS window_end,
  sum(temp)::BIGINT AS temp_sum, count(*) AS n
FROM ({_SLIDING}) s GROUP BY b
"""

GLOBAL_TEMPERATURE_TOTAL = f"""
SELECT sum(temp)::BIGINT AS total, count(*) AS n FROM ({_VALID}) v HAVING count(*) > 0
"""

SENSOR_TEMPERATURE_TOTALS = f"""
SELECT sensor_id, sum(temp)::BIGINT AS temp_sum, count(*) AS n FROM ({_VALID}) v GROUP BY sensor_id
"""

SCALE_TEMPERATURES = f"SELECT seq, temp, temp * 2 * 4 AS scaled FROM ({_VALID}) v"

#: Tumbling sums without messages whose window had ended before they arrived.
TEMPERATURE_IN_TIME = f"""
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met,
    time_bucket(INTERVAL 10 SECOND, ts) AS start
  FROM ({EXTRACT_TEMPERATURE}) t)
SELECT start, start + INTERVAL 10 SECOND, sum(temp)::BIGINT, count(*) FROM m
WHERE temp IS NOT NULL AND (met IS NULL OR start + INTERVAL 10 SECOND > met) GROUP BY start
"""
