"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tramo.plans.tracks`."""

from tramo.plans.radar_sql import _SESSIONIZED, READINGS

_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians({b}[1] - {a}[1]) / 2) ^ 2
  + cos(radians({a}[1])) * cos(radians({b}[1])) * sin(radians({b}[2] - {a}[2]) / 2) ^ 2)))"""
_ON_EARTH = "({0}[1] BETWEEN -90 AND 90 AND {0}[2] BETWEEN -180 AND 180)"

SECTION_SPEEDS = f"""
WITH p AS (
  SELECT radar_id, vehicle_id, min(ts) AS window_start,
    CAST(sum(CAST(speed AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS avg_speed,
    epoch_us(max(ts)) - epoch_us(min(ts)) AS us,
    first(location ORDER BY ts, seq) AS a, last(location ORDER BY ts, seq) AS b
  FROM ({_SESSIONIZED}) s WHERE vehicle_id <> '000000' GROUP BY radar_id, vehicle_id, sid),
s AS (
  SELECT *, CASE WHEN us > 0 AND {_ON_EARTH.format("a")} AND {_ON_EARTH.format("b")}
                 THEN {_KM.format(a="a", b="b")} / (us / 3.6e9) END AS section_speed FROM p)
SELECT radar_id, vehicle_id, window_start, avg_speed, section_speed,
  CASE WHEN section_speed > 0 THEN avg_speed / section_speed END AS ratio FROM s
"""

SECTION_SPEED_PROFILE = f"""
WITH n AS (
  SELECT *, unnest(range(points))::INTEGER AS i FROM radar_sites WHERE points >= 2),
w AS (
  SELECT radar_id, i, i_lat + i / (points - 1) * (f_lat - i_lat) AS lat, i_lon + i / (points - 1) * (f_lon - i_lon) AS lon
  FROM n),
r AS (SELECT * FROM ({READINGS}) x WHERE {_ON_EARTH.format("location")}),
d AS (
  SELECT r.seq, r.speed, w.radar_id, w.i,
    row_number() OVER (PARTITION BY r.seq ORDER BY {_KM.format(a="r.location", b="[w.lat, w.lon]")}, w.i) AS place
  FROM r JOIN w USING (radar_id))
SELECT w.radar_id, w.i, w.lat, w.lon, count(d.seq) AS readings,
  CAST(sum(CAST(d.speed AS DECIMAL(38, 18))) AS DOUBLE) / count(d.seq) AS mean_speed,
  count(*) FILTER (WHERE d.speed > 40) AS over_limit
FROM w LEFT JOIN d ON d.radar_id = w.radar_id AND d.i = w.i AND d.place = 1
GROUP BY ALL
"""
