"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tramo.plans.traffic_flow`."""

from tramo.plans.radar_sql import SPEED_VERDICTS

CAMERA_TRAVEL_TIMES = f"""
WITH t AS (
  SELECT vehicle_id, lag(radar_id) OVER w AS from_radar_id, radar_id AS to_radar_id,
    epoch_us(window_start) - lag(epoch_us(window_start)) OVER w AS us
  FROM ({SPEED_VERDICTS}) v WHERE vehicle_id <> '000000'
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY window_start, radar_id))
SELECT from_radar_id, to_radar_id, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
  median(us / 1e6) AS median_seconds
FROM t WHERE from_radar_id <> to_radar_id AND us <= 3600000000
GROUP BY 1, 2
"""

#: Every full minute of every day with passes, compared one by one.
PEAK_TRAFFIC_HOURS = f"""
WITH v AS (SELECT *, window_start AT TIME ZONE 'UTC' AS t FROM ({SPEED_VERDICTS}) x),
d AS (SELECT DISTINCT radar_id, CAST(t AS DATE) AS day FROM v),
m AS (SELECT radar_id, day, day + to_minutes(unnest(range(1440))) AS m FROM d),
s AS (
  SELECT m.radar_id, m.day, m.m, count(*) AS passes, count(*) FILTER (WHERE v.is_Ticketed) AS fined
  FROM m JOIN v ON v.radar_id = m.radar_id AND v.t >= m.m AND v.t < m.m + INTERVAL 60 MINUTE
  GROUP BY ALL)
SELECT radar_id, day, m AT TIME ZONE 'UTC' AS peak_start, passes, fined FROM s
QUALIFY row_number() OVER (PARTITION BY radar_id, day ORDER BY passes DESC, m) = 1
"""
