"""Reference SQL (DuckDB dialect) for the photo jobs in :mod:`tramo.plans.photos`."""

from tramo.plans.radar_sql import SPEED_VERDICTS

#: Texts the photo store encodes in an image: the bytes after the 4-byte
#: marker up to the first zero byte, as UTF-8 lines.  Matched on the hex form
#: two digits at a time, so the zero byte is found on a byte boundary.
PHOTO_TEXTS = r"""
SELECT photo_id, radar_id, vehicle_id, taken_at, image_url, image,
  CASE WHEN image IS NULL THEN NULL
       WHEN regexp_extract(hex(image), '^FFD8FFE0((?:[0-9A-F]{2})*?)00', 1) = '' THEN []::VARCHAR[]
       ELSE string_split(decode(unhex(regexp_extract(hex(image), '^FFD8FFE0((?:[0-9A-F]{2})*?)00', 1))), chr(10))
  END AS texts
FROM radar_photos
"""

PLATES = f"""
SELECT *, CASE WHEN texts IS NULL THEN NULL
               WHEN len(texts) = 0 THEN 'no texts found'
               ELSE list_filter(texts, lambda t: regexp_full_match(t, '[A-Z]{{3}}[- ]?[0-9]{{4}}'))[1] END AS license_plate
FROM ({PHOTO_TEXTS}) p
"""

DETECT_PLATE_TEXTS = f"SELECT photo_id, texts FROM ({PHOTO_TEXTS}) p WHERE image IS NOT NULL"

PICK_LICENSE_PLATE = f"SELECT photo_id, license_plate FROM ({PLATES}) p"

EXPAND_DETECTED_TEXTS = f"""
SELECT photo_id, (unnest(range(len(texts))))::INTEGER AS pos, unnest(texts) AS text
FROM ({DETECT_PLATE_TEXTS}) d
"""

#: Ticketed passes with their chosen photo (latest by taken_at, then photo_id).
_CHOSEN = f"""
WITH v AS (SELECT * FROM ({SPEED_VERDICTS}) x WHERE is_Ticketed),
c AS (
  SELECT v.radar_id, v.vehicle_id, v.window_start, p.photo_id,
    row_number() OVER (PARTITION BY v.radar_id, v.vehicle_id, v.window_start
                       ORDER BY p.taken_at DESC, p.photo_id DESC) AS rn
  FROM v JOIN radar_photos p
    ON p.radar_id = v.radar_id AND p.vehicle_id = v.vehicle_id
   AND p.taken_at >= v.window_start AND p.taken_at <= v.window_end)
SELECT v.*, c.photo_id FROM v LEFT JOIN c
  ON c.rn = 1 AND c.radar_id = v.radar_id AND c.vehicle_id = v.vehicle_id AND c.window_start = v.window_start
"""

ATTACH_VEHICLE_PHOTO = f"""
SELECT ch.radar_id, ch.vehicle_id, ch.window_start, ch.photo_id, p.taken_at, p.image_url, p.image
FROM ({_CHOSEN}) ch LEFT JOIN radar_photos p ON p.photo_id = ch.photo_id
"""

_NOTICES = f"""
SELECT ch.radar_id, ch.vehicle_id, ch.window_start, ch.avg_speed, ch.photo_id, p.image_url, p.image, p.texts,
  p.license_plate
FROM ({_CHOSEN}) ch LEFT JOIN ({PLATES}) p ON p.photo_id = ch.photo_id
"""

FINED_NOTICE_ENRICHMENT = f"""
SELECT radar_id, vehicle_id, window_start, avg_speed, photo_id, image_url, license_plate FROM ({_NOTICES}) n
"""

PLATE_READ_OUTCOMES = f"""
SELECT radar_id, count(*) AS tickets,
  count(*) FILTER (WHERE image IS NOT NULL AND license_plate IS NOT NULL AND license_plate <> 'no texts found') AS with_plate,
  count(*) FILTER (WHERE image IS NOT NULL AND license_plate = 'no texts found') AS no_texts,
  count(*) FILTER (WHERE image IS NOT NULL AND len(texts) > 0 AND license_plate IS NULL) AS no_match,
  count(*) FILTER (WHERE image IS NULL) AS no_photo
FROM ({_NOTICES}) n GROUP BY radar_id
"""

EVIDENCE_ARCHIVE = f"""
SELECT radar_id, vehicle_id, window_start, photo_id, image_url, image FROM ({_NOTICES}) n WHERE image IS NOT NULL
"""

VERDICT_TOPIC_BOARD = f"""
WITH v AS (SELECT * FROM ({SPEED_VERDICTS}) x),
t AS (
  SELECT v.*, n.license_plate, n.image_url,
    row_number() OVER (PARTITION BY v.radar_id ORDER BY v.window_end DESC, v.vehicle_id DESC) AS rn
  FROM v JOIN ({_NOTICES}) n
    ON n.radar_id = v.radar_id AND n.vehicle_id = v.vehicle_id AND n.window_start = v.window_start),
c AS (SELECT radar_id, count(*) AS passes, count(*) FILTER (WHERE is_Ticketed) AS fined FROM v GROUP BY radar_id)
SELECT c.*, t.window_end AS last_fined_at, t.vehicle_id, t.avg_speed, t.coordinates, t.license_plate, t.image_url
FROM c LEFT JOIN t ON t.radar_id = c.radar_id AND t.rn = 1
"""

VEHICLE_RECORD = f"""
WITH v AS (
  SELECT vehicle_id, list(radar_id ORDER BY window_start, radar_id) AS r,
    list(window_start ORDER BY window_start, radar_id) AS w, list(avg_speed ORDER BY window_start, radar_id) AS s
  FROM ({SPEED_VERDICTS}) x WHERE vehicle_id <> '000000' GROUP BY ALL),
p AS (SELECT vehicle_id, list(image_url ORDER BY taken_at, photo_id) AS u
      FROM radar_photos WHERE vehicle_id <> '000000' GROUP BY ALL)
SELECT vehicle_id, coalesce(r, []), coalesce(w, []), coalesce(s, []), coalesce(u, []) FROM v FULL JOIN p USING (vehicle_id)
"""

RECOVER_MISSING_PLATES = f"""
WITH e AS (
  SELECT vehicle_id, left(license_plate, 3) || '-' || right(license_plate, 4) AS plate, count(*) AS n
  FROM ({PLATES}) x WHERE vehicle_id <> '000000' AND license_plate <> 'no texts found' GROUP BY ALL),
own AS (SELECT * FROM e WHERE plate IN (SELECT plate FROM e GROUP BY plate HAVING count(*) = 1)),
top AS (SELECT * FROM own o WHERE n = (SELECT max(n) FROM own i WHERE i.vehicle_id = o.vehicle_id)),
best AS (SELECT vehicle_id, min(plate) AS plate, min(n) AS n FROM top GROUP BY vehicle_id HAVING count(*) = 1)
SELECT f.radar_id, f.vehicle_id, f.window_start, b.plate, coalesce(b.n, 0)
FROM ({FINED_NOTICE_ENRICHMENT}) f LEFT JOIN best b USING (vehicle_id)
WHERE vehicle_id <> '000000' AND coalesce(f.license_plate, 'no texts found') = 'no texts found'
"""

#: Plates are eight characters long, so they differ in one if their Hamming distance is 1.
PLATES_TO_CHECK = f"""
WITH n AS (
  SELECT radar_id, vehicle_id, window_start, regexp_replace(license_plate, '[- ]?([0-9]+)$', '-\\1') AS license_plate
  FROM ({FINED_NOTICE_ENRICHMENT}) x WHERE license_plate <> 'no texts found'),
s AS (
  SELECT DISTINCT vehicle_id, regexp_replace(license_plate, '[- ]?([0-9]+)$', '-\\1') AS plate
  FROM ({PLATES}) x WHERE license_plate <> 'no texts found'),
r AS (
  SELECT *,
    coalesce((SELECT list(DISTINCT plate ORDER BY plate) FROM s
              WHERE s.vehicle_id = n.vehicle_id AND n.vehicle_id <> '000000' AND plate <> n.license_plate), []) AS other_plates,
    coalesce((SELECT list(DISTINCT plate ORDER BY plate) FROM s WHERE hamming(plate, n.license_plate) = 1), []) AS lookalikes
  FROM n)
SELECT * FROM r WHERE len(other_plates) + len(lookalikes) > 0
"""
