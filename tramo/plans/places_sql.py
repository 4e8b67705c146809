"""Reference SQL (DuckDB dialect) for the city-list jobs in :mod:`tramo.plans.places`."""

GROUP_CITIES_BY_COUNTRY = """
SELECT country, list(city ORDER BY city ASC NULLS FIRST) AS cities FROM places GROUP BY country
"""

COGROUP_CITY_LISTS = """
WITH a AS (SELECT country, list(city ORDER BY city ASC NULLS FIRST) AS c FROM places WHERE source = 'registry_a' GROUP BY country),
b AS (SELECT country, list(city ORDER BY city ASC NULLS FIRST) AS c FROM places WHERE source = 'registry_b' GROUP BY country)
SELECT coalesce(a.country, b.country) AS country, coalesce(a.c, []) AS cities_a, coalesce(b.c, []) AS cities_b
FROM a FULL OUTER JOIN b ON a.country IS NOT DISTINCT FROM b.country
"""

UNION_CITY_LISTS = """
SELECT country, city FROM places WHERE source = 'registry_a'
UNION ALL SELECT country, city FROM places WHERE source = 'registry_b'
UNION ALL SELECT country, city FROM places WHERE source = 'registry_c'
"""
