"""Independent SQL statements of the geo enrichment steps, for DuckDB."""

SITE_SESSIONS = """
SELECT DISTINCT ON (session_id) session_id, website_id, created_at, hostname, browser, os, device, screen,
  language, country, subdivision1, city
FROM sessions
WHERE website_id IN (SELECT website_id FROM websites WHERE geo_enabled) AND city IS NOT NULL
"""

CANDIDATE_CITIES = f"SELECT DISTINCT city FROM ({SITE_SESSIONS}) WHERE country = 'FR' AND city <> ''"

MISSING_CITIES = f"SELECT city FROM ({CANDIDATE_CITIES}) WHERE city NOT IN (SELECT city FROM geo_data)"

GEOCODE_CITIES = f"""
SELECT m.city, r.body FROM ({MISSING_CITIES}) m LEFT JOIN geocode_replies r ON r.query = m.city
"""

# The first feature of a reply, with missing coordinates defaulted to [0, 0].
PARSE_GEOCODES = f"""
WITH looked AS ({GEOCODE_CITIES}),
j AS (
  SELECT city,
    CASE WHEN json_valid(body) THEN body END AS doc
  FROM looked
),
f AS (
  SELECT city, doc,
    CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.features') = 'ARRAY'
         THEN json_extract(doc, '$.features') END AS features
  FROM j
),
g AS (
  SELECT city, features,
    json_extract(features, '$[0]') AS feat
  FROM f
),
h AS (
  SELECT city, features, feat,
    CASE WHEN json_type(feat, '$.properties') = 'OBJECT' THEN json_extract(feat, '$.properties') END AS props,
    CASE WHEN json_type(feat, '$.geometry.coordinates') = 'ARRAY' THEN json_extract(feat, '$.geometry.coordinates')
         ELSE '[0.0, 0.0]'::JSON END AS coords
  FROM g
),
o AS (
  SELECT city, props, coords,
    CASE WHEN features IS NULL THEN 'error'
         WHEN json_array_length(features) = 0 THEN 'no_match'
         WHEN json_array_length(coords) < 2 THEN 'error'
         ELSE 'ok' END AS outcome
  FROM h
)
SELECT city,
  CASE WHEN outcome = 'ok' THEN
    CASE WHEN props IS NULL OR NOT list_contains(json_keys(props), 'countrycode') THEN ''
         ELSE json_extract_string(props, '$.countrycode') END END AS country_code,
  CASE WHEN outcome = 'ok' THEN
    CASE WHEN props IS NULL OR NOT list_contains(json_keys(props), 'state') THEN ''
         ELSE json_extract_string(props, '$.state') END END AS region,
  CASE WHEN outcome = 'ok' THEN CAST(json_extract(coords, '$[1]') AS DOUBLE) END AS latitude,
  CASE WHEN outcome = 'ok' THEN CAST(json_extract(coords, '$[0]') AS DOUBLE) END AS longitude,
  outcome
FROM o
"""

INSERT_MISSING_GEO = f"""
SELECT city, country_code, region, latitude, longitude FROM ({PARSE_GEOCODES})
WHERE outcome = 'ok' AND city NOT IN (SELECT city FROM geo_data)
"""

GEOCODE_OUTCOMES = f"SELECT outcome, count(*)::BIGINT AS cities FROM ({PARSE_GEOCODES}) GROUP BY outcome"

ENRICHMENT_COUNTS = f"""
SELECT (SELECT count(*) FROM geo_data)::BIGINT AS geo_rows,
  (SELECT count(*) FROM ({SITE_SESSIONS}))::BIGINT AS session_rows,
  (SELECT count(*) FROM ({CANDIDATE_CITIES}))::BIGINT AS candidate_cities
"""

ENRICH_GEO = f"""
SELECT city, country_code, region, latitude, longitude FROM geo_data
UNION ALL
{INSERT_MISSING_GEO}
"""

# Spellings grouped by their trimmed, case-folded NFC form.
CITY_SPELLING_VARIANTS = f"""
WITH names AS (
  SELECT city, 0 AS stored FROM ({CANDIDATE_CITIES})
  UNION ALL SELECT city, 1 AS stored FROM geo_data
), spellings AS (SELECT city, max(stored) AS stored FROM names GROUP BY city),
grouped AS (
  SELECT lower(trim(nfc_normalize(city), ' ')) AS k, list_sort(list(city)) AS spellings,
    CAST(sum(stored) AS INTEGER) AS stored
  FROM spellings GROUP BY 1
)
SELECT spellings[1] AS city, spellings, stored FROM grouped WHERE len(spellings) > 1
"""

VISITOR_MAP = f"""
SELECT g.city, country_code, region, latitude, longitude, count(*) AS sessions
FROM geo_data g JOIN ({SITE_SESSIONS}) s ON s.city = g.city
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
"""

# Places as points in space: the angle between them comes from the length of the chord.
NEARBY_DUPLICATE_CITIES = """
WITH placed AS (
  SELECT city, radians(latitude) AS lat, radians(longitude) AS lon FROM geo_data
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), points AS (SELECT city, cos(lat) * cos(lon) AS x, cos(lat) * sin(lon) AS y, sin(lat) AS z FROM placed),
pairs AS (
  SELECT a.city AS city, b.city AS other_city,
    2 * 6371 * asin(least(1, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2)) AS distance_km
  FROM points a JOIN points b ON a.city < b.city
)
SELECT * FROM pairs WHERE distance_km <= 2"""
