"""Reference SQL (DuckDB dialect) stating what the weather jobs return.

Each statement reads the raw tables registered as views under their own
names.  Tests compare the Spark jobs with them.
"""

# A 200 reply whose body is a JSON object with numeric main.temp, integer dt
# and a non-empty weather array, one row per response_id.
USABLE_OBSERVATIONS = r"""
WITH ok AS (
  SELECT DISTINCT response_id, station_id, request_id, received_at, body FROM api_responses
  WHERE status = 200 AND body IS NOT NULL
    AND NOT regexp_matches(body, '^\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\{\s*\}|\[\s*\])?\s*$')
), j AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{') THEN body END AS doc FROM ok
), f AS (
  SELECT response_id, station_id, request_id, received_at,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
    CASE WHEN json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(doc, '$.main.temp') AS DOUBLE) END AS temp,
    CASE WHEN json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.dt') AS BIGINT) END AS dt,
    CASE WHEN json_type(doc, '$.weather') = 'ARRAY' THEN json_array_length(doc, '$.weather') END AS n_conditions,
    CASE WHEN json_type(doc, '$.weather[0].description') = 'VARCHAR'
         THEN json_extract_string(doc, '$.weather[0].description') END AS condition
  FROM j WHERE doc IS NOT NULL
)
SELECT * FROM f WHERE temp IS NOT NULL AND dt IS NOT NULL AND n_conditions > 0
"""

WEATHER_ETL = f"""
SELECT response_id, station_id, name AS location, temp - 273.15 AS temperature_c,
       condition AS weather_condition,
       strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ({USABLE_OBSERVATIONS})
"""

# Non-empty 200 replies, one row per response_id, with the decoded fields.
DECODED = r"""
WITH ok AS (
  SELECT DISTINCT response_id, station_id, body FROM api_responses
  WHERE status = 200 AND body IS NOT NULL
    AND NOT regexp_matches(body, '^\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\{\s*\}|\[\s*\])?\s*$')
), j AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{') THEN body END AS doc FROM ok
)
SELECT response_id, station_id, body, doc IS NOT NULL AS parsed,
  CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
  CASE WHEN json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(doc, '$.main.temp') AS DOUBLE) END AS temp,
  CASE WHEN json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.dt') AS BIGINT) END AS dt,
  CASE WHEN json_type(doc, '$.weather') = 'ARRAY' THEN CAST(json_array_length(doc, '$.weather') AS INTEGER) END AS n_conditions,
  CASE WHEN json_type(doc, '$.weather[0].description') = 'VARCHAR'
       THEN json_extract_string(doc, '$.weather[0].description') END AS condition
FROM j
"""

JSON_DECODE = f"SELECT response_id, parsed, name, temp, n_conditions, dt FROM ({DECODED})"

FIRST_CONDITION = f"SELECT response_id, condition AS weather_condition FROM ({DECODED}) WHERE parsed"

NESTED_FIELD = f"SELECT response_id, temp AS temperature_k FROM ({USABLE_OBSERVATIONS})"

KELVIN_TO_CELSIUS = f"SELECT response_id, temp - 273.15 AS temperature_c FROM ({USABLE_OBSERVATIONS})"

EPOCH_TO_UTC_TEXT = f"""
SELECT response_id, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ({USABLE_OBSERVATIONS})
"""

OBSERVATION_PROJECT = f"""
SELECT response_id, location, temperature_c, weather_condition, timestamp FROM ({WEATHER_ETL})
"""

WEATHER_SNAPSHOT_CELSIUS = f"""
SELECT response_id, location, temperature_c AS temperature_celsius, weather_condition, timestamp FROM ({WEATHER_ETL})
"""

# After a CSV round trip an empty location reads back as NULL.
WEATHER_PUBLISH_RELOAD = f"""
SELECT nullif(location, '') AS location, temperature_c, weather_condition, timestamp FROM ({WEATHER_ETL})
"""

INVALID_PAYLOAD_QUARANTINE = r"""
WITH ok AS (SELECT DISTINCT response_id, station_id, body FROM api_responses WHERE status = 200),
d AS (
  SELECT response_id, station_id, body,
    body IS NULL OR regexp_matches(body, '^\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\{\s*\}|\[\s*\])?\s*$') AS is_empty,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{') THEN body END AS doc
  FROM ok
)
SELECT response_id, station_id,
  CASE WHEN is_empty THEN 'empty'
       WHEN doc IS NULL THEN 'not_json'
       WHEN coalesce(json_type(doc, '$.main.temp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'no_temp'
       WHEN coalesce(json_type(doc, '$.dt') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_dt'
       WHEN coalesce(json_type(doc, '$.weather') <> 'ARRAY' OR json_array_length(doc, '$.weather') = 0, true) THEN 'no_weather'
  END AS reason, body
FROM d
WHERE is_empty OR doc IS NULL
   OR coalesce(json_type(doc, '$.main.temp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
   OR coalesce(json_type(doc, '$.dt') NOT IN ('BIGINT', 'UBIGINT'), true)
   OR coalesce(json_type(doc, '$.weather') <> 'ARRAY' OR json_array_length(doc, '$.weather') = 0, true)
"""

RESPONSE_DEDUP = "SELECT DISTINCT * FROM api_responses"

# Bodies of the usable replies, beside their decoded fields.
_USABLE_BODIES = f"""
SELECT u.*, b.body FROM ({USABLE_OBSERVATIONS}) u
JOIN (SELECT DISTINCT response_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses) b USING (response_id)
"""

STATION_DAILY_WEATHER_REPORT = f"""
WITH fields AS (
  SELECT *,
    CASE WHEN json_type(body, '$.wind.gust') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.wind.gust') AS DOUBLE) END AS gust,
    CASE WHEN json_type(body, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.rain."1h"') AS DOUBLE) END AS rain
  FROM ({_USABLE_BODIES})
), readings AS (
  SELECT f.*, CAST(make_timestamp((dt + coalesce(tz_offset_s, 0)) * 1000000) AS DATE) AS day, lower(trim(condition)) AS said
  FROM fields f LEFT JOIN stations USING (station_id)
  QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY response_id DESC) = 1
), said AS (
  SELECT station_id, day, said FROM readings WHERE said IS NOT NULL GROUP BY station_id, day, said
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, said) = 1
)
SELECT station_id, day, count(*) AS n_readings, min(temp - 273.15) AS min_c, max(temp - 273.15) AS max_c,
  max(gust) AS max_gust, coalesce(max(rain), 0.0) AS max_rain_1h, any_value(s.said) AS prevailing
FROM readings r LEFT JOIN said s USING (station_id, day) GROUP BY station_id, day
"""

WEATHER_ALERT_PERIODS = f"""
WITH elements AS (
  SELECT station_id, unnest(CAST(json_extract(body, '$.alerts') AS JSON[])) AS alert FROM ({_USABLE_BODIES})
  WHERE json_type(body, '$.alerts') = 'ARRAY'
), alerts AS (
  SELECT DISTINCT station_id, lower(trim(json_extract_string(alert, '$.event'))) AS event,
    CAST(json_extract(alert, '$.start') AS BIGINT) AS s, CAST(json_extract(alert, '$.end') AS BIGINT) AS e
  FROM elements
  WHERE json_type(alert, '$.event') = 'VARCHAR' AND json_type(alert, '$.start') IN ('BIGINT', 'UBIGINT')
    AND json_type(alert, '$.end') IN ('BIGINT', 'UBIGINT')
), marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY station_id, event ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM alerts WHERE s <= e
), numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY station_id, event ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS nth FROM marked
)
SELECT station_id, event, min(s) AS period_start, max(e) AS period_end, count(*) AS n_alerts
FROM numbered GROUP BY station_id, event, nth
"""
