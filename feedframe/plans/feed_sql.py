"""Reference SQL (DuckDB dialect) for the reply, request, observation and
named-value jobs.  Each statement reads the raw tables registered as views
under their own names; tests compare the Spark jobs with them."""

from feedframe.plans.weather_sql import USABLE_OBSERVATIONS

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"
_DT_DAY = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"
_EMPTY = r"""regexp_matches(body, '^\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\{\s*\}|\[\s*\])?\s*$')"""

OK_RESPONSES = "SELECT response_id, request_id, status FROM api_responses WHERE status = 200"

FAILED_RESPONSES = """
SELECT response_id, request_id, status,
       CASE WHEN status IS NULL THEN error ELSE CAST(status AS VARCHAR) || ' - ' || coalesce(body, '') END AS message
FROM api_responses WHERE status IS DISTINCT FROM 200
"""

NONEMPTY_PAYLOADS = f"""
SELECT response_id, request_id FROM api_responses
WHERE status = 200 AND body IS NOT NULL AND NOT {_EMPTY}
"""

RESPONSE_STATUS_DAILY = f"""
SELECT station_id, {_UTC_DAY.format(ts='received_at')} AS day, count(*) AS n_total,
  count(*) FILTER (WHERE status = 200) AS n_ok,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_client,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200 AND NOT status BETWEEN 400 AND 599) AS n_other,
  count(*) FILTER (WHERE status IS NULL) AS n_transport
FROM (SELECT DISTINCT response_id, station_id, received_at, status FROM api_responses)
GROUP BY ALL
"""

UNANSWERED_REQUESTS = """
SELECT request_id, run_id, station_id, scheduled_at, attempt FROM fetch_requests q
WHERE NOT EXISTS (SELECT 1 FROM api_responses r WHERE r.request_id = q.request_id)
"""

LATE_RESPONSES = """
SELECT r.response_id, r.request_id, r.station_id, q.scheduled_at, r.received_at,
       CAST(floor((epoch_us(r.received_at) - epoch_us(q.scheduled_at)) / 1000000) AS BIGINT) AS delay_s
FROM (SELECT DISTINCT response_id, request_id, station_id, received_at FROM api_responses) r
JOIN fetch_requests q USING (request_id)
WHERE epoch_us(r.received_at) - epoch_us(q.scheduled_at) > 3600000000
"""

LATEST_OBSERVATION_PER_STATION = f"""
SELECT station_id, response_id, name AS location, temp - 273.15 AS temperature_c,
       condition AS weather_condition,
       strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ({USABLE_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dt DESC, received_at DESC, response_id DESC) = 1
"""

DAILY_STATION_TEMPERATURE = f"""
SELECT station_id, {_DT_DAY} AS day, count(*) AS n_obs, count(DISTINCT dt) AS n_readings,
       min(temp - 273.15) AS min_c, max(temp - 273.15) AS max_c, avg(temp - 273.15) AS mean_c
FROM ({USABLE_OBSERVATIONS}) GROUP BY ALL
"""

CONDITION_DAILY_COUNTS = f"""
SELECT {_DT_DAY} AS day, lower(trim(condition)) AS condition, count(*) AS n_obs,
       count(DISTINCT station_id) AS n_stations
FROM ({USABLE_OBSERVATIONS}) GROUP BY ALL
"""

TOP_HOTTEST_STATIONS_DAILY = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, station_id, max_c FROM (
  SELECT day, station_id, max_c,
         row_number() OVER (PARTITION BY day ORDER BY max_c DESC, station_id ASC) AS rank
  FROM ({DAILY_STATION_TEMPERATURE})
) WHERE rank <= 10
"""

OBSERVATION_GAPS = f"""
SELECT station_id, to_timestamp(a) AS gap_start, to_timestamp(b) AS gap_end, b - a AS gap_s FROM (
  SELECT station_id, dt AS a, lead(dt) OVER (PARTITION BY station_id ORDER BY dt) AS b
  FROM (SELECT DISTINCT station_id, dt FROM ({USABLE_OBSERVATIONS}))
) WHERE b - a > 21600
"""

COUNTRY_TEMPERATURE_SUMMARY = f"""
SELECT upper(trim(s.country)) AS country, count(DISTINCT o.station_id) AS n_stations, count(*) AS n_obs,
       avg(o.temp - 273.15) AS mean_c, min(o.temp - 273.15) AS min_c, max(o.temp - 273.15) AS max_c
FROM ({USABLE_OBSERVATIONS}) o LEFT JOIN stations s USING (station_id)
GROUP BY ALL
"""

STATION_COVERAGE = f"""
SELECT s.station_id,
  coalesce((SELECT count(*) FROM fetch_requests q WHERE q.station_id = s.station_id), 0) AS n_requests,
  coalesce(o.n_obs, 0) AS n_obs, coalesce(o.n_days, 0) AS n_days,
  to_timestamp(o.lo) AS first_obs, to_timestamp(o.hi) AS last_obs
FROM stations s LEFT JOIN (
  SELECT station_id, count(*) AS n_obs, count(DISTINCT {_DT_DAY}) AS n_days, min(dt) AS lo, max(dt) AS hi
  FROM ({USABLE_OBSERVATIONS}) GROUP BY ALL
) o USING (station_id)
"""

NAMED_VALUES_CURRENT = """
SELECT run_id, dag_id, task_id, key,
       arg_max(value_id, (pushed_at, value_id)) AS value_id,
       arg_max(value, (pushed_at, value_id)) AS value,
       max(pushed_at) AS pushed_at,
       count(DISTINCT value_id) AS n_pushes
FROM task_values GROUP BY ALL
"""

LANDING_LATEST_VERSIONS = """
SELECT path, count(*) AS n_versions,
       arg_max(file_id, (modified_at, file_id)) AS latest_file_id,
       max(modified_at) AS latest_at,
       arg_max(size_bytes, (modified_at, file_id)) AS latest_size,
       regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv' AS in_glob
FROM landing_files GROUP BY path
"""

FETCH_RUN_SUMMARY = f"""
WITH r AS (SELECT request_id, bool_or(coalesce(status = 200, false)) AS any_ok FROM api_responses GROUP BY request_id),
u AS (SELECT DISTINCT request_id FROM ({USABLE_OBSERVATIONS}))
SELECT q.run_id, min(q.scheduled_at) AS started_at, count(DISTINCT q.request_id) AS n_requests,
  count(DISTINCT CASE WHEN r.request_id IS NOT NULL THEN q.request_id END) AS n_answered,
  count(DISTINCT CASE WHEN r.any_ok THEN q.request_id END) AS n_ok,
  count(DISTINCT CASE WHEN u.request_id IS NOT NULL THEN q.request_id END) AS n_usable
FROM fetch_requests q LEFT JOIN r USING (request_id) LEFT JOIN u USING (request_id)
GROUP BY q.run_id
"""

STATION_DAILY_AVAILABILITY = f"""
WITH r AS (SELECT request_id, bool_or(coalesce(status = 200, false)) AS any_ok FROM api_responses GROUP BY request_id),
u AS (SELECT DISTINCT request_id FROM ({USABLE_OBSERVATIONS})),
g AS (
  SELECT q.station_id, {_UTC_DAY.format(ts='q.scheduled_at')} AS day, count(DISTINCT q.request_id) AS n_requests,
    count(DISTINCT CASE WHEN r.request_id IS NOT NULL THEN q.request_id END) AS n_answered,
    count(DISTINCT CASE WHEN r.any_ok THEN q.request_id END) AS n_ok,
    count(DISTINCT CASE WHEN u.request_id IS NOT NULL THEN q.request_id END) AS n_usable
  FROM fetch_requests q LEFT JOIN r USING (request_id) LEFT JOIN u USING (request_id)
  GROUP BY ALL
)
SELECT *, n_usable / n_requests AS usable_share FROM g
"""

REPLY_COPIES_DAILY = f"""
WITH c AS (SELECT response_id, received_at, count(*) AS copies FROM api_responses GROUP BY ALL)
SELECT {_UTC_DAY.format(ts='received_at')} AS day, count(*) AS n_replies, sum(copies) AS n_deliveries,
  count(*) FILTER (WHERE copies > 1) AS n_repeated, max(copies) AS max_copies
FROM c GROUP BY 1
"""

RETRY_OUTCOMES = f"""
WITH u AS (SELECT DISTINCT request_id FROM ({USABLE_OBSERVATIONS})),
g AS (
  SELECT run_id, station_id, count(*) AS attempts,
    bool_or(attempt = 1 AND u.request_id IS NOT NULL) AS first_usable,
    bool_or(attempt = 2 AND u.request_id IS NOT NULL) AS retry_usable
  FROM fetch_requests q LEFT JOIN u USING (request_id) GROUP BY run_id, station_id
)
SELECT *, CASE WHEN first_usable THEN 'first' WHEN retry_usable THEN 'retry' ELSE 'failed' END AS outcome FROM g
"""

STALE_READINGS = f"""
SELECT o.response_id, o.station_id, o.dt, q.scheduled_at,
       CAST(floor((epoch_us(q.scheduled_at) - o.dt * 1000000) / 1000000) AS BIGINT) AS age_s
FROM ({USABLE_OBSERVATIONS}) o JOIN fetch_requests q USING (request_id)
WHERE epoch_us(q.scheduled_at) - o.dt * 1000000 > 86400000000
"""

ERROR_MESSAGE_SUMMARY = """
SELECT status,
  CASE WHEN status IS NULL THEN error ELSE CAST(status AS VARCHAR) || ' - ' || coalesce(body, '') END AS message,
  count(*) AS n, count(DISTINCT station_id) AS n_stations, min(received_at) AS first_at, max(received_at) AS last_at
FROM (SELECT DISTINCT * FROM api_responses WHERE status IS DISTINCT FROM 200)
GROUP BY ALL
"""

COORDINATE_MISMATCH = """
SELECT q.request_id, q.station_id,
  CASE WHEN s.station_id IS NULL THEN 'unknown_station'
       WHEN q.lat IS NULL OR q.lon IS NULL THEN 'missing'
       WHEN abs(q.lat - s.lon) <= 0.0001 AND abs(q.lon - s.lat) <= 0.0001 THEN 'swapped'
       ELSE 'other' END AS kind
FROM fetch_requests q LEFT JOIN stations s USING (station_id)
WHERE s.station_id IS NULL OR q.lat IS NULL OR q.lon IS NULL
   OR abs(q.lat - s.lat) > 0.0001 OR abs(q.lon - s.lon) > 0.0001
"""

HOURLY_STATION_SERIES = f"""
SELECT station_id, to_timestamp(dt - dt % 3600) AS hour, avg(t) AS mean_c, count(*) AS n_readings
FROM (
  SELECT station_id, dt, arg_max(temp - 273.15, response_id) AS t
  FROM ({USABLE_OBSERVATIONS}) GROUP BY station_id, dt
) GROUP BY ALL
"""

TEMPERATURE_ANOMALY = f"""
WITH d AS (SELECT station_id, day, mean_c FROM ({DAILY_STATION_TEMPERATURE}))
SELECT a.station_id, a.day, a.mean_c, avg(b.mean_c) AS baseline_c, a.mean_c - avg(b.mean_c) AS anomaly_c,
       count(b.mean_c) AS n_baseline_days
FROM d a LEFT JOIN d b ON a.station_id = b.station_id AND b.day BETWEEN a.day - 7 AND a.day - 1
GROUP BY a.station_id, a.day, a.mean_c
"""

TEMPERATURE_GAP_FILL = f"""
WITH h AS (
  SELECT station_id, CAST(epoch(hour) / 3600 AS BIGINT) AS h, mean_c FROM ({HOURLY_STATION_SERIES})
), p AS (
  SELECT station_id, h AS h1, mean_c AS c1,
         lead(h) OVER (PARTITION BY station_id ORDER BY h) AS h2,
         lead(mean_c) OVER (PARTITION BY station_id ORDER BY h) AS c2
  FROM h
)
SELECT station_id, to_timestamp(g.h * 3600) AS hour, c1 + (c2 - c1) * (g.h - h1) / (h2 - h1) AS filled_c
FROM p, LATERAL (SELECT unnest(range(h1 + 1, h2)) AS h) g
WHERE h2 - h1 > 1 AND h2 - h1 <= 6
"""

OBSERVATION_DAILY_PARTITIONS = f"""
SELECT {_UTC_DAY.format(ts='received_at')} AS day, response_id, station_id, name AS location,
       temp - 273.15 AS temperature_c, condition AS weather_condition,
       strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ({USABLE_OBSERVATIONS})
"""

# Words: maximal runs of characters outside the whitespace set of a plain str.split().
_TOKEN = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

TEXT_WORD_COUNT = f"""
SELECT file_id, path, CAST(len(regexp_extract_all(content, '{_TOKEN}')) AS BIGINT) AS n_words FROM text_files
"""

CORPUS_WORD_TOTAL = f"""
SELECT count(*) AS n_files, CAST(coalesce(sum(n_words), 0) AS BIGINT) AS n_words FROM ({TEXT_WORD_COUNT})
"""

WORD_COUNT = f"""
SELECT file_id, n_words FROM ({TEXT_WORD_COUNT})
UNION ALL SELECT NULL, CAST(coalesce(sum(n_words), 0) AS BIGINT) FROM ({TEXT_WORD_COUNT})
"""

WORD_FREQUENCY = f"""
SELECT token, count(*) AS n, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(regexp_extract_all(content, '{_TOKEN}')) AS token FROM text_files)
GROUP BY token
"""

WHITESPACE_TOKENS = f"""
SELECT file_id, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS pos, unnest(t) AS token
FROM (SELECT file_id, regexp_extract_all(content, '{_TOKEN}') AS t FROM text_files)
"""

REPUSHED_VALUES = """
SELECT run_id, dag_id, task_id, key, count(*) AS n_pushes,
       arg_min(value, (pushed_at, value_id)) AS first_value, arg_max(value, (pushed_at, value_id)) AS last_value,
       arg_min(value, (pushed_at, value_id)) <> arg_max(value, (pushed_at, value_id)) AS changed
FROM (SELECT DISTINCT * FROM task_values) GROUP BY ALL HAVING count(*) >= 2
"""

MISSING_NAMED_VALUES = """
SELECT r.run_id, k.key FROM (SELECT DISTINCT run_id FROM task_values WHERE dag_id = 'multi_value_example') r
CROSS JOIN (VALUES ('age'), ('city'), ('temperature'), ('is_sunny')) k(key)
WHERE NOT EXISTS (SELECT 1 FROM task_values t WHERE t.dag_id = 'multi_value_example'
                  AND t.run_id = r.run_id AND t.key = k.key)
"""

_CURRENT_MULTI = """
SELECT run_id, key, arg_max(value, (pushed_at, value_id)) AS value FROM task_values
WHERE dag_id = 'multi_value_example' AND task_id = 'generate_task' GROUP BY run_id, key
"""

NAMED_VALUES_ROUNDTRIP = f"""
WITH c AS ({_CURRENT_MULTI}), r AS (SELECT DISTINCT run_id FROM c)
SELECT r.run_id,
  (SELECT CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN CAST(value AS BIGINT) END FROM c WHERE c.run_id = r.run_id AND key = 'age') AS age,
  (SELECT CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END FROM c WHERE c.run_id = r.run_id AND key = 'city') AS city,
  (SELECT CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value AS DOUBLE) END FROM c WHERE c.run_id = r.run_id AND key = 'temperature') AS temperature,
  (SELECT CASE WHEN json_type(value) = 'BOOLEAN' THEN CAST(value AS BOOLEAN) END FROM c WHERE c.run_id = r.run_id AND key = 'is_sunny') AS is_sunny
FROM r
"""

KV_LOOKUP = f"SELECT *, CAST(NULL AS BIGINT) AS my_value FROM ({NAMED_VALUES_ROUNDTRIP})"

FETCH_RUNS_WITHOUT_PAYLOAD = """
WITH c AS (
  SELECT run_id, arg_max(value, (pushed_at, value_id)) AS value, max(pushed_at) AS pushed_at FROM task_values
  WHERE dag_id = 'weather_data_trigger_dag' AND task_id = 'fetch_weather_data_task' AND key = 'return_value'
  GROUP BY run_id
)
SELECT c.run_id, c.pushed_at, (SELECT count(*) FROM fetch_requests q WHERE q.run_id = c.run_id) AS n_requests
FROM c WHERE json_valid(c.value) AND json_type(c.value) = 'NULL'
"""

LANDING_REWRITE_REPORT = """
WITH f AS (
  SELECT path, arg_min(file_id, (modified_at, file_id)) AS first_file_id,
         arg_min(content, (modified_at, file_id)) AS first_content
  FROM landing_files GROUP BY path
)
SELECT l.file_id, l.path, l.modified_at, f.first_file_id, l.content = f.first_content AS same_content
FROM landing_files l JOIN f USING (path) WHERE l.file_id <> f.first_file_id
"""

TABLE_PREVIEW = """
WITH t AS (SELECT *, count(*) OVER () AS total_rows,
                  row_number() OVER (ORDER BY request_id) AS a, row_number() OVER (ORDER BY request_id DESC) AS d
           FROM fetch_requests)
SELECT request_id, run_id, station_id, lat, lon, scheduled_at, attempt, total_rows FROM t
WHERE total_rows <= 60 OR a <= 5 OR d <= 5
"""

NEAREST_STATION_PER_REQUEST = """
WITH d AS (
  SELECT q.request_id, q.station_id, s.station_id AS sid,
    2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(s.lat - q.lat) / 2), 2)
      + cos(radians(q.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - q.lon) / 2), 2)))) AS km
  FROM fetch_requests q, stations s WHERE q.lat IS NOT NULL AND q.lon IS NOT NULL
)
SELECT request_id, station_id, arg_min(sid, (km, sid)) AS nearest_station_id, min(km) AS distance_km,
       arg_min(sid, (km, sid)) = station_id AS matches
FROM d GROUP BY request_id, station_id
"""

KV_PUBLISH = """
SELECT station_id AS run_id, 'profile' AS producer, k.key, k.value_type,
  CASE WHEN k.key = 'age' THEN CAST(trunc(tz_offset_s / 3600) AS BIGINT) END AS v_bigint,
  CASE WHEN k.key = 'city' THEN name END AS v_string,
  CASE WHEN k.key = 'temperature' THEN lat END AS v_double,
  CASE WHEN k.key = 'is_sunny' THEN elevation_m > 100 END AS v_boolean
FROM stations CROSS JOIN (VALUES ('age', 'bigint'), ('city', 'string'), ('temperature', 'double'),
                                 ('is_sunny', 'boolean')) k(key, value_type)
"""

NAMED_VALUE_TYPES = f"""
SELECT dag_id, key,
  CASE WHEN NOT json_valid(value) THEN 'invalid'
       WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN 'integer'
       WHEN json_type(value) = 'DOUBLE' THEN 'float'
       WHEN json_type(value) = 'VARCHAR' THEN 'string'
       WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
       WHEN json_type(value) = 'NULL' THEN 'null'
       WHEN json_type(value) = 'OBJECT' THEN 'object'
       WHEN json_type(value) = 'ARRAY' THEN 'array' END AS json_type,
  count(*) AS n
FROM ({NAMED_VALUES_CURRENT}) GROUP BY ALL
"""

OBSERVATION_HEADER_CHECK = r"""
WITH cur AS (
  SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id, arg_max(content, (modified_at, file_id)) AS content
  FROM landing_files WHERE path LIKE '/landing/weather/%' AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv'
  GROUP BY path
), h AS (
  SELECT path, file_id, content, regexp_extract(regexp_replace(content, '^\x{FEFF}', ''), '^([^\r\n]*)', 1) AS header
  FROM cur
)
SELECT path, file_id,
  CASE WHEN length(content) = 0 THEN 'empty'
       WHEN header = 'location,temperature_c,weather_condition,timestamp' THEN 'celsius_c'
       WHEN header = 'location,temperature_celsius,weather_condition,timestamp' THEN 'celsius_long'
       ELSE 'unknown' END AS layout,
  CAST(greatest(len(regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                '(?:"(?:[^"]|"")*"|[^"\r\n])+')) - 1, 0) AS BIGINT) AS n_rows
FROM h
"""

# The fetch task's latest returned document per run, flattened by the reply
# rules: null, empty or invalid documents give no row.
PUSHED_WEATHER_TRANSFORM = f"""
WITH c AS (
  SELECT run_id, arg_max(value, (pushed_at, value_id)) AS body FROM task_values
  WHERE dag_id = 'weather_data_trigger_dag' AND task_id = 'fetch_weather_data_task' AND key = 'return_value'
  GROUP BY run_id
), j AS (
  SELECT run_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \\t\\r\\n]*\\{{') THEN body END AS doc
  FROM c WHERE body IS NOT NULL AND NOT {_EMPTY}
), f AS (
  SELECT run_id,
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
SELECT run_id, name AS location, temp - 273.15 AS temperature_c, condition AS weather_condition,
       strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM f WHERE temp IS NOT NULL AND dt IS NOT NULL AND n_conditions > 0
"""
