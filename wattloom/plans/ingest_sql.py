"""DuckDB SQL reference queries for the ingest plans."""

from wattloom.plans.common_sql import (
    FILE_LINES_CTE,
    IS_VALID,
    MESSAGES_CTE,
    PARSED_LINES_CTE,
    SENSORS_CTE,
    try_parse_json_object,
    minute_means,
    type_name,
    to_utc,
)

_SENSOR_LINES_CTE = f"""{MESSAGES_CTE},
lines AS (SELECT received_at, text AS line FROM messages WHERE topic = 'sensors' AND text IS NOT NULL), {PARSED_LINES_CTE}"""

MESSAGES_TO_GOLD = f"""
WITH {_SENSOR_LINES_CTE},
accepted AS (SELECT * FROM parsed QUALIFY count(error) OVER (PARTITION BY date_trunc('minute', received_at)) = 0)
{minute_means(f"accepted WHERE {IS_VALID}")}
"""

STREAM_TOPIC_HEALTH = f"""
WITH {MESSAGES_CTE}
SELECT topic, date_trunc('minute', received_at) AS minute_start, count(*) AS messages,
       sum(octet_length(payload))::BIGINT AS payload_bytes, count(*) FILTER (text IS NULL) AS undecodable,
       count(*) FILTER (text IS NOT NULL AND {try_parse_json_object("text")} IS NULL) AS not_object
FROM messages GROUP BY ALL
"""

STREAM_RANGE_ALERTS = f"""
WITH {_SENSOR_LINES_CTE}, {SENSORS_CTE}
SELECT sensor_id, ts, received_at, value, if(value < range_min, 'low', 'high') AS side,
       if(value < range_min, range_min - value, value - range_max) AS excess
FROM parsed JOIN sensors USING (sensor_id)
WHERE ts IS NOT NULL AND (value < range_min OR value > range_max)
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
objects AS (
    SELECT *, row_number() OVER () AS message, count(*) OVER (PARTITION BY topic) AS considered
    FROM (SELECT topic, received_at, {try_parse_json_object("text")} AS doc FROM messages) WHERE doc IS NOT NULL
),
fields AS (
    SELECT topic, received_at, considered, entry.key AS field, {type_name("entry.type")} AS json_type
    FROM objects, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY message, entry.key ORDER BY entry.id DESC) = 1
)
SELECT topic, field, json_type, count(*) AS messages, count(*) / max(considered) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields GROUP BY ALL
"""

SETTLED_FILE_LISTING = f"""
WITH files AS (SELECT file_name, {to_utc("modified_at")} AS modified_at FROM raw_files WHERE file_name LIKE '%.json'),
listed AS (
    SELECT *, CASE WHEN modified_at <= '2024-12-01 04:00:00' THEN TIMESTAMP '2024-12-01 04:02:00'
                   WHEN modified_at <= '2024-12-01 04:04:00' THEN TIMESTAMP '2024-12-01 04:06:00' END AS cycle_at
    FROM files
)
SELECT *, row_number() OVER (PARTITION BY cycle_at ORDER BY file_name) AS position
FROM listed WHERE cycle_at IS NOT NULL
"""

RAW_LINE_PARSE = f"""
WITH {FILE_LINES_CTE}, {PARSED_LINES_CTE} SELECT file_name, sensor_id, ts, value, error FROM parsed WHERE NOT blank
"""

RAW_FILE_QUARANTINE = f"""
WITH {FILE_LINES_CTE}, {PARSED_LINES_CTE},
files AS (
    SELECT file_name, count(*) FILTER (error IS NULL) AS good_lines, count(error) FILTER (NOT blank) AS bad_lines,
           min(line_number) FILTER (error IS NOT NULL AND NOT blank) AS first_bad_line,
           arg_min(error, line_number) FILTER (error IS NOT NULL AND NOT blank) AS first_error
    FROM parsed WHERE file_name LIKE '%.json' GROUP BY ALL
)
SELECT file_name, if(bad_lines > 0, 'bad_lines', 'empty') AS reason, * EXCLUDE (file_name)
FROM files WHERE bad_lines > 0 OR good_lines = 0
"""

RAW_ARCHIVE_COMPACTION = f"""
SELECT file_name, date_trunc('hour', {to_utc("modified_at")}) AS archive_hour, {to_utc("modified_at")} AS modified_at,
       strlen(content) AS size_bytes, sha256(content) AS checksum
FROM raw_files
"""

RAW_QUARANTINE_REPLAY = f"""
WITH {FILE_LINES_CTE}, {PARSED_LINES_CTE},
judged AS (
    SELECT *, count(error) OVER (PARTITION BY file_name) > 0 AS replayed
    FROM parsed WHERE file_name LIKE '%.json' AND NOT blank
)
SELECT sensor_id, date_trunc('minute', ts) AS minute_window, avg(value) AS avg_temperature,
       count(*)::INT AS records_per_minute, count(*) FILTER (replayed) AS recovered,
       avg(value) FILTER (NOT replayed) AS previous_avg
FROM judged WHERE {IS_VALID} GROUP BY ALL HAVING recovered > 0
"""
