"""DuckDB reference queries for the sensor plans."""

from wattloom.plans.common_sql import IS_VALID, READINGS_CTE, SENSORS_CTE

SENSOR_LIST_LOAD = (
    f"WITH {SENSORS_CTE} SELECT * EXCLUDE (published_at, place) FROM sensors"
)

SENSOR_HISTORY = f"""
WITH {READINGS_CTE}, {SENSORS_CTE}
SELECT sensor_id, ts, value, unit, description, lat, lng FROM silver JOIN sensors USING (sensor_id)
WHERE sensor_type = 'temperature' AND ts >= '2024-11-30 23:00:00' AND ts < '2024-12-01 01:00:00'
  AND loaded_at <= '2024-12-01 01:00:00'
"""

SENSOR_CATALOGUE = f"""
WITH {READINGS_CTE}, {SENSORS_CTE}
SELECT sensor_id,
       CASE WHEN count(list_id) = 0 THEN 'unknown' WHEN count(ts) = 0 THEN 'silent' ELSE 'active' END AS status,
       sensor_type, unit, description, count(ts) AS readings,
       min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS min_value, max(value) AS max_value
FROM sensors FULL JOIN silver USING (sensor_id) GROUP BY ALL
"""

SENSOR_QUALITY_INDICATOR = f"""
WITH {READINGS_CTE}, {SENSORS_CTE}
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, count(*) AS received,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing, count(*) FILTER (value < 0) AS negative,
       count(*) FILTER (NOT isnan(value) AND (value < range_min OR value > range_max)) AS out_of_range,
       count(*) - count(DISTINCT (ts, value)) AS duplicates,
       avg({IS_VALID}::INT) AS valid_share, count(*) / 3600 AS completeness
FROM bronze LEFT JOIN sensors USING (sensor_id) GROUP BY ALL
"""

READINGS_RANGE_AS_OF = f"""
WITH {READINGS_CTE}, {SENSORS_CTE},
editions AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY sensor_id, published_at ORDER BY list_id DESC, place DESC) = 1
)
SELECT silver.sensor_id, ts, value, range_min, range_max, list_id
FROM silver ASOF JOIN editions ON silver.sensor_id = editions.sensor_id AND ts >= published_at
WHERE value < range_min OR value > range_max
"""

SENSOR_OUTAGES = f"""
WITH {READINGS_CTE},
neighbours AS (
    SELECT sensor_id, ts AS last_seen, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS back_at FROM silver
)
SELECT *, date_diff('microsecond', last_seen, coalesce(back_at, max(last_seen) OVER ())) / 1e6 AS gap_seconds
FROM neighbours QUALIFY gap_seconds > 60
"""

SENSOR_STUCK_RUNS = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, value)
              - row_number() OVER (PARTITION BY sensor_id, value ORDER BY ts) AS run
    FROM (SELECT DISTINCT sensor_id, ts, value FROM silver)
)
SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, value, count(*) AS readings
FROM numbered GROUP BY sensor_id, value, run HAVING count(*) >= 20
"""

SENSOR_SPIKES = f"""
WITH {READINGS_CTE},
judged AS (
    SELECT sensor_id, ts, value, avg(value) OVER before AS baseline_mean,
           (value - avg(value) OVER before) / stddev_pop(value) OVER before AS score
    FROM silver
    WINDOW before AS (
        PARTITION BY sensor_id ORDER BY minute
        RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
    QUALIFY count(*) OVER before >= 10 AND min(value) OVER before < max(value) OVER before
)
SELECT * FROM judged WHERE abs(score) > 4 + 1e-10
"""

STREAM_SENSOR_SESSIONS = f"""
WITH {READINGS_CTE},
marked AS (SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > INTERVAL 5 MINUTES AS opens FROM silver),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY ts) AS session FROM marked)
SELECT sensor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings, avg(value) AS mean_value
FROM numbered GROUP BY sensor_id, session
"""

CHATTY_SENSORS = """
SELECT sensor_id, count(*) AS readings, (SELECT count(sensor_id) FROM sensor_readings) AS total_readings
FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING 1000 * readings >= total_readings
"""

EXACT_ACTIVE_SENSORS = f"""
WITH {READINGS_CTE}
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM silver) GROUP BY ALL
"""

SORTED_LOAD_DELAYS = f"""
WITH {READINGS_CTE}
SELECT date_trunc('hour', loaded_at) AS hour_start,
       list_sort(list(date_diff('microsecond', ts, loaded_at) / 1e6)) AS delays
FROM bronze WHERE ts IS NOT NULL GROUP BY ALL
"""

SENSOR_LIST_HISTORY = f"""
WITH {SENSORS_CTE},
counted AS (
    SELECT *, (lat, lng, unit, sensor_type, range_min, range_max, description) AS attributes FROM entries
    QUALIFY row_number() OVER (PARTITION BY sensor_id, published_at ORDER BY list_id DESC, place DESC) = 1
),
opening AS (
    SELECT * FROM counted
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY sensor_id ORDER BY published_at)
)
SELECT sensor_id, (row_number() OVER in_time)::INT AS version, published_at AS valid_from,
       lead(published_at) OVER in_time AS valid_to,
       lat, lng, unit, sensor_type, range_min, range_max, description, list_id
FROM opening WINDOW in_time AS (PARTITION BY sensor_id ORDER BY published_at)
"""
