"""DuckDB SQL reference queries for the silver and gold plans."""

from wattloom.plans.common_sql import IS_VALID, READINGS_CTE, minute_means

SILVER_INCREMENTAL_LOAD = f"WITH {READINGS_CTE} SELECT sensor_id, ts, value FROM silver"

SILVER_FILE_LOG = (
    "SELECT file_name, count(*) AS row_count FROM sensor_readings GROUP BY ALL"
)

GOLD_MINUTE_BACKFILL = f"WITH {READINGS_CTE} {minute_means('silver')}"

GOLD_REPORT_VIEW = f"""
SELECT * REPLACE (strftime(minute_window, '%Y-%m-%d %H:%M:%S.%f') AS minute_window) FROM ({GOLD_MINUTE_BACKFILL})
"""

GOLD_WRITE_ONCE = f"""
WITH {READINGS_CTE},
in_time AS (SELECT * FROM silver QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY sensor_id, minute))
SELECT sensor_id, minute AS minute_window, avg(value) AS avg_temperature, count(*)::INT AS records_per_minute,
       loaded_at AS written_at
FROM in_time GROUP BY ALL
"""

GOLD_MINUTE_LOG = f"WITH {READINGS_CTE} SELECT DISTINCT sensor_id, minute AS minute_window FROM silver"

GOLD_LATE_MERGE = f"""
WITH {READINGS_CTE}
SELECT sensor_id, minute AS minute_window, avg(value) AS avg_temperature, count(*)::INT AS records_per_minute,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS action,
       avg(value) FILTER (early) AS previous_avg
FROM (SELECT *, loaded_at <= '2024-12-01 00:00:00' AS early FROM silver) GROUP BY ALL
"""

GOLD_HOUR_DAY_ROLLUP = f"""
WITH {READINGS_CTE}
SELECT sensor_id, grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS readings,
       count(DISTINCT minute) AS minutes, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM silver) GROUP BY ALL
"""

GOLD_GAP_FILL = f"""
WITH gold AS ({GOLD_MINUTE_BACKFILL}),
gaps AS (
    SELECT *, lead(avg_temperature) OVER later AS next_mean,
           date_diff('minute', minute_window, lead(minute_window) OVER later) AS distance
    FROM gold WINDOW later AS (PARTITION BY sensor_id ORDER BY minute_window)
)
SELECT sensor_id, minute_window, avg_temperature AS value, false AS filled FROM gold
UNION ALL
SELECT sensor_id, minute_window + to_minutes(step),
       (avg_temperature * (distance - step) + next_mean * step) / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 6)
"""

LAYER_RECONCILIATION = f"""
WITH {READINGS_CTE},
judged AS (
    SELECT *, valid AND loaded_at = min(loaded_at) OVER (PARTITION BY valid, sensor_id, minute) AS in_time
    FROM (SELECT *, {IS_VALID} AS valid, date_trunc('minute', ts) AS minute FROM bronze)
)
SELECT loaded_at, count(DISTINCT file_name) AS files, count(*) AS bronze_rows,
       count(*) FILTER (NOT valid) AS invalid_rows, count(*) FILTER (valid) AS silver_rows,
       count(DISTINCT (sensor_id, minute)) FILTER (in_time) AS gold_rows, count(*) FILTER (in_time) AS gold_readings,
       count(*) FILTER (valid AND NOT in_time) AS frozen_out
FROM judged GROUP BY ALL
"""

GOLD_WAITING_TRADEOFF = f"""
WITH {READINGS_CTE},
waited AS (
    SELECT *, loaded_at <= first_load + to_minutes(wait_minutes) AS in_time
    FROM (
        SELECT *, unnest([0, 2, 4, 10, 30, 60]) AS wait_minutes
        FROM (SELECT *, min(loaded_at) OVER (PARTITION BY sensor_id, minute) AS first_load FROM silver)
    )
),
minutes AS (
    SELECT wait_minutes, count(*) FILTER (in_time) AS kept, count(*) FILTER (NOT in_time) AS lost,
           abs(avg(value) FILTER (in_time) - avg(value)) AS error
    FROM waited GROUP BY wait_minutes, sensor_id, minute
)
SELECT wait_minutes, sum(kept)::BIGINT AS counted, sum(lost)::BIGINT AS left_out,
       count(*) FILTER (lost > 0) AS incomplete_minutes, avg(error) AS mean_error, max(error) AS max_error
FROM minutes GROUP BY ALL
"""

STREAM_MINUTE_MEAN = f"""
WITH {READINGS_CTE} {minute_means("silver WHERE minute + INTERVAL 3 MINUTES <= (SELECT max(ts) FROM silver)")}
"""

STREAM_LATEST_READING = f"""
WITH {READINGS_CTE}
SELECT sensor_id, ts, value, count(*) OVER (PARTITION BY sensor_id) AS readings FROM silver
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, value DESC) = 1
"""

STREAM_READING_DEDUP = (
    f"WITH {READINGS_CTE} SELECT DISTINCT sensor_id, ts, value FROM silver"
)

SENSOR_STORE_RETENTION = f"""
WITH {READINGS_CTE},
moved AS (
    SELECT *, CASE WHEN loaded_at <= '2024-12-01 00:00' AND ts < '2024-11-30 22:30' THEN TIMESTAMP '2024-12-01 00:00'
                   WHEN ts < '2024-12-01 01:30' THEN TIMESTAMP '2024-12-01 03:00' END AS moved_at
    FROM silver
)
SELECT if(moved_at IS NULL, 'silver', 'archive') AS tier, moved_at, sensor_id, date_trunc('hour', ts) AS hour_start,
       count(*) AS readings, avg(value) AS mean_value
FROM moved GROUP BY ALL
"""
