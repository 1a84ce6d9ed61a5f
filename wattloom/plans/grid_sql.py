"""DuckDB SQL reference queries for the grid plans."""

from wattloom.plans.common_sql import IMPORTED_GRID_CTE, to_utc

_MEASUREMENTS_CTE = f"""
measurements AS (SELECT signal_id, {to_utc("ts")} AS ts, value FROM signal_measurements),
usable AS (SELECT * FROM measurements WHERE signal_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value))"""

_ASSET_MEASUREMENTS_CTE = f"""{_MEASUREMENTS_CTE},
register AS (SELECT * FROM grid_signals QUALIFY signal_gid = min(signal_gid) OVER (PARTITION BY signal_id)),
on_assets AS (SELECT asset_id, unit, usable.* FROM usable JOIN register USING (signal_id) WHERE asset_id != '')"""

GRID_INTEGRITY_REPORT = """
SELECT * FROM (
    SELECT 'unknown_asset' AS problem, asset_id AS id, count(*) AS row_count
    FROM grid_signals ANTI JOIN grid_assets USING (asset_id) GROUP BY asset_id
    UNION ALL
    SELECT 'unknown_signal', signal_id, count(*)
    FROM signal_measurements ANTI JOIN grid_signals USING (signal_id) GROUP BY signal_id
    UNION ALL
    SELECT 'repeated_signal', signal_id, count(signal_id) - 1 FROM grid_signals GROUP BY signal_id
    UNION ALL
    SELECT 'repeated_measurement', signal_id, count(ts) - count(DISTINCT ts)
    FROM signal_measurements WHERE signal_id IS NOT NULL GROUP BY signal_id
    UNION ALL
    SELECT 'asset_without_signal', asset_id, 1 FROM grid_assets ANTI JOIN grid_signals USING (asset_id)
) WHERE row_count > 0
"""

ASSET_SIGNAL_LISTING = f"""
WITH {_MEASUREMENTS_CTE}
SELECT signal_gid, asset_id, descri AS description, signal_id, signal_name, unit,
       count(ts) AS measurements, min(ts) AS first_ts, max(ts) AS last_ts
FROM grid_signals JOIN grid_assets USING (asset_id) LEFT JOIN measurements USING (signal_id) GROUP BY ALL
"""

SIGNAL_MEASUREMENT_RANGE = f"""
WITH {_MEASUREMENTS_CTE} SELECT * FROM measurements WHERE signal_id = '700001' AND ts >= '2024-10-01' AND ts < '2024-11-01'
"""

SERIES_EXPORT_CSV = f"""
WITH {_MEASUREMENTS_CTE}
SELECT date_trunc('hour', ts) AS hour_start,
       avg(value) FILTER (signal_id = '700000') AS signal_700000,
       avg(value) FILTER (signal_id = '700001') AS signal_700001,
       avg(value) FILTER (signal_id = '1000000') AS signal_1000000,
       avg(value) FILTER (signal_id = '1000001') AS signal_1000001
FROM usable WHERE signal_id IN ('700000', '700001', '1000000', '1000001') GROUP BY ALL
"""

SERIES_ZOOM_LEVELS = f"""
WITH {_MEASUREMENTS_CTE}
SELECT signal_id, bucket_seconds, time_bucket(to_seconds(bucket_seconds), ts) AS bucket_start,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value, count(*) AS measurements
FROM (SELECT *, unnest([900, 3600, 21600, 86400]) AS bucket_seconds FROM usable) GROUP BY ALL
"""

SERIES_ZOOM = f"""
SELECT * FROM ({SERIES_ZOOM_LEVELS})
WHERE bucket_seconds = 21600 AND bucket_start >= '2024-08-01' AND bucket_start < '2025-01-01'
"""

THRESHOLD_OUTLIERS = f"""
WITH {_MEASUREMENTS_CTE}
SELECT signal_id, strftime(ts, '%d-%m-%Y') AS date_text, value, value - 80 AS error FROM usable WHERE value > 80
"""

THRESHOLD_SWEEP = f"""
WITH {_MEASUREMENTS_CTE}
SELECT signal_id, threshold, count(*) FILTER (value > threshold) AS outliers, avg((value > threshold)::INT) AS share,
       avg(value - threshold) FILTER (value > threshold) AS mean_error
FROM (SELECT *, unnest(range(101))::INT AS threshold FROM usable) GROUP BY ALL
"""

THRESHOLD_EPISODES = f"""
WITH {_MEASUREMENTS_CTE},
points AS (
    SELECT *, lead(ts) OVER by_time AS next_ts, count(*) FILTER (value <= 80) OVER by_time AS episode
    FROM (SELECT signal_id, ts, max(value) AS value FROM usable GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY signal_id ORDER BY ts)
)
SELECT signal_id, min(ts) AS started_at, last(next_ts ORDER BY ts) AS ended_at, count(*) AS points,
       max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_at
FROM points WHERE value > 80 GROUP BY signal_id, episode
"""

ASSET_POWER_VOLTAGE_ALIGN = f"""
WITH {_ASSET_MEASUREMENTS_CTE},
power AS (SELECT * FROM on_assets WHERE unit = 'kW'),
voltage AS (SELECT asset_id, ts, max(value) AS value FROM on_assets WHERE unit = 'kV' GROUP BY ALL)
SELECT power.asset_id, signal_id, power.ts, power.value AS power_kw,
       CASE WHEN power.ts - voltage.ts <= INTERVAL 15 MINUTES THEN voltage.ts END AS voltage_ts,
       CASE WHEN voltage_ts IS NOT NULL THEN voltage.value END AS voltage_kv
FROM power ASOF LEFT JOIN voltage ON power.asset_id = voltage.asset_id AND power.ts >= voltage.ts
"""

ASSET_DAILY_ENERGY = f"""
WITH {_ASSET_MEASUREMENTS_CTE},
segments AS (
    SELECT *, date_diff('microsecond', ts, lead(ts) OVER by_time) / 3.6e9 AS hours,
           (value + lead(value) OVER by_time) / 2 AS kw
    FROM (SELECT asset_id, signal_id, ts, avg(value) AS value FROM on_assets WHERE unit = 'kW' GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY signal_id ORDER BY ts)
)
SELECT asset_id, ts::DATE AS day, sum(kw * hours) AS energy_kwh, sum(hours) AS signal_hours,
       count(DISTINCT signal_id) AS signals
FROM segments WHERE hours <= 0.5 GROUP BY ALL
"""

SIGNAL_PAIR_CORRELATION = f"""
WITH {_ASSET_MEASUREMENTS_CTE},
hourly AS (SELECT asset_id, signal_id, date_trunc('hour', ts) AS hour, avg(value) AS mean FROM on_assets GROUP BY ALL)
SELECT asset_id, a.signal_id AS signal_a, b.signal_id AS signal_b, count(*) AS hours,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation
FROM hourly a JOIN hourly b USING (asset_id, hour) WHERE a.signal_id < b.signal_id GROUP BY ALL HAVING count(*) >= 12
"""

GRID_STORE_LOOKUP = f"""
WITH {IMPORTED_GRID_CTE}, {_MEASUREMENTS_CTE}
SELECT asset_id::BIGINT AS asset_id, descri AS description, signal_id::BIGINT AS signal_id, signal_name, unit, ts, value
FROM assets LEFT JOIN signals USING (asset_id)
LEFT JOIN (SELECT * FROM measurements WHERE ts >= '2024-10-01' AND ts < '2024-11-01') USING (signal_id)
"""
