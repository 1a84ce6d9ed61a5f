"""DuckDB SQL reference queries for the electricity flow plans."""

from wattloom.plans.common_sql import (
    DAILY_BALANCE_AGGREGATES,
    EXPORT_COLUMNS,
    METRIC_COLUMNS,
    FLOWS_CTE,
    IMPORT_COLUMNS,
    MESSAGES_CTE,
    try_parse_json_object,
    try_parse_utc_time,
)

_FLOW_COLUMNS = IMPORT_COLUMNS + EXPORT_COLUMNS
_MESSAGE_KEYS = {
    **{name: name[:5].upper() + "_kWh" for name in _FLOW_COLUMNS},
    "nettoimport": "Nettoimport",
}


def _season_expr(date_col: str) -> str:
    return f"""CASE WHEN month({date_col}) IN (12, 1, 2) THEN 'winter' WHEN month({date_col}) <= 5 THEN 'spring'
        WHEN month({date_col}) <= 8 THEN 'summer' ELSE 'autumn' END"""


def _message_kwh_expr(name: str) -> str:
    json_path = f"'$.{_MESSAGE_KEYS[name]}'"
    is_number = f"json_type(doc, {json_path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_number} THEN (doc ->> {json_path})::DOUBLE ELSE 0 END AS {name}"
    )


# Metrics are aliased to the batch delivery column names, but their values are still in kWh.
_FLOW_MESSAGES_CTE = f"""{MESSAGES_CTE},
timed AS (
    SELECT received_at, {try_parse_json_object("text")} AS doc, {try_parse_utc_time("(doc ->> '$.Datetime')")} AS ts
    FROM messages WHERE topic = 'energy_flow_in_and_out_switzerland_electricity_per_second'
),
seconds AS (
    SELECT ts, received_at, date_trunc('hour', ts) AS hour_start, {", ".join(map(_message_kwh_expr, METRIC_COLUMNS))}
    FROM timed WHERE ts IS NOT NULL
)"""

_DAILY_FLOWS_CTE = f"""{FLOWS_CTE},
days AS (
    SELECT area_id, day, sum(imports) AS imports, sum(exports) AS exports, sum(net) AS net FROM flows GROUP BY ALL
)"""

_BORDER_FLOWS_CTE = f"""{FLOWS_CTE},
borders AS (
    SELECT day, if(name LIKE 'ch%', 'export', 'import') AS direction,
           upper(if(name LIKE 'ch%', name[4:5], name[1:2])) AS country, mwh
    FROM flows UNPIVOT (mwh FOR name IN ({", ".join(_FLOW_COLUMNS)}))
)"""

# Fit one model per row of `origins`, using the 56-day window ending at that origin. The caller must define `origins`.
_FORECASTS_CTE = """
history AS (
    SELECT area_id, origin, day - origin AS x, dayofweek(day) AS weekday, net
    FROM origins JOIN days USING (area_id) WHERE day BETWEEN origin - 55 AND origin
),
fits AS (
    SELECT area_id, origin, count(*) AS history_days, avg(net) AS mean,
           if(count(*) > 1, regr_slope(net, x), 0) AS slope,
           if(count(*) > 1, regr_intercept(net, x), avg(net)) AS intercept
    FROM history GROUP BY ALL
),
residuals AS (
    SELECT area_id, origin, weekday, avg(net - intercept - slope * x) AS residual
    FROM history JOIN fits USING (area_id, origin) GROUP BY ALL
),
ahead AS (
    SELECT *, origin + horizon AS day, dayofweek(origin + horizon) AS weekday
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM fits)
),
forecasts AS (
    SELECT *, intercept + slope * horizon + coalesce(residual, 0) AS forecast_mwh
    FROM ahead LEFT JOIN residuals USING (area_id, origin, weekday)
)"""

FLOWS_DELIVERY_UPSERT = f"""
WITH {FLOWS_CTE}
SELECT area_id, hour_start, record_id, {", ".join(METRIC_COLUMNS)},
       count(*) OVER (PARTITION BY area_id, hour_start) AS versions
FROM dated QUALIFY row_number() OVER (PARTITION BY area_id, hour_start ORDER BY delivered_at DESC, record_id DESC) = 1
"""

FLOWS_STREAM_HOURLY = f"""
WITH {_FLOW_MESSAGES_CTE}
SELECT hour_start, {", ".join(f"sum({name}) / 1000 AS {name}" for name in METRIC_COLUMNS)}, count(*) AS messages
FROM seconds GROUP BY ALL
"""

FLOWS_FEED_AUDIT = f"""
WITH {_FLOW_MESSAGES_CTE},
netted AS (SELECT *, {" + ".join(IMPORT_COLUMNS)} - ({" + ".join(EXPORT_COLUMNS)}) AS net FROM seconds),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM seconds)
SELECT hour_start, count(ts) AS messages, 3600 - count(DISTINCT date_trunc('second', ts)) AS missing_seconds,
       count(ts) - count(DISTINCT date_trunc('second', ts)) AS repeated_messages,
       count(*) FILTER (abs(nettoimport - net) > 0.001) AS mismatch_messages,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM hours LEFT JOIN netted USING (hour_start) GROUP BY ALL
"""


def _build_live_balance_query(batch_source: str) -> str:
    return f"""
WITH {FLOWS_CTE},
delivered AS (
    SELECT date_trunc('hour', hour_start) AS hour, sum(imports) AS imports, sum(exports) AS exports, true AS batch
    FROM {batch_source} GROUP BY ALL
),
hours AS (
    SELECT * FROM delivered
    UNION ALL
    SELECT hour_start, {" + ".join(IMPORT_COLUMNS)}, {" + ".join(EXPORT_COLUMNS)}, false
    FROM ({FLOWS_STREAM_HOURLY}) WHERE hour_start NOT IN (SELECT hour FROM delivered)
)
SELECT (hour AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Zurich')::DATE AS day,
       sum(imports) AS imports_mwh, sum(exports) AS exports_mwh, sum(imports - exports) AS net_mwh,
       (count(*) FILTER (batch))::INT AS batch_hours, (count(*) FILTER (NOT batch))::INT AS stream_hours
FROM hours GROUP BY ALL
"""


FLOWS_LIVE_BALANCE = _build_live_balance_query("flows")

FLOWS_LIVE_REPORT = f"""
WITH balance AS ({_build_live_balance_query(f"flows SEMI JOIN ({FLOWS_DELIVERY_UPSERT}) USING (record_id)")}),
days AS (SELECT *, 0 AS area_id, net_mwh AS net FROM balance),
origins AS (SELECT area_id, max(day) AS origin FROM days GROUP BY ALL), {_FORECASTS_CTE},
periods AS (
    SELECT section, date_trunc(section, day)::DATE AS period_start, sum(imports_mwh) AS imports_mwh,
           sum(exports_mwh) AS exports_mwh, sum(net) AS net_mwh, sum(stream_hours)::INT AS stream_hours
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS section FROM days) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY section ORDER BY imports_mwh DESC, period_start)::INT AS import_rank,
       row_number() OVER (PARTITION BY section ORDER BY exports_mwh DESC, period_start)::INT AS export_rank,
       (SELECT avg(net) FROM days WHERE section = 'day' AND period_start - day BETWEEN 0 AND 6) AS net_mean_7d
FROM periods
UNION ALL BY NAME
SELECT 'forecast' AS section, day AS period_start, forecast_mwh AS net_mwh FROM forecasts
"""

FLOWS_PERIOD_TOTALS = f"""
WITH {FLOWS_CTE}
SELECT area_id, grain, date_trunc(grain, day)::DATE AS period_start,
       {", ".join(f"sum({name}) AS {name}" for name in METRIC_COLUMNS)}, count(*) AS records
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM flows) GROUP BY ALL
"""

FLOWS_NET_BALANCE = f"WITH {FLOWS_CTE} SELECT area_id, day, {DAILY_BALANCE_AGGREGATES} FROM flows GROUP BY ALL"

FLOWS_PEAK_DAYS = f"""
WITH {_BORDER_FLOWS_CTE},
countries AS (SELECT direction, day, country, sum(mwh) AS mwh FROM borders GROUP BY ALL),
days AS (
    SELECT direction, day, sum(mwh) AS total_mwh, first(country ORDER BY mwh DESC, country) AS top_country
    FROM countries GROUP BY ALL
)
SELECT direction, (row_number() OVER (PARTITION BY direction ORDER BY total_mwh DESC, day))::INT AS position,
       day, total_mwh, top_country
FROM days QUALIFY position <= 10
"""

FLOWS_COUNTRY_SHARE = f"""
WITH {_BORDER_FLOWS_CTE}
SELECT *, total_mwh / nullif(sum(total_mwh) OVER (PARTITION BY direction), 0) AS share,
       (rank() OVER (PARTITION BY direction ORDER BY total_mwh DESC))::INT AS position
FROM (SELECT direction, country, sum(mwh) AS total_mwh FROM borders GROUP BY ALL)
"""

FLOWS_TREND = f"""
WITH {_DAILY_FLOWS_CTE}
SELECT area_id, day, imports AS imports_mwh, exports AS exports_mwh,
       avg(imports) OVER week AS imports_mean_7d, avg(exports) OVER week AS exports_mean_7d,
       net - lag(net) OVER (PARTITION BY area_id ORDER BY day) AS net_change_mwh
FROM days WINDOW week AS (PARTITION BY area_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

FLOWS_NET_PERIODS = f"""
WITH {_DAILY_FLOWS_CTE},
states AS (
    SELECT *, CASE WHEN net > 1e-6 THEN 'import' WHEN net < -1e-6 THEN 'export' ELSE 'balanced' END AS state FROM days
),
marked AS (
    SELECT *, state != lag(state) OVER by_day OR day - 1 != lag(day) OVER by_day AS opens
    FROM states WINDOW by_day AS (PARTITION BY area_id ORDER BY day)
)
SELECT area_id, min(day) AS first_day, max(day) AS last_day, state, count(*)::INT AS days, sum(net) AS net_mwh
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY area_id ORDER BY day) AS period FROM marked)
GROUP BY area_id, period, state
"""

FLOWS_SEASONALITY = f"""
WITH {_DAILY_FLOWS_CTE},
flagged AS (
    SELECT *, season = {_season_expr("day")} AS inside
    FROM (SELECT *, unnest(['winter', 'spring', 'summer', 'autumn']) AS season FROM days)
)
SELECT area_id, season, count(*) FILTER (inside) AS days, avg(imports) FILTER (inside) AS mean_imports_mwh,
       avg(exports) FILTER (inside) AS mean_exports_mwh, avg(net) FILTER (inside) AS mean_net_mwh,
       CASE WHEN min(net) < max(net) AND NOT bool_and(inside) THEN corr(net, inside::INT) END AS correlation
FROM flagged GROUP BY ALL HAVING bool_or(inside)
"""

FLOWS_LOAD_CORRELATION = f"""
WITH {FLOWS_CTE},
measures AS (
    SELECT day, measure, sum(mwh) AS mwh FROM flows UNPIVOT (mwh FOR measure IN (imports, exports, net)) GROUP BY ALL
),
loads AS (
    SELECT (ts AT TIME ZONE 'Europe/Zurich')::DATE AS day, avg(value) AS kw FROM signal_measurements
    WHERE isfinite(value) AND signal_id IN (SELECT signal_id FROM grid_signals WHERE unit = 'kW') GROUP BY ALL
),
pairs AS (
    SELECT measure, measures.day - loads.day AS lag_days, mwh, kw
    FROM measures JOIN loads ON loads.day BETWEEN measures.day - 7 AND measures.day
)
SELECT measure, lag_days::INT AS lag_days, count(kw) AS days,
       CASE WHEN min(mwh) < max(mwh) AND min(kw) < max(kw) THEN corr(mwh, kw) END AS correlation
FROM (SELECT unnest(['imports', 'exports', 'net']) AS measure, range AS lag_days FROM range(8))
LEFT JOIN pairs USING (measure, lag_days) GROUP BY ALL
"""

FLOWS_HOUR_PROFILE = f"""
WITH {FLOWS_CTE},
hours AS (SELECT date_trunc('hour', hour_start) AS hour, sum(net) AS net FROM flows GROUP BY ALL)
SELECT {_season_expr("clock")} AS season, isodow(clock) > 5 AS weekend, hour(clock)::INT AS local_hour, count(*) AS hours,
       avg(net) AS mean_net_mwh, min(net) AS min_net_mwh, max(net) AS max_net_mwh,
       avg((net > 1e-6)::INT) AS import_share
FROM (SELECT net, hour AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Zurich' AS clock FROM hours) GROUP BY ALL
"""

FLOWS_BALANCING_ADVICE = f"""
WITH {FLOWS_CTE},
hours AS (SELECT area_id, day, sum(net) AS net FROM flows GROUP BY area_id, day, date_trunc('hour', hour_start)),
days AS (
    SELECT area_id, day, sum(if(net > 0, net, 0)) AS deficit, sum(if(net < 0, -net, 0)) AS surplus
    FROM hours WHERE isfinite(net) GROUP BY ALL
),
areas AS (
    SELECT area_id, sum(greatest(deficit - surplus, 0)) AS need, sum(greatest(surplus - deficit, 0)) AS spare
    FROM days GROUP BY ALL
),
seasons AS (
    SELECT area_id, {_season_expr("day")} AS season, sum(deficit) AS deficit_mwh,
           sum(least(deficit, surplus)) AS daily_cover_mwh, max(least(deficit, surplus)) AS largest_day_mwh,
           sum(greatest(deficit - surplus, 0) * if(spare >= need, 1, spare / need)) AS seasonal_cover_mwh
    FROM days JOIN areas USING (area_id) GROUP BY ALL
)
SELECT *, CASE WHEN deficit_mwh <= 1e-6 THEN 'none needed' WHEN 2 * daily_cover_mwh >= deficit_mwh THEN 'daily storage'
               WHEN 2 * (daily_cover_mwh + seasonal_cover_mwh) >= deficit_mwh THEN 'seasonal storage'
               ELSE 'more supply' END AS advice
FROM seasons
"""

FLOWS_RECORD_AUDIT = f"""
WITH {FLOWS_CTE},
calendar AS (
    SELECT area_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated GROUP BY area_id
),
judged AS (
    SELECT *, {" OR ".join(f"coalesce(isnan({name}), true)" for name in METRIC_COLUMNS)} AS incomplete,
           {" OR ".join(f"{name} < 0" for name in _FLOW_COLUMNS)} AS negative,
           abs(nettoimport - ({" + ".join(IMPORT_COLUMNS)} - {" - ".join(EXPORT_COLUMNS)})) > 0.001 AS mismatch
    FROM dated
),
days AS (
    SELECT area_id, day, count(DISTINCT date_trunc('hour', hour_start)) AS hours, count(hour_start) AS records,
           count(*) FILTER (incomplete) AS incomplete_rows, count(*) FILTER (negative) AS negative_rows,
           count(*) FILTER (mismatch AND NOT incomplete) AS mismatch_rows
    FROM calendar LEFT JOIN judged USING (area_id, day) GROUP BY ALL
)
SELECT area_id, day,
       ((epoch((day + 1)::TIMESTAMP AT TIME ZONE 'Europe/Zurich') - epoch(day::TIMESTAMP AT TIME ZONE 'Europe/Zurich'))
        / 3600)::INT AS expected_hours,
       (expected_hours - hours)::INT AS missing_hours, records - hours AS repeated_rows,
       incomplete_rows, negative_rows, mismatch_rows
FROM days
"""

FLOWS_WEEK_FORECAST = f"""
WITH {_DAILY_FLOWS_CTE}, origins AS (SELECT area_id, max(day) AS origin FROM days GROUP BY ALL), {_FORECASTS_CTE}
SELECT area_id, horizon, day, forecast_mwh, history_days::INT AS history_days FROM forecasts
"""

FLOWS_FORECAST_BACKTEST = f"""
WITH {_DAILY_FLOWS_CTE}, origins AS (SELECT area_id, day AS origin FROM days WHERE isodow(day) = 7), {_FORECASTS_CTE}
SELECT area_id, horizon, count(*) AS forecasts, avg(abs(forecast_mwh - net)) AS mae_mwh,
       sqrt(avg((forecast_mwh - net) ** 2)) AS rmse_mwh, avg(abs(mean - net)) AS baseline_mae_mwh
FROM forecasts JOIN days USING (area_id, day) WHERE history_days >= 28 GROUP BY ALL
"""
