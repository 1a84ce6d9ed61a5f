"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries favour readability over scalability, using whole-key windows, nested loops and recursion.
They share no code with the operators. Timestamps are timezone-naive and in UTC.
"""


def to_utc(column: str) -> str:
    """Convert a stored instant to a UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def strip(column: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return rf"nullif(regexp_replace({column}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')"


def try_parse_json_object(text: str) -> str:
    """Parse a string as a single complete JSON object, or return null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def type_name(duckdb_type: str) -> str:
    """Map a DuckDB JSON type name to the standard JSON type name."""
    return f"""CASE {duckdb_type} WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower({duckdb_type}) END"""


def try_parse_utc_time(text: str) -> str:
    """Parse a producer's UTC timestamp string, or return null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def minute_means(source: str) -> str:
    """Build a query for the mean and count of readings per sensor and minute."""
    return f"""
SELECT sensor_id, date_trunc('minute', ts) AS minute_window,
       avg(value) AS avg_temperature, count(*)::INT AS records_per_minute
FROM {source} GROUP BY ALL"""


IS_VALID = "coalesce(sensor_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(value) AND value >= 0, false)"

READINGS_CTE = f"""
bronze AS (
    SELECT sensor_id, {to_utc("ts")} AS ts, value, file_name, {to_utc("loaded_at")} AS loaded_at FROM sensor_readings
),
silver AS (SELECT *, date_trunc('minute', ts) AS minute FROM bronze WHERE {IS_VALID})"""

MESSAGES_CTE = f"""
messages AS (
    SELECT topic, payload, {to_utc("received_at")} AS received_at, try(decode(payload)) AS text FROM broker_messages
)"""

FILE_LINES_CTE = rf"""
lines AS (
    SELECT file_name, {to_utc("modified_at")} AS modified_at,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM raw_files)
)"""

# Parses and validates every row of a table named lines.
PARSED_LINES_CTE = rf"""
typed AS (
    SELECT *, {try_parse_json_object("line")} AS doc,
        CASE json_type(doc, '$.dt')
            WHEN 'VARCHAR' THEN {try_parse_utc_time("(doc ->> '$.dt')")}
            WHEN 'OBJECT' THEN CASE WHEN regexp_full_match(doc ->> '$.dt.micros', '-?\d+')
                THEN make_timestamp(try_cast(doc ->> '$.dt.micros' AS BIGINT)) END
        END AS read_ts,
        CASE WHEN regexp_full_match(doc ->> '$.value', '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN (doc ->> '$.value')::DOUBLE END AS read_value
    FROM lines
),
parsed AS (
    SELECT *,
        CASE WHEN doc IS NULL THEN 'not_object'
             WHEN read_ts IS NULL AND json_type(doc, '$.dt') != 'NULL' THEN 'bad_time'
             WHEN read_value IS NULL AND json_type(doc, '$.value') NOT IN ('NULL', 'DOUBLE') THEN 'bad_value'
        END AS error,
        CASE WHEN error IS NULL THEN doc ->> '$.id' END AS sensor_id,
        CASE WHEN error IS NULL THEN read_ts END AS ts,
        CASE WHEN error IS NULL THEN read_value END AS value,
        {strip("line")} IS NULL AS blank
    FROM typed
)"""

SENSORS_CTE = f"""
entries AS (
    SELECT entry.key AS sensor_id,
           try_cast(entry.value ->> 'lat' AS DOUBLE) AS lat, try_cast(entry.value ->> 'lng' AS DOUBLE) AS lng,
           entry.value ->> 'unit' AS unit, entry.value ->> 'type' AS sensor_type,
           coalesce((entry.value ->> '$.range[0]')::DOUBLE, 0) AS range_min,
           coalesce((entry.value ->> '$.range[1]')::DOUBLE, 100) AS range_max,
           entry.value ->> 'description' AS description,
           list_id, {to_utc("published_at")} AS published_at, entry.id AS place
    FROM sensor_lists, json_each({try_parse_json_object("doc")}) AS entry
),
sensors AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY published_at DESC, list_id DESC, place DESC) = 1
)"""

IMPORTED_GRID_CTE = """
assets AS (SELECT * FROM grid_assets WHERE regexp_full_match(asset_id, '[1-9][0-9]{0,17}')),
signals AS (
    SELECT * FROM grid_signals SEMI JOIN assets USING (asset_id)
    WHERE regexp_full_match(signal_id, '[1-9][0-9]{0,17}')
    QUALIFY signal_gid = min(signal_gid) OVER (PARTITION BY signal_id)
)"""

IMPORT_COLUMNS = ["at_ch_mwh", "de_ch_mwh", "fr_ch_mwh", "it_ch_mwh"]
EXPORT_COLUMNS = ["ch_at_mwh", "ch_de_mwh", "ch_fr_mwh", "ch_it_mwh"]
METRIC_COLUMNS = [*IMPORT_COLUMNS, *EXPORT_COLUMNS, "nettoimport"]

FLOWS_CTE = rf"""
dated AS (
    SELECT *, {to_utc("instant")} AS hour_start, (instant AT TIME ZONE 'Europe/Zurich')::DATE AS day
    FROM (SELECT *, try_cast(datetime AS TIMESTAMPTZ) AS instant FROM flow_records)
    WHERE instant IS NOT NULL
      AND regexp_full_match(datetime, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
),
zeroed AS (
    SELECT * REPLACE ({", ".join(f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in METRIC_COLUMNS)}) FROM dated
),
flows AS (
    SELECT *, {" + ".join(IMPORT_COLUMNS)} AS imports, {" + ".join(EXPORT_COLUMNS)} AS exports, imports - exports AS net
    FROM zeroed
)"""

DAILY_BALANCE_AGGREGATES = """
    sum(imports) AS imports_mwh, sum(exports) AS exports_mwh, sum(net) AS net_mwh,
    sum(nettoimport) AS reported_net_mwh, sum(nettoimport - net) AS difference_mwh, count(*) AS records"""


def try_parse_decimal(column: str) -> str:
    """Parse digits with an optional minus sign and fractional part as a double, or return null."""
    return rf"CASE WHEN regexp_full_match({column}, '-?\d+(\.\d+)?') THEN {column}::DOUBLE END"
