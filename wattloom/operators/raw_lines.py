"""Raw JSON Lines ingestion: select ready files, parse their lines and identify files to reject."""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_if,
    from_json,
    least,
    lit,
    octet_length,
    posexplode,
    split,
    struct,
    substring_index,
    timestamp_micros,
    try_element_at,
    when,
)

from wattloom.functions.json_text import json_fields, json_struct
from wattloom.functions.numbers import parse_number
from wattloom.functions.once import evaluate_once, let
from wattloom.functions.text import is_blank
from wattloom.functions.time import (
    UTC_TIME_PATTERN,
    Instant,
    as_datetime,
    cast_utc_time,
    instant,
    parse_epoch_micros,
    parse_utc_time,
)

RAW_SUFFIX = ".json"
LINE_END_PATTERN = r"\r\n?|\n"
BUFFER_MINUTES = 2
LINE_ERRORS = ("not_object", "bad_time", "bad_value")
BLANK = "blank"

# Producers use different types for all three fields, so each is read as a string and converted afterwards.
_READING_SCHEMA = "id STRING, dt STRING, value STRING"
# An unquoted NaN parsed into a STRING field. The JSON string "NaN" is parsed without the quotes.
_BARE_NAN = '"NaN"'
_PLAIN_READING_PATTERN = (
    r'\A\{"id": ?"[^"\\:,\x00-\x1f]*+", ?'
    rf'"dt": ?(?:"{UTC_TIME_PATTERN}"|\{{"micros": ?("?)[1-9]\d{{0,16}}\1\}}), ?'
    r'"value": ?-?(?:0|[1-9]\d*+)(?:\.\d++)?\}\z'
)


def filter_reading_files(files: DataFrame) -> DataFrame:
    """Return the files whose suffix marks them as complete JSON Lines files."""
    return files.filter(col("file_name").endswith(RAW_SUFFIX))


def exclude_logged_files(df: DataFrame, file_log: DataFrame) -> DataFrame:
    """Drop the rows whose file is already in the file log."""
    return df.join(file_log.select("file_name"), "file_name", "left_anti")


def filter_ready_files(
    files: DataFrame,
    file_log: DataFrame,
    as_of: Instant,
    buffer_minutes: float | None = BUFFER_MINUTES,
) -> DataFrame:
    """Return unlogged reading files unmodified for at least ``buffer_minutes``. ``None`` skips the age check."""
    if buffer_minutes is not None:
        files = files.filter(
            col("modified_at")
            <= instant(as_datetime(as_of) - timedelta(minutes=buffer_minutes))
        )
    return exclude_logged_files(filter_reading_files(files), file_log)


def split_lines(files: DataFrame, max_task_bytes: int = 2**20) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a 1-based ``line_number``.

    Lines from files larger than ``max_task_bytes`` are rebalanced across tasks.
    """

    def explode_lines(condition: Column) -> DataFrame:
        lines = posexplode(split("content", LINE_END_PATTERN)).alias(
            "line_number", "line"
        )
        return files.filter(condition).select("*", lines).drop("content")

    is_large = octet_length("content") > max_task_bytes
    return (
        explode_lines(~is_large)
        .unionByName(explode_lines(is_large).hint("rebalance"))
        .withColumn("line_number", col("line_number").cast("long") + 1)
    )


def event_time(dt: Column, is_object: Column) -> Column:
    """Parse a timestamp from a UTC string or a ``{"micros": n}`` object. Return null for anything else."""
    micros = from_json(dt, "micros STRING")["micros"]
    return when(is_object, parse_epoch_micros(micros)).otherwise(parse_utc_time(dt))


def is_plain_reading(line: Column) -> Column:
    """Check whether a line has only an id, a timestamp and a number, in that order, as nearly all lines do.

    Such a line is valid JSON whose values can be extracted by position, which is much faster than a JSON parser.
    """
    return line.rlike(_PLAIN_READING_PATTERN)


def _parse_plain_line(line: Column) -> Column:
    def extract_string(position: int) -> Column:
        return substring_index(substring_index(line, '"', 2 * position), '"', -1)

    def extract_number(position_from_end: int) -> Column:
        return btrim(
            substring_index(substring_index(line, ":", -position_from_end), "}", 1),
            lit(' "'),
        )

    sensor_id = extract_string(2)
    time_text = extract_string(4)
    micros = extract_number(2)
    value = extract_number(1)
    ts = when(
        time_text == "micros", timestamp_micros(micros.try_cast("long"))
    ).otherwise(cast_utc_time(time_text))
    return _reading(
        sensor_id, ts, value.try_cast("double"), has_time=lit(True), has_value=lit(True)
    )


def _parse_json_line(line: Column) -> Column:
    def is_string(field_name: str) -> Column:
        matches = F.filter(
            json_fields(line), lambda entry: entry["field"] == field_name
        )
        return try_element_at(matches, lit(-1))["json_type"].eqNullSafe("string")

    def to_reading(fields: Column) -> Column:
        dt, value = fields["dt"], fields["value"]
        # A parsed string can look like an object or an unquoted NaN, so check the JSON type in those rare cases.
        ts = event_time(dt, is_object=dt.startswith("{") & ~is_string("dt"))
        has_value = when(value == _BARE_NAN, is_string("value")).otherwise(
            value.isNotNull()
        )
        reading = _reading(
            fields["id"], ts, parse_number(value), dt.isNotNull(), has_value
        )
        return when(fields.isNotNull(), reading)

    return let(json_struct(line, _READING_SCHEMA), to_reading)


def _reading(
    sensor_id: Column, ts: Column, value: Column, has_time: Column, has_value: Column
) -> Column:
    return struct(
        sensor_id.alias("sensor_id"),
        ts.alias("ts"),
        value.alias("value"),
        has_time.alias("has_time"),
        has_value.alias("has_value"),
    )


@cache
def _parsed_line_expr() -> Column:
    """Build the expression that parses ``line``. Cached across load cycles because it takes many JVM calls."""
    line = col("line")
    return when(is_plain_reading(line), _parse_plain_line(line)).otherwise(
        _parse_json_line(line)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add the ``sensor_id``, ``ts``, ``value`` and ``error`` columns.

    A valid line has a null error, and nulls for any missing keys. For any other line the three fields
    are null and the error is either ``blank`` or the first of ``LINE_ERRORS`` that applies.
    """
    line, reading = col("line"), col("_reading")
    error = (
        when(reading.isNull(), when(is_blank(line), BLANK).otherwise("not_object"))
        .when(reading["has_time"] & reading["ts"].isNull(), "bad_time")
        .when(reading["has_value"] & reading["value"].isNull(), "bad_value")
    )
    reading_cols = [
        when(is_valid_line(), reading[name]).alias(name)
        for name in ("sensor_id", "ts", "value")
    ]
    parsed = evaluate_once(lines, "_reading", _parsed_line_expr())
    return parsed.withColumn("error", error).select(
        *lines.columns, *reading_cols, "error"
    )


def is_valid_line() -> Column:
    """Check whether a line parsed without error."""
    return col("error").isNull()


def is_malformed_line() -> Column:
    """Check whether a parsed line is malformed. A blank line is neither valid nor malformed."""
    return col("error").isin(*LINE_ERRORS)


def rejected_files(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return files that are empty or have malformed lines, with a ``reason``, line counts and any ``extra_aggs``."""
    return (
        parsed.groupBy("file_name")
        .agg(
            F.max("modified_at").alias("modified_at"),
            count_if(is_valid_line()).alias("good_lines"),
            count_if(is_malformed_line()).alias("bad_lines"),
            *extra_aggs,
        )
        .filter((col("bad_lines") > 0) | (col("good_lines") == 0))
        .withColumn(
            "reason", when(col("bad_lines") > 0, "bad_lines").otherwise("empty")
        )
    )


def diagnose_files(files: DataFrame) -> DataFrame:
    """Return the rejected files, each with the line number and error of its first malformed line."""
    first_lines = [
        F.min(when(col("error") == error, col("line_number"))).alias(error)
        for error in LINE_ERRORS
    ]
    first_error = coalesce(
        *(when(col(error) == col("first_bad_line"), error) for error in LINE_ERRORS)
    )
    return (
        rejected_files(parse_lines(split_lines(files)), *first_lines)
        .withColumn("first_bad_line", least(*LINE_ERRORS))
        .withColumn("first_error", first_error)
        .select(
            "file_name",
            "reason",
            "good_lines",
            "bad_lines",
            "first_bad_line",
            "first_error",
        )
    )
