"""Time arithmetic on epoch values, so that no result depends on the session's time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS = 1_000_000

Instant = datetime | str

# Spark's cast also accepts a bare year or a time of day, so strings are validated against this pattern first.
_DATE_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
UTC_TIME_PATTERN = _DATE_TIME + r"(?:\.\d{1,6})?"
# The first and last microsecond of the years 1 to 9999.
_TIMESTAMP_RANGE_MICROS = (-62_135_596_800 * MICROS, 253_402_300_800 * MICROS - 1)


def as_datetime(value: Instant) -> datetime:
    """Convert a datetime or ISO 8601 string to a timezone-aware datetime. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def now() -> datetime:
    """Return the current UTC time, the default run time for jobs."""
    return datetime.now(UTC)


def epoch_micros(value: Instant) -> int:
    """Convert a datetime or ISO 8601 string to microseconds since the epoch."""
    return (as_datetime(value) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def instant(value: Instant) -> Column:
    """Create a timestamp literal from a datetime or ISO 8601 string."""
    return lit(as_datetime(value))


def from_micros(micros: int) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return timestamp_micros(lit(micros))


def in_period(ts: str, start: Instant | None, end: Instant | None) -> Column:
    """Return a predicate for ``ts`` in ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    predicate = col(ts).isNotNull()
    if start is not None:
        predicate &= col(ts) >= instant(start)
    if end is not None:
        predicate &= col(ts) < instant(end)
    return predicate


def partition_in_period(
    col_name: str,
    key_fn: Callable[[Column], Column],
    start: Instant | None,
    end: Instant | None,
) -> Column:
    """Return a partition pruning predicate for ``[start, end)``.

    ``key_fn`` maps a timestamp to the value of partition column ``col_name`` and must be non-decreasing.
    """
    predicate = lit(True)
    if start is not None:
        predicate &= col(col_name) >= key_fn(instant(start))
    if end is not None:
        predicate &= col(col_name) <= key_fn(from_micros(epoch_micros(end) - 1))
    return predicate


def time_bucket_index(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def floor_time(ts: Column | str, bucket_seconds: int) -> Column:
    """Round ``ts`` down to the start of its time bucket."""
    return timestamp_seconds(time_bucket_index(ts, bucket_seconds) * bucket_seconds)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the date of ``ts`` in the given time zone."""
    return utc_date(from_utc_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the hour of day (0 to 23) of ``ts`` in the given time zone."""
    return pmod(time_bucket_index(from_utc_timestamp(ts, zone), HOUR), 24).cast("int")


def hours_in_day(day: Column | str, zone: str) -> Column:
    """Return the number of hours in a local day, which is 23 or 25 on DST transitions."""
    midnight = unix_date(day).cast("long") * DAY
    start, end = (
        to_utc_timestamp(timestamp_seconds(midnight + offset), zone)
        for offset in (0, DAY)
    )
    return F.round(seconds_between(start, end) / HOUR).cast("int")


def season(day: Column | str) -> Column:
    """Return the meteorological season of a date. Winter is December to February."""
    season_names = lit(["winter", "spring", "summer", "autumn"])
    return get(season_names, (month(day) % 12 / 3).cast("int"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _format_utc_seconds(ts: Column | str) -> Column:
    return timestamp_add("SECOND", unix_seconds(ts), _epoch()).cast("string")


def format_utc_time(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = lpad(pmod(unix_micros(ts), MICROS).cast("string"), 6, "0")
    return concat(_format_utc_seconds(ts), lit("."), fraction)


def minute_key(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``yyyyMMdd_HHmm``, for directory and file names."""
    return translate(substring(_format_utc_seconds(ts), 1, 16), " -:", "_")


def hour_key(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts`` as a numeric ``yyyyMMddHH`` partition key."""
    day_key = month_key(ts) * 100 + dayofmonth(utc_date(ts))
    return day_key * 100 + pmod(time_bucket_index(ts, HOUR), 24)


def month_key(ts: Column | str) -> Column:
    """Return the UTC month of ``ts`` as a numeric ``yyyyMM`` partition key."""
    day = utc_date(ts)
    return year(day).cast("long") * 100 + month(day)


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits as UTC. Return null for any other input."""
    return when(text.rlike(rf"\A{UTC_TIME_PATTERN}\z"), cast_utc_time(text))


def cast_utc_time(text: Column) -> Column:
    """Cast a string known to match ``UTC_TIME_PATTERN`` to a timestamp. Return null for an invalid date or time."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", _epoch(), text.try_cast("timestamp_ntz"))
    )


def parse_offset_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a UTC offset. Return null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text.try_cast("timestamp")
    )


def parse_epoch_micros(text: Column) -> Column:
    """Parse integer epoch microseconds within the years 1 to 9999. Return null for any other input."""
    micros = text.try_cast("long")
    return when(
        text.rlike(r"\A-?\d+\z") & micros.between(*_TIMESTAMP_RANGE_MICROS),
        timestamp_micros(micros),
    )
