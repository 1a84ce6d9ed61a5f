"""Parse published sensor lists and use them to enrich and validate readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    from_json,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from wattloom.functions.json_text import STRICT_JSON_OPTIONS, json_map
from wattloom.functions.numbers import is_missing
from wattloom.functions.once import evaluate_once
from wattloom.functions.time import (
    HOUR,
    MINUTE,
    Instant,
    floor_time,
    in_period,
    instant,
    time_bucket_index,
)
from wattloom.operators.keyed import get_latest_by_key
from wattloom.operators.readings import is_valid
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

ATTRIBUTES = [
    "lat",
    "lng",
    "unit",
    "sensor_type",
    "range_min",
    "range_max",
    "description",
]
# Sort columns that determine a sensor's latest entry.
ENTRY_ORDER = ["published_at", "list_id", "position"]
# Used when a sensor's entry does not specify a range.
DEFAULT_RANGE = [0.0, 100.0]

_ENTRY_SCHEMA = "lat DOUBLE, lng DOUBLE, unit STRING, type STRING, range ARRAY<DOUBLE>, description STRING"


def filter_malformed_lists(sensor_lists: DataFrame) -> DataFrame:
    """Return the sensor lists whose ``doc`` is not a single valid JSON object."""
    return sensor_lists.filter(json_map(col("doc")).isNull())


def parse_list_entries(sensor_lists: DataFrame) -> DataFrame:
    """Parse each well-formed list into one row per entry, with the list id, publication time and position."""
    entries = sensor_lists.select(
        "list_id",
        "published_at",
        posexplode(json_map(col("doc"))).alias("position", "sensor_id", "entry"),
    )
    bounds = coalesce("entry.range", lit(DEFAULT_RANGE))
    return evaluate_once(
        entries, "entry", from_json("entry", _ENTRY_SCHEMA, STRICT_JSON_OPTIONS)
    ).select(
        "sensor_id",
        "entry.lat",
        "entry.lng",
        "entry.unit",
        col("entry.type").alias("sensor_type"),
        get(bounds, 0).alias("range_min"),
        get(bounds, 1).alias("range_max"),
        "entry.description",
        "list_id",
        "published_at",
        "position",
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return each sensor's most recently published entry. Sensors omitted from later lists are retained."""
    return get_latest_by_key(entries, ["sensor_id"], ENTRY_ORDER)


def get_current_sensors(sensor_lists: DataFrame) -> DataFrame:
    """Build the current sensor table from all published lists."""
    return latest_entries(parse_list_entries(sensor_lists))


def build_attribute_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sensor attributes, with a 1-based ``version``, ``valid_from`` and ``valid_to``."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("published_at")
    attributes = struct(*ATTRIBUTES)
    return (
        get_latest_by_key(
            entries, ["sensor_id", "published_at"], ["list_id", "position"]
        )
        .withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(sensor_window))
        )
        .filter("NOT unchanged")
        .select(
            "sensor_id",
            row_number().over(sensor_window).alias("version"),
            col("published_at").alias("valid_from"),
            lead("published_at").over(sensor_window).alias("valid_to"),
            *ATTRIBUTES,
            "list_id",
        )
    )


def _is_out_of_range(value_col: str = "value") -> Column:
    return (col(value_col) < col("range_min")) | (col(value_col) > col("range_max"))


def history(
    silver: DataFrame,
    sensors: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    as_of: Instant | None = None,
) -> DataFrame:
    """Return the given sensors' readings in ``[start, end)`` that were loaded at or before ``as_of``."""
    readings = silver.filter(in_period("ts", start, end))
    if as_of is not None:
        readings = readings.filter(col("loaded_at") <= instant(as_of))
    attributes = sensors.select("sensor_id", "unit", "description", "lat", "lng")
    return join_lookup(
        readings.select("sensor_id", "ts", "value"), attributes, ["sensor_id"]
    )


def build_catalogue(silver: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return every sensor that is listed or has readings, with its attributes and summary statistics."""
    reading_stats = silver.groupBy("sensor_id").agg(
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    status = (
        when(isnull("list_id"), "unknown")
        .when(isnull("readings"), "silent")
        .otherwise("active")
    )
    return (
        sensors.join(reading_stats, "sensor_id", "full")
        .select(
            "sensor_id",
            status.alias("status"),
            "sensor_type",
            "unit",
            "description",
            *reading_stats.columns[1:],
        )
        .fillna(0, ["readings"])
    )


def compute_quality_metrics(
    bronze: DataFrame,
    sensors: DataFrame,
    period_seconds: int = HOUR,
    interval_seconds: float = 1.0,
) -> DataFrame:
    """Compute validity, duplicate and completeness metrics per sensor and period.

    ``completeness`` is the ratio of received to expected rows, assuming one every ``interval_seconds``.
    """
    readings = bronze.select("sensor_id", "ts", "value")
    ranges = sensors.select("sensor_id", "range_min", "range_max")
    reading_counts = (
        join_lookup(readings, ranges, ["sensor_id"], "left")
        .groupBy(*readings.columns, _is_out_of_range().alias("outside"))
        .agg(count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_value_missing = is_missing("value")
    received_count = F.sum("rows")
    return reading_counts.groupBy(
        "sensor_id", floor_time("ts", period_seconds).alias("period_start")
    ).agg(
        received_count.alias("received"),
        count_rows_where(is_value_missing).alias("missing"),
        count_rows_where(col("value") < 0).alias("negative"),
        count_rows_where(~is_value_missing & col("outside")).alias("out_of_range"),
        (received_count - count("*")).alias("duplicates"),
        (count_rows_where(is_valid()) / received_count).alias("valid_share"),
        (received_count / (period_seconds / interval_seconds)).alias("completeness"),
    )


def range_alerts(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return out-of-range readings, with the violated bound (``side``) and the distance from it (``excess``)."""
    value = col("value")
    range_min = col("range_min")
    range_max = col("range_max")
    return (
        join_lookup(
            readings, sensors.select("sensor_id", range_min, range_max), ["sensor_id"]
        )
        .filter(_is_out_of_range())
        .select(
            *readings.columns,
            when(value < range_min, "low").otherwise("high").alias("side"),
            when(value < range_min, range_min - value)
            .otherwise(value - range_max)
            .alias("excess"),
        )
    )


def find_out_of_range_as_of(
    silver: DataFrame, entries: DataFrame, bucket_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find readings outside the range that was in effect for their sensor at event time.

    Entry versions are first matched to the time buckets in which a sensor has readings. A reading is then
    joined only to the versions in effect during its bucket, and only if a value in that bucket violates their range.
    """
    bucket_key = ["sensor_id", "slot"]
    versions = get_latest_by_key(
        entries.select(
            "sensor_id", "published_at", "list_id", "position", "range_min", "range_max"
        ),
        ["sensor_id", "published_at"],
        ["list_id", "position"],
    ).withColumn("slot", time_bucket_index("published_at", bucket_seconds))
    bucket_stats = silver.groupBy(
        "sensor_id", time_bucket_index("ts", bucket_seconds).alias("slot")
    ).agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))

    # Forward-fill so that each bucket starts with the latest version from the preceding buckets.
    version = struct("published_at", "range_min", "range_max", "list_id")
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        bucket_stats.join(
            versions.groupBy(*bucket_key).agg(F.max(version).alias("edition")),
            bucket_key,
            "full",
        )
        .withColumn("edition", last("edition", ignorenulls=True).over(preceding_window))
        .select(*bucket_key, "lowest", "highest", "edition.*")
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("published_at")
    candidate_versions = materialize(
        initial_versions.unionByName(versions, allowMissingColumns=True)
        .withColumns(
            {name: first(name).over(bucket_window) for name in ("lowest", "highest")}
        )
        .withColumn("replaced_at", lead("published_at").over(bucket_window))
        .filter(_is_out_of_range("lowest") | _is_out_of_range("highest"))
        .drop("lowest", "highest")
    )
    ts = col("ts")
    is_effective = (ts >= col("published_at")) & (
        isnull("replaced_at") | (ts < col("replaced_at"))
    )
    readings = silver.select(
        "sensor_id",
        "ts",
        "value",
        time_bucket_index("ts", bucket_seconds).alias("slot"),
    )
    return (
        join_lookup(readings, candidate_versions, bucket_key)
        .filter(is_effective & _is_out_of_range())
        .select("sensor_id", "ts", "value", "range_min", "range_max", "list_id")
    )
