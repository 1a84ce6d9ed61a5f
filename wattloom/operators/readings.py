"""Transform bronze readings into silver rows, one-minute means and longer rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    isnan,
    isnotnull,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from wattloom.functions.time import (
    MINUTE,
    Instant,
    add_seconds,
    floor_time,
    instant,
    seconds_between,
    format_utc_time,
)
from wattloom.operators.skew import join_lookup

MINUTE_KEY = ["sensor_id", "minute_window"]


def is_valid(min_value: float = 0.0) -> Column:
    """Check whether a reading has an id, a timestamp and a value of at least ``min_value``. Never null."""
    has_required_fields = isnotnull("sensor_id") & isnotnull("ts") & isnotnull("value")
    return has_required_fields & ~isnan("value") & (col("value") >= min_value)


def filter_valid_readings(bronze: DataFrame, min_value: float = 0.0) -> DataFrame:
    """Return the valid readings for silver. Duplicates are preserved."""
    return bronze.filter(is_valid(min_value))


def minute_window() -> Column:
    """Truncate a reading's timestamp to the minute."""
    return floor_time("ts", MINUTE).alias("minute_window")


def build_file_log(
    df: DataFrame, processed_at: Instant, *extra_aggs: Column
) -> DataFrame:
    """Build one log entry per file, with its row count, any ``extra_aggs`` and the processing time."""
    file_stats = df.groupBy("file_name").agg(
        F.count("*").alias("row_count"), *extra_aggs
    )
    return file_stats.withColumn("processed_at", instant(processed_at))


def compute_minute_totals(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum (``total``) and count (``readings``) values per sensor and minute. Unlike means, these are additive."""
    return silver.groupBy("sensor_id", minute_window(), *extra_keys).agg(
        F.sum("value").alias("total"), F.count("*").alias("readings")
    )


def merge_load_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the partial totals of multiple load cycles per sensor and minute."""
    return totals.groupBy(*MINUTE_KEY).agg(
        F.sum("total").alias("total"), F.sum("readings").alias("readings"), *extra_aggs
    )


def totals_to_means(totals: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert minute totals to means in the gold schema."""
    return totals.select(
        *MINUTE_KEY,
        (col("total") / col("readings")).alias("avg_temperature"),
        col("readings").cast("int").alias("records_per_minute"),
        *extra_cols,
    )


def minute_means(silver: DataFrame) -> DataFrame:
    """Compute the mean and count per sensor and minute. Minutes without readings are omitted."""
    return totals_to_means(compute_minute_totals(silver))


def compute_first_cycle_means(silver: DataFrame) -> DataFrame:
    """Compute the mean per sensor and minute from only its earliest load cycle, recorded as ``written_at``."""
    first_cycle_totals = (
        compute_minute_totals(silver, "loaded_at")
        .groupBy(*MINUTE_KEY)
        .agg(
            min_by("total", "loaded_at").alias("total"),
            min_by("readings", "loaded_at").alias("readings"),
            F.min("loaded_at").alias("written_at"),
        )
    )
    return totals_to_means(first_cycle_totals, "written_at")


def to_report_view(gold: DataFrame) -> DataFrame:
    """Format gold for reporting tools: sort by minute and sensor, and render the minute as a string."""
    return gold.orderBy("minute_window", "sensor_id").select(
        "sensor_id",
        format_utc_time("minute_window").alias("minute_window"),
        "avg_temperature",
        "records_per_minute",
    )


def join_with_report(history: DataFrame, report: DataFrame) -> DataFrame:
    """Join each reading to the ``to_report_view`` row for its sensor and minute."""
    keyed_history = history.withColumn(
        "minute_window", format_utc_time(minute_window())
    )
    return join_lookup(keyed_history, report, MINUTE_KEY).select(
        *history.columns, *report.drop("sensor_id").columns
    )


def summarize_by_minute(silver: DataFrame) -> DataFrame:
    """Compute the aggregates per sensor and minute that ``roll_up`` combines into longer periods."""
    return silver.groupBy(
        "sensor_id", floor_time("ts", MINUTE).alias("period_start")
    ).agg(
        F.count("*").alias("readings"),
        lit(1).alias("minutes"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def roll_up(summaries: DataFrame, period_seconds: int) -> DataFrame:
    """Aggregate summaries into longer periods. The mean is weighted by reading count."""
    return summaries.groupBy(
        "sensor_id", floor_time("period_start", period_seconds).alias("period_start")
    ).agg(
        F.sum("readings").alias("readings"),
        F.sum("minutes").alias("minutes"),
        F.sum("total").alias("total"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def interpolate_gaps(gold: DataFrame, max_missing: int = 5) -> DataFrame:
    """Fill gaps of up to ``max_missing`` minutes by linear interpolation between the adjacent means."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("minute_window")
    mean = col("avg_temperature")
    step = col("step")
    distance = col("distance")
    steps = sequence(
        lit(0), when(distance <= max_missing + 1, distance - 1).otherwise(0).cast("int")
    )
    interpolated = (mean * (distance - step) + col("next_mean") * step) / distance
    return (
        gold.withColumns(
            {
                "distance": seconds_between(
                    "minute_window", lead("minute_window").over(sensor_window)
                )
                / MINUTE,
                "next_mean": lead(mean).over(sensor_window),
            }
        )
        .withColumn("step", explode(steps))
        .select(
            "sensor_id",
            add_seconds("minute_window", step * MINUTE).alias("minute_window"),
            when(step == 0, mean).otherwise(interpolated).alias("value"),
            (step > 0).alias("filled"),
        )
    )


def reconcile_cycles(bronze: DataFrame) -> DataFrame:
    """Reconcile each load cycle's row counts: invalid, included in write-once gold, or dropped as late."""
    load_counts = bronze.groupBy("loaded_at").agg(
        count_distinct("file_name").alias("files"),
        F.count("*").alias("bronze_rows"),
        count_if(~is_valid()).alias("invalid_rows"),
        count_if(is_valid()).alias("silver_rows"),
    )
    gold_counts = (
        compute_first_cycle_means(filter_valid_readings(bronze))
        .groupBy(col("written_at").alias("loaded_at"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("records_per_minute").alias("gold_readings"),
        )
    )
    return (
        load_counts.join(gold_counts, "loaded_at", "left")
        .fillna(0, ["gold_rows", "gold_readings"])
        .withColumn("frozen_out", col("silver_rows") - col("gold_readings"))
    )


def evaluate_allowed_lateness(
    silver: DataFrame, lateness_minutes: Sequence[int]
) -> DataFrame:
    """Simulate write-once gold for each allowed lateness, measured from a minute's first load.

    Return the counts of included readings, dropped readings and incomplete minutes, and the error of the means.
    """
    load_totals = compute_minute_totals(silver, "loaded_at")
    lag = seconds_between(
        F.min("loaded_at").over(Window.partitionBy(*MINUTE_KEY)), "loaded_at"
    )

    def compute_outcome(lateness: int) -> Column:
        total, count = (
            F.sum(when(col("lag") <= lateness * MINUTE, col(name)))
            for name in ("total", "readings")
        )
        return struct(
            lit(lateness).alias("wait_minutes"),
            count.alias("counted"),
            (F.sum("readings") - count).alias("left_out"),
            F.abs(total / count - F.sum("total") / F.sum("readings")).alias("error"),
        )

    return (
        load_totals.withColumn("lag", lag)
        .groupBy(*MINUTE_KEY)
        .agg(
            array(*map(compute_outcome, sorted(set(lateness_minutes)))).alias(
                "outcomes"
            )
        )
        .select(inline_outer("outcomes"))
        .groupBy("wait_minutes")
        .agg(
            F.sum("counted").alias("counted"),
            F.sum("left_out").alias("left_out"),
            count_if(col("left_out") > 0).alias("incomplete_minutes"),
            avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )
