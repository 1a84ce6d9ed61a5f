"""Detect outages, stuck values, spikes and activity sessions in valid readings.

Readings are pre-aggregated per sensor and time bucket before any per-sensor sort, so
high-volume sensors do not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lead,
    lit,
    nanvl,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
)

from wattloom.functions.time import DAY, MINUTE, seconds_between, time_bucket_index
from wattloom.operators.ordered import runs
from wattloom.operators.skew import (
    join_lookup,
    estimate_window_tasks,
    with_hot_key_chunks,
)
from wattloom.session import materialize

SESSION_GAP_SECONDS = 5 * MINUTE
# Integer readings can have a z-score exactly at the limit; floating-point error must not flag them as spikes.
_Z_SCORE_EPSILON = 1e-10


def detect_outages(silver: DataFrame, min_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``min_seconds``. Ongoing outages are measured to the latest reading of any sensor."""
    buckets = silver.groupBy("sensor_id", time_bucket_index("ts", min_seconds)).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    max_ts = silver.agg(F.max("ts")).scalar()
    return (
        buckets.withColumn(
            "back_at",
            lead("first_seen").over(
                Window.partitionBy("sensor_id").orderBy("first_seen")
            ),
        )
        .withColumn(
            "gap_seconds", seconds_between("last_seen", coalesce("back_at", max_ts))
        )
        .filter(col("gap_seconds") > min_seconds)
        .select("sensor_id", "last_seen", "back_at", "gap_seconds")
    )


def detect_stuck_runs(silver: DataFrame, min_readings: int = 20) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with the same value, ignoring duplicates."""
    readings = silver.select("sensor_id", "ts", "value")
    num_partitions = estimate_window_tasks(readings)
    chunked = with_hot_key_chunks(
        readings, "sensor_id", unix_micros("ts"), "chunk", num_partitions
    )
    # Deduplicating before the shuffle would hold all the rows of an input split in memory.
    deduplicated = chunked.repartition(num_partitions, "sensor_id", "chunk").distinct()
    meets_min_length = col("points") >= min_readings
    stuck_runs = runs(
        deduplicated,
        "sensor_id",
        col("chunk"),
        col("value"),
        meets_min_length,
        with_peak=False,
    )
    return stuck_runs.selectExpr(
        "sensor_id",
        "first_ts AS run_start",
        "last_ts AS run_end",
        "state AS value",
        "points AS readings",
    )


def detect_spikes(
    silver: DataFrame,
    baseline_minutes: int = 10,
    min_samples: int = 10,
    limit: float = 4.0,
) -> DataFrame:
    """Find readings whose absolute z-score against their sensor's preceding full minutes exceeds ``limit``."""
    readings = silver.select(
        "sensor_id", "ts", "value", time_bucket_index("ts", MINUTE).alias("minute")
    )
    minute_stats = readings.groupBy("sensor_id", "minute").agg(
        count("*").alias("n"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    baseline_window = (
        Window.partitionBy("sensor_id")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    baselines = minute_stats.withColumns(
        {
            "size": F.sum("n").over(baseline_window),
            "baseline_mean": F.sum("total").over(baseline_window)
            / F.sum("n").over(baseline_window),
            "varies": F.min("lowest").over(baseline_window)
            < F.max("highest").over(baseline_window),
            "parts": collect_list(struct("n", "total", "variance")).over(
                baseline_window
            ),
        }
    ).filter(col("varies") & (col("size") >= min_samples))

    # Pooling the per-minute variances avoids the catastrophic cancellation of a naive sum of squares.
    sum_squared_deviations = aggregate(
        "parts",
        lit(0.0),
        lambda acc, stats: acc
        + stats.n
        * (stats.variance + (stats.total / stats.n - col("baseline_mean")) ** 2),
    )

    def z_score(value_col: str) -> Column:
        return nanvl(
            try_divide(col(value_col) - col("baseline_mean"), "deviation"), lit(0.0)
        )

    candidate_minutes = materialize(
        baselines.withColumn("deviation", sqrt(sum_squared_deviations / col("size")))
        .filter((z_score("highest") > limit) | (z_score("lowest") < -limit))
        .select("sensor_id", "minute", "baseline_mean", "deviation")
    )
    return (
        join_lookup(readings, candidate_minutes, ["sensor_id", "minute"])
        .select(
            "sensor_id", "ts", "value", "baseline_mean", z_score("value").alias("score")
        )
        .filter(F.abs("score") > limit + _Z_SCORE_EPSILON)
    )


def build_partial_sessions(
    silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate readings into buckets of at most ``gap_seconds``, each within one session and one UTC day."""
    return (
        silver.groupBy(
            "sensor_id",
            time_bucket_index("ts", DAY).alias("day"),
            time_bucket_index("ts", gap_seconds).alias("slot"),
        )
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("readings"),
            F.sum("value").alias("total"),
        )
        .drop("day", "slot")
    )


def merge_sessions(
    sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    within_days: bool = False,
) -> DataFrame:
    """Merge each sensor's partial or complete sessions that overlap or are at most ``gap_seconds`` apart.

    With ``within_days``, sessions that start on different UTC days are not merged.
    """
    sessions = sessions.withColumn(
        "day", time_bucket_index("session_start", DAY) if within_days else lit(0)
    )
    sensor_window = Window.partitionBy("sensor_id", "day").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "silence", seconds_between(max_previous_end, "session_start")
        )
        .withColumn(
            "session", count_if(col("silence") > gap_seconds).over(sensor_window)
        )
        .groupBy("sensor_id", "day", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
        )
        .drop("day", "session")
    )
