"""Request counts and durations over time, by path, method and status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from wattloom.functions.numbers import finite_or_null, is_finite, latency_percentiles
from wattloom.functions.time import MINUTE, floor_time

SERIES_KEY = ["path", "method", "status"]
# Histogram bucket upper bounds in seconds, formatted like the labels of a metrics endpoint.
DURATION_BOUNDS = ("0.005", "0.025", "0.1", "0.5", "2.5", "10", "+Inf")


def compute_duration_totals(requests: DataFrame, step_seconds: int = 10) -> DataFrame:
    """Compute the request count, finite duration count (``timed``) and duration sum per step and series."""
    duration = finite_or_null("duration_s")
    return requests.groupBy(
        floor_time("ts", step_seconds).alias("window_start"), *SERIES_KEY
    ).agg(
        count("*").alias("requests"),
        count(duration).alias("timed"),
        F.sum(duration).alias("duration_sum_s"),
    )


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add the mean duration and drop ``timed`` to match the published schema."""
    return totals.withColumn(
        "duration_mean_s", try_divide("duration_sum_s", "timed")
    ).drop("timed")


def compute_status_shares(requests: DataFrame) -> DataFrame:
    """Compute each status code's request count and share of requests per minute and endpoint."""
    endpoint_window = Window.partitionBy("minute_start", "path", "method")
    return (
        requests.groupBy(floor_time("ts", MINUTE).alias("minute_start"), *SERIES_KEY)
        .agg(count("*").alias("requests"))
        .withColumn("share", col("requests") / F.sum("requests").over(endpoint_window))
    )


def build_duration_histogram(
    requests: DataFrame, bounds: Sequence[str] = DURATION_BOUNDS
) -> DataFrame:
    """Compute cumulative duration histogram counters as of the end of each minute with traffic."""
    cumulative_window = Window.partitionBy(*SERIES_KEY).orderBy("minute_start")
    counters = [
        struct(
            lit(bound).alias("upper_bound"),
            F.sum(count_if(col("duration_s") <= float(bound)))
            .over(cumulative_window)
            .alias("requests"),
        )
        for bound in bounds
    ]
    return (
        requests.filter(is_finite("duration_s"))
        .withColumn("minute_start", floor_time("ts", MINUTE))
        .groupBy("minute_start", *SERIES_KEY)
        .agg(array(*counters).alias("counters"))
        .select("minute_start", *SERIES_KEY, inline("counters"))
    )


def compute_latency_quantiles(
    requests: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the exact mean and the approximate median and tail latencies per window and endpoint."""
    return (
        requests.filter(is_finite("duration_s"))
        .groupBy(
            floor_time("ts", window_seconds).alias("window_start"), "path", "method"
        )
        .agg(
            count("*").alias("requests"),
            avg("duration_s").alias("mean_s"),
            *latency_percentiles("duration_s")
        )
    )
