"""Time series operators for charts: range filters, zoom levels, pivoted exports and downsampling."""

from collections.abc import Iterator, Sequence
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wattloom.functions.numbers import is_finite
from wattloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    Instant,
    floor_time,
    in_period,
    time_bucket_index,
)

ZOOM_SECONDS = (15 * MINUTE, HOUR, 6 * HOUR, DAY)
# Time span of one signal that the order-dependent operators sort within a single partition.
CHUNK_SECONDS = 3 * HOUR
_CHART_CHUNK_SECONDS = 10 * MINUTE


def filter_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Return the measurements that have a signal id, a timestamp and a finite value."""
    return measurements.filter(
        isnotnull("signal_id") & isnotnull("ts") & is_finite("value")
    )


def average_by_timestamp(measurements: DataFrame) -> DataFrame:
    """Average the values into one point per signal and timestamp."""
    return measurements.groupBy("signal_id", "ts").agg(avg("value").alias("value"))


def filter_measurements(
    measurements: DataFrame,
    signal_ids: Sequence[str],
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return the given signals' measurements in ``[start, end)``. Both filters are pushed down to the file scan."""
    return measurements.filter(
        col("signal_id").isin(*signal_ids) & in_period("ts", start, end)
    )


def zoom_levels(
    measurements: DataFrame, bucket_sizes: Sequence[int] = ZOOM_SECONDS
) -> DataFrame:
    """Compute the minimum, mean, maximum and count per signal and bucket, for each bucket size in seconds.

    The measurements are aggregated once; every level is rolled up from the finest buckets.
    """
    base_buckets = measurements.groupBy(
        "signal_id", floor_time("ts", gcd(*bucket_sizes)).alias("start")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("value").alias("total"),
        count("*").alias("n"),
    )
    buckets = [
        struct(
            lit(seconds).alias("bucket_seconds"),
            floor_time("start", seconds).alias("bucket_start"),
        )
        for seconds in bucket_sizes
    ]
    return (
        base_buckets.select("*", inline(array(*buckets)))
        .groupBy("signal_id", "bucket_seconds", "bucket_start")
        .agg(
            F.min("low").alias("min_value"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
            F.max("high").alias("max_value"),
            F.sum("n").alias("measurements"),
        )
    )


def pivot_signals(
    measurements: DataFrame, signal_ids: Sequence[str], bucket_seconds: int = HOUR
) -> DataFrame:
    """Pivot bucket means into one ``signal_<id>`` column per given signal, ordered by time."""
    means = [
        avg(when(col("signal_id") == signal_id, col("value"))).alias(
            f"signal_{signal_id}"
        )
        for signal_id in signal_ids
    ]
    bucket_col = {MINUTE: "minute_start", HOUR: "hour_start", DAY: "day_start"}.get(
        bucket_seconds, "bucket_start"
    )
    return (
        measurements.groupBy(floor_time("ts", bucket_seconds).alias(bucket_col))
        .agg(*means)
        .orderBy(bucket_col)
    )


def downsample_for_chart(measurements: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Downsample per signal and UTC day so that a line chart stays within ``tolerance`` of every point.

    Each day is split into the fewest segments whose value range is within the tolerance, and the endpoints of
    every segment are kept. A segment's end depends on its start, so each lane from
    ``partition_downsampling_candidates`` is streamed in order through a loop that tracks only the current bounds.
    """

    def extract_segment_endpoints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_min = 0.0
        segment_max = 0.0
        pending_row = None
        for batch in filter(len, batches):
            is_segment_start = batch["opens"].to_numpy(zero_copy_only=False).tolist()
            for index, value in enumerate(batch["value"].to_numpy().tolist()):
                if (
                    is_segment_start[index]
                    or value - segment_min > tolerance
                    or segment_max - value > tolerance
                ):
                    is_segment_start[index], segment_min, segment_max = (
                        True,
                        value,
                        value,
                    )
                elif not segment_min <= value <= segment_max:
                    segment_min = min(segment_min, value)
                    segment_max = max(segment_max, value)
            if pending_row is not None and is_segment_start[0]:
                yield pending_row
            yield batch.filter(
                np.logical_or(is_segment_start, [*is_segment_start[1:], False])
            )
            # Buffer the last row: whether it ends its segment depends on the next batch.
            pending_row = None if is_segment_start[-1] else batch.take([len(batch) - 1])
        if pending_row is not None:
            yield pending_row

    partition_key = ["signal_id", "day", "lane"]
    points = (
        partition_downsampling_candidates(average_by_timestamp(measurements), tolerance)
        .withColumn(
            "opens",
            col("jump")
            | (
                row_number().over(Window.partitionBy(*partition_key).orderBy("ts")) == 1
            ),
        )
        .sortWithinPartitions(*partition_key, "ts")
        .select("signal_id", "ts", "value", "opens")
    )
    return points.mapInArrow(extract_segment_endpoints, points.schema).drop("opens")


def partition_downsampling_candidates(points: DataFrame, tolerance: float) -> DataFrame:
    """Select each chunk's downsampling candidates and assign them to independent partitions (``lane``).

    A chunk whose value range is within the tolerance has at most one segment boundary, just before a new running
    minimum or maximum. Only those extrema, their predecessors and the running extrema in reverse order are needed.
    A ``jump`` larger than the tolerance always starts a segment, so the points between a chunk's first and last
    jump get their own ``lane``. The rest of the day's points have a null ``lane``.
    """
    value = col("value")
    chunk_window = Window.partitionBy("signal_id", "chunk")
    asc_window = chunk_window.orderBy("ts")
    desc_window = chunk_window.orderBy(desc("ts"))
    preceding_frame = (Window.unboundedPreceding, -1)

    def is_new_extremum(window: WindowSpec) -> Column:
        preceding = window.rowsBetween(*preceding_frame)
        return coalesce(
            ~value.between(F.min(value).over(preceding), F.max(value).over(preceding)),
            lit(True),
        )

    exceeds_tolerance = (
        F.max(value).over(chunk_window) - F.min(value).over(chunk_window) > tolerance
    )
    is_jump = coalesce(
        F.abs(value - lag(value).over(asc_window)) > tolerance, lit(False)
    )
    return (
        points.withColumns(
            {
                "chunk": time_bucket_index("ts", _CHART_CHUNK_SECONDS),
                "day": time_bucket_index("ts", DAY),
            }
        )
        .withColumns(
            {"jump": is_jump, "needed": is_new_extremum(asc_window) | exceeds_tolerance}
        )
        .withColumn(
            "needed", col("needed") | lead("needed", default=True).over(asc_window)
        )
        .withColumn("lane", when(bool_or("jump").over(asc_window), col("chunk")))
        .withColumn("needed", col("needed") | is_new_extremum(desc_window))
        .withColumn(
            "lane",
            when(
                bool_or("jump").over(desc_window.rowsBetween(*preceding_frame)),
                col("lane"),
            ),
        )
        .filter("needed")
        .select(*points.columns, "day", "lane", "jump")
    )
