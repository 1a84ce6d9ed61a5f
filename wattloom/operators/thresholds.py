"""Threshold-based outlier detection and threshold selection."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_format,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.numbers import is_finite
from wattloom.functions.time import time_bucket_index, utc_date
from wattloom.operators.ordered import runs
from wattloom.operators.series import CHUNK_SECONDS
from wattloom.operators.skew import join_lookup, estimate_window_tasks
from wattloom.session import materialize

MAX_THRESHOLD = 100
# Floating-point tolerance, so that a value exactly at the clipping limit is retained.
_CLIP_EPSILON = 1e-9


def outliers(measurements: DataFrame, threshold: int = 0) -> DataFrame:
    """Return values strictly above the threshold, with their dd-MM-yyyy date and excess over the threshold."""
    if type(threshold) is not int or not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(
            f"the threshold must be an integer from 0 to {MAX_THRESHOLD}, not {threshold!r}"
        )
    return measurements.filter(col("value") > threshold).select(
        "signal_id",
        date_format(utc_date("ts"), "dd-MM-yyyy").alias("date_text"),
        "value",
        (col("value") - threshold).alias("error"),
    )


def sweep_thresholds(measurements: DataFrame) -> DataFrame:
    """Compute outlier statistics at every allowed threshold, using one histogram per signal."""
    max_exceeded = (
        ceil(least(greatest("value", lit(0.0)), lit(MAX_THRESHOLD + 1.0))).cast("int")
        - 1
    )
    histogram = measurements.groupBy("signal_id", max_exceeded.alias("bin")).agg(
        count("*").alias("n"), F.sum("value").alias("total")
    )
    desc_window = Window.partitionBy("signal_id").orderBy(desc("bin"))
    cumulative_df = histogram.select(
        "signal_id",
        "bin",
        F.sum("n").over(desc_window).alias("n"),
        F.sum("total").over(desc_window).alias("total"),
        F.sum("n").over(Window.partitionBy("signal_id")).alias("all_values"),
        # Each bin covers the thresholds down to the next lower bin. The top bin also covers all higher thresholds.
        (lead("bin", default=-1).over(desc_window) + 1).alias("first"),
        when(lag("bin").over(desc_window).isNull(), MAX_THRESHOLD)
        .otherwise(col("bin"))
        .alias("last"),
    )
    outlier_count = when(col("threshold") <= col("bin"), col("n")).otherwise(0)
    return (
        cumulative_df.filter(col("first") <= col("last"))
        .withColumn("threshold", explode(sequence("first", "last")))
        .select(
            "signal_id",
            "threshold",
            outlier_count.alias("outliers"),
            (outlier_count / col("all_values")).alias("share"),
            (try_divide("total", outlier_count) - col("threshold")).alias("mean_error"),
        )
    )


def detect_episodes(
    measurements: DataFrame, threshold: float, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Find runs of consecutive points above the threshold. An episode ends at the next non-outlier point.

    Outliers are rare, and a chunk without any can only end an episode, so it is reduced to one point.
    """
    key = ["signal_id", "chunk"]
    is_outlier = col("value") > threshold
    chunked_df = measurements.withColumn(
        "chunk", time_bucket_index("ts", chunk_seconds)
    )
    outlier_chunks = materialize(
        chunked_df.filter(is_outlier)
        .select(*key, lit(True).alias("eventful"))
        .distinct()
    )
    points = (
        join_lookup(chunked_df, outlier_chunks, key, "left")
        .groupBy(*key, when(col("eventful"), col("ts")).alias("own_ts"))
        .agg(F.min("ts").alias("ts"), F.max("value").alias("value"))
        .repartition(
            estimate_window_tasks(measurements.select("signal_id", "ts", "value")), *key
        )
    )
    episodes = runs(points, "signal_id", col("chunk"), is_outlier, col("state"))
    return episodes.selectExpr(
        "signal_id",
        "first_ts AS started_at",
        "next_ts AS ended_at",
        "points",
        "peak_value",
        "peak_ts AS peak_at",
    )


def compute_sigma_clipped_thresholds(
    measurements: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute each signal's mean plus ``sigmas`` standard deviations, after sigma clipping to convergence.

    The retained values form an interval, so each iteration is one aggregation that stores the bounds per
    unconverged signal. A signal whose moments overflow cannot be clipped and is treated as converged.
    """
    if sigmas < 1:
        raise ValueError("with sigmas below 1, a round could discard every value")
    value = col("value")
    mean = col("mean")
    margin = sigmas * col("deviation") + _CLIP_EPSILON
    is_converged = ~is_finite("deviation") | (
        (col("low") >= mean - margin) & (col("high") <= mean + margin)
    )
    clip_bounds = [
        greatest("low", mean - margin).alias("low"),
        least("high", mean + margin).alias("high"),
    ]

    histogram = materialize(
        measurements.groupBy("signal_id", "value").agg(count("*").alias("n"))
    )
    remaining_df = histogram.withColumn("size", lit(None).cast("long"))
    converged_dfs = []
    while True:
        moments = materialize(
            _compute_weighted_moments(remaining_df).withColumn(
                "size", coalesce("size", "kept")
            )
        )
        converged_dfs.append(
            moments.filter(is_converged).withColumn("rounds", lit(len(converged_dfs)))
        )
        active_df = moments.filter(~is_converged).select(
            "signal_id", "size", *clip_bounds
        )
        if active_df.isEmpty():
            break
        remaining_df = join_lookup(histogram, active_df, ["signal_id"]).filter(
            value.between(col("low"), col("high"))
        )
    return reduce(DataFrame.unionByName, converged_dfs).select(
        "signal_id",
        "kept",
        (col("size") - col("kept")).alias("discarded"),
        "rounds",
        mean.alias("mean_value"),
        (mean + sigmas * col("deviation")).alias("threshold"),
    )


def _compute_weighted_moments(histogram: DataFrame) -> DataFrame:
    """Compute weighted moments. Spark's stable variance is unweighted, so group by count and pool the results."""
    weight = col("weight")
    group_mean = col("centre")
    sum_of_squares = weight * (col("variance") + (group_mean - col("mean")) ** 2)
    signal_window = Window.partitionBy("signal_id")
    return (
        histogram.groupBy("signal_id", "size", "n")
        .agg(
            F.sum("n").alias("weight"),
            avg("value").alias("centre"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "mean",
            F.sum(weight * group_mean).over(signal_window)
            / F.sum(weight).over(signal_window),
        )
        .groupBy("signal_id", "size", "mean")
        .agg(
            F.sum(weight).alias("kept"),
            sqrt(F.sum(sum_of_squares) / F.sum(weight)).alias("deviation"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
