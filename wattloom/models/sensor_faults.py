"""Hourly sensor fault detection, scored against a baseline for each sensor type.

There are no labels, so the baseline is the median and spread of each feature over all hours of a
sensor type. Both are estimated from quantiles, which are robust to the outliers that faults cause.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    median,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from wattloom.functions.numbers import QUANTILE_ACCURACY, finite_or_null
from wattloom.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket_index,
)
from wattloom.operators.skew import join_lookup

UNLISTED_SENSOR_TYPE = "unlisted"
# Lower bound on each feature's spread, since most have near-zero variance in healthy data.
MIN_SPREAD = {
    "level": 1.0,
    "spike": 0.25,
    "stuck": 0.25,
    "missing": 0.02,
    "silence": 0.25,
    "clock": 0.25,
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_hourly_features(bronze: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute fault features per sensor and event hour. All but ``level`` and ``missing`` are log-scaled.

    ``level`` is the median of the minute means and ``spike`` the maximum deviation from it. ``stuck`` is the
    most readings in a run of minutes with an unchanged value. ``missing`` is the fraction of rows without a
    finite value. ``silence`` is the ratio of the longest gap to the median gap, and ``clock`` the maximum
    absolute offset between event time and load time.
    """
    value = finite_or_null("value")
    keys = ["sensor_id", "hour_start"]
    minute_stats = (
        bronze.dropna(subset=["sensor_id", "ts"])
        .groupBy(
            "sensor_id",
            floor_time("ts", HOUR).alias("hour_start"),
            time_bucket_index("ts", MINUTE).alias("minute"),
        )
        .agg(
            count("*").alias("rows"),
            count(value).alias("values"),
            avg(value).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.max(F.abs(seconds_between("ts", "loaded_at"))).alias("offset"),
        )
    )
    hour_window = Window.partitionBy(*keys).orderBy("minute")
    running_count = F.sum("values").over(hour_window)
    low, high = col("low"), col("high")
    has_changed = ~least(low, lag(low).over(hour_window)).eqNullSafe(
        greatest(high, lag(high).over(hour_window))
    )
    level = median("mean")
    features = (
        minute_stats.withColumns(
            {
                "pause": col("minute") - lag("minute").over(hour_window),
                "values_so_far": running_count,
                "values_at_move": when(has_changed, running_count),
            }
        )
        .withColumn(
            "unchanged",
            col("values_so_far")
            - zeroifnull(F.max("values_at_move").over(hour_window)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("readings"),
            level.alias("level"),
            log1p(greatest(F.max("high") - level, level - F.min("low"))).alias("spike"),
            log1p(F.max("unchanged")).alias("stuck"),
            (1 - F.sum("values") / F.sum("rows")).alias("missing"),
            log(F.max("pause") / median("pause")).alias("silence"),
            log1p(F.max("offset")).alias("clock"),
        )
    )
    return features.join(
        sensors.select("sensor_id", "sensor_type"), "sensor_id", "left"
    ).fillna(UNLISTED_SENSOR_TYPE, "sensor_type")


def fit_baselines(features: DataFrame) -> DataFrame:
    """Return one baseline row per ``sensor_type`` with the ``centre`` and ``spread`` of every feature."""

    def compute_baseline(name: str) -> Column:
        quartiles = percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(MIN_SPREAD[name])
        )
        return struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(
            f"normal_{name}"
        )

    return features.groupBy("sensor_type").agg(
        count("*").alias("hours"), *map(compute_baseline, MIN_SPREAD)
    )


def score(
    features: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each sensor hour's highest robust z-score as ``score`` and the corresponding feature as ``symptom``.

    The score for ``level`` is two-sided; the other features only count above their baseline.
    """

    def score_feature(name: str) -> Column:
        z_score = (col(name) - col(f"normal_{name}.centre")) / col(
            f"normal_{name}.spread"
        )
        z_score = greatest(F.abs(z_score) if name == "level" else z_score, lit(0.0))
        return struct(z_score.alias("score"), when(z_score > 0, name).alias("symptom"))

    return (
        join_lookup(features, baselines, ["sensor_type"], "left")
        .withColumn("worst", greatest(*map(score_feature, MIN_SPREAD)))
        .select("sensor_id", "hour_start", "sensor_type", "readings", "worst.*")
        .withColumn("likely_fault", col("score") > threshold)
    )
