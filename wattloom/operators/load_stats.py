"""Freshness and volume metrics for the reading history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from wattloom.functions.numbers import latency_percentiles
from wattloom.functions.time import DAY, HOUR, MINUTE, floor_time, seconds_between

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
# Retain the 2^13 lowest hashes: at most about 64 KiB per sketch, with a standard error of 1.1%.
_SKETCH_BITS = 13


def compute_load_latency(bronze: DataFrame) -> DataFrame:
    """Compute percentile and maximum latency from event time to load time, per load hour."""
    latency = seconds_between("ts", "loaded_at")
    return (
        bronze.filter(isnotnull("ts"))
        .groupBy(floor_time("loaded_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            *latency_percentiles(latency),
            F.max(latency).alias("max_s")
        )
    )


def activity_sketches(silver: DataFrame) -> DataFrame:
    """Compute the reading count and a theta sketch of sensor ids per minute."""
    return silver.groupBy(floor_time("ts", MINUTE).alias("minute_start")).agg(
        count("*").alias("readings"),
        theta_sketch_agg("sensor_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per minute, hour and day using only the per-minute sketches.

    A sketch union retains exactly the lowest id hashes, so duplicates and merge order do not affect the result.
    """
    estimated_sensors = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("minute_start", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        sketches.select("readings", "sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("readings").alias("readings"), estimated_sensors.alias("sensors"))
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the sensors that account for at least ``min_share`` of all rows with a non-null ``sensor_id``.

    Counts are exact. Partial aggregation means each task shuffles one counter per sensor, as a sketch would.
    """
    counts = (
        bronze.filter(isnotnull("sensor_id"))
        .groupBy("sensor_id")
        .agg(count("*").alias("readings"))
    )
    counts_with_total = counts.withColumn(
        "total_readings", counts.agg(F.sum("readings")).scalar()
    )
    return counts_with_total.filter(
        try_divide("readings", "total_readings") >= min_share
    )
