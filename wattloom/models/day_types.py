"""K-means clustering of daily profiles of hourly net imports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from wattloom.functions.numbers import is_finite
from wattloom.functions.time import hours_in_day, local_date
from wattloom.operators.flows import LOCAL_TIMEZONE
from wattloom.operators.skew import join_lookup

HOURS_PER_DAY = 24
_MAX_INIT_ATTEMPTS = 3


def build_daily_profiles(
    hourly: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Standardise hourly net imports per area and day, keeping only complete 24-hour days with non-zero variance."""
    days = hourly.groupBy(
        "area_id", local_date("hour_start", timezone).alias("day")
    ).agg(
        sort_array(collect_list(struct("hour_start", "net_mwh")))["net_mwh"].alias(
            "nets"
        ),
        avg("net_mwh").alias("mean"),
        stddev_pop("net_mwh").alias("deviation"),
    )
    is_complete = (F.size("nets") == HOURS_PER_DAY) & (
        hours_in_day("day", timezone) == HOURS_PER_DAY
    )
    has_variance = (array_min("nets") < array_max("nets")) & is_finite("deviation")
    profile = transform("nets", lambda net: (net - col("mean")) / col("deviation"))
    return days.filter(is_complete & has_variance).select(
        "area_id", "day", profile.alias("shape")
    )


def assign_day_types(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a zero-based cluster label, ``day_type``. Retry with another seed if a cluster is empty."""
    if profiles.isEmpty():
        return profiles.withColumn("day_type", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(col("shape")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        solver="row",
        initSteps=3,
        maxIter=200,
        tol=1e-5,
        predictionCol="day_type",
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = k_means.setSeed(seed).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(vectors).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return the day count and centroid of each cluster."""
    centroid = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    return clustered.groupBy("day_type").agg(
        count("*").alias("days"), centroid.alias("mean_shape")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each day's cluster label and its Euclidean distance from the cluster centroid."""
    squared_diffs = zip_with("shape", "mean_shape", lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return join_lookup(clustered, centroids, ["day_type"]).select(
        "area_id", "day", "day_type", distance.alias("distance")
    )
