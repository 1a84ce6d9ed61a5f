"""A week-ahead forecast of each area's hourly net imports.

A single linear model, shared by all areas, combines an area's recent mean with its recent profile for
the same hour on weekdays or weekends. Every past week is training data, with features from earlier weeks.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    weekday,
)

from wattloom.functions.numbers import is_finite
from wattloom.functions.time import (
    DAY,
    Instant,
    instant,
    local_date,
    local_hour,
    seconds_between,
)
from wattloom.operators.flows import LOCAL_TIMEZONE

HISTORY_WEEKS = 4
# Prior coefficients: without training data, the model predicts the four-week profile.
PRIOR_WEIGHTS = {"profile": 1.0, "last_profile": 0.0, "level": 0.0, "last_level": 0.0}


def with_features(
    hourly: DataFrame, cutoff: Instant, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Add lagged features and a ``week`` index that is negative before the cutoff and 0 otherwise.

    Features use earlier weeks only, which prevents leakage from flows at or after the cutoff.
    """
    hours = hourly.select(
        "area_id",
        "hour_start",
        col("net_mwh").alias("actual_mwh"),
        least(
            floor(seconds_between(instant(cutoff), "hour_start") / (7 * DAY)), lit(0)
        ).alias("week"),
        (weekday(local_date("hour_start", timezone)) >= 5).alias("weekend"),
        local_hour("hour_start", timezone).alias("local_hour"),
    )
    level_keys = ["area_id", "week"]
    profile_keys = [*level_keys, "weekend", "local_hour"]
    history = (
        hours.filter((col("week") < 0) & is_finite("actual_mwh"))
        .groupBy(*profile_keys)
        .agg(F.sum("actual_mwh").alias("total"), count("*").alias("n"))
        .withColumn("age", explode(sequence(lit(1), lit(HISTORY_WEEKS))))
        .withColumn("week", col("week") + col("age"))
    )

    def compute_means(keys: list[str], name: str) -> DataFrame:
        return history.groupBy(*keys).agg(
            expr("sum(total) / sum(n)").alias(name),
            expr(
                "sum(total) FILTER (WHERE age = 1) / sum(n) FILTER (WHERE age = 1)"
            ).alias(f"last_{name}"),
        )

    zero = lit(0.0)
    return (
        hours.join(compute_means(profile_keys, "profile"), profile_keys, "left")
        .join(compute_means(level_keys, "level"), level_keys, "left")
        .withColumns(
            {
                "level": coalesce("level", zero),
                "last_level": coalesce("last_level", "level", zero),
                "profile": coalesce("profile", "level", zero),
                "last_profile": coalesce("last_profile", "profile", "level", zero),
            }
        )
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the regression on hours before the cutoff, plus one synthetic row per prior weight to keep it well posed."""
    feature_cols = list(PRIOR_WEIGHTS)
    prior_rows = [
        struct(
            *(lit(float(name == other)).alias(other) for other in feature_cols),
            lit(weight).alias("actual_mwh"),
        )
        for name, weight in PRIOR_WEIGHTS.items()
    ]
    training_data = features.filter((col("week") < 0) & is_finite("actual_mwh")).select(
        *feature_cols, "actual_mwh"
    )
    regression = LinearRegression(
        labelCol="actual_mwh", fitIntercept=False, solver="normal", regParam=1e-6
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    ).fit(
        training_data.unionByName(
            features.sparkSession.range(1, numPartitions=1).select(
                inline(array(*prior_rows))
            )
        )
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the hours at or after the cutoff, including the four-week mean as a baseline."""
    return model.transform(features.filter(col("week") == 0)).select(
        "area_id",
        "hour_start",
        "actual_mwh",
        col("level").alias("baseline_mwh"),
        # Round to whole watt-hours to remove floating-point noise that depends on summation order.
        F.round("prediction", 6).alias("predicted_mwh"),
    )


def compute_mae(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the baseline."""
    return predictions.selectExpr(
        "count(actual_mwh) AS hours",
        "avg(abs(predicted_mwh - actual_mwh)) AS model_mae_mwh",
        "avg(abs(baseline_mwh - actual_mwh)) AS baseline_mae_mwh",
    )
