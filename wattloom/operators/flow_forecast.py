"""A week-ahead forecast of daily net imports: a least-squares linear trend plus day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    regr_slope,
    sequence,
    sqrt,
    struct,
    trunc,
    when,
)

HISTORY_DAYS = 56
DAYS_PER_WEEK = 7


def _fit_and_forecast(daily: DataFrame) -> DataFrame:
    """Fit each ``(area_id, origin)`` on the days up to and including the origin, then forecast the next seven."""
    is_history = col("x") <= 0
    historical_net = when(is_history, col("net_mwh"))
    slope = coalesce(regr_slope(historical_net, when(is_history, col("x"))), lit(0.0))

    def forecast_at(horizon: int) -> Column:
        # The trend plus the weekday's mean residual is a line with the same slope through that weekday's centroid.
        is_same_weekday = is_history & (
            pmod("x", DAYS_PER_WEEK) == horizon % DAYS_PER_WEEK
        )
        mean_x, mean_y = (
            coalesce(
                avg(when(is_same_weekday, col(name))), avg(when(is_history, col(name)))
            )
            for name in ("x", "net_mwh")
        )
        return struct(
            lit(horizon).alias("horizon"),
            (mean_y + slope * (horizon - mean_x)).alias("forecast_mwh"),
            F.max(when(col("x") == horizon, col("net_mwh"))).alias("actual_mwh"),
        )

    return (
        daily.withColumn("x", datediff("day", "origin"))
        .groupBy("area_id", "origin")
        .agg(
            count(historical_net).cast("int").alias("history_days"),
            avg(historical_net).alias("history_mean_mwh"),
            bool_or(col("x") == 0).alias("origin_observed"),
            array(
                *(forecast_at(horizon) for horizon in range(1, DAYS_PER_WEEK + 1))
            ).alias("week"),
        )
        .select(
            "area_id",
            "origin",
            "history_days",
            "history_mean_mwh",
            "origin_observed",
            inline_outer("week"),
        )
    )


def week_forecast(daily: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Forecast each area's net imports for the seven days after its last observed day."""
    recent = daily.withColumn(
        "origin", F.max("day").over(Window.partitionBy("area_id"))
    ).filter(datediff("origin", "day") < history_days)
    return _fit_and_forecast(recent).select(
        "area_id",
        "horizon",
        date_add("origin", "horizon").alias("day"),
        "forecast_mwh",
        "history_days",
    )


def backtest(
    daily: DataFrame, history_days: int = HISTORY_DAYS, min_history_days: int = 28
) -> DataFrame:
    """Run a rolling-origin backtest from every past Sunday, comparing errors with a historical-mean baseline.

    Each day is exploded into a target row for the preceding Sunday and history rows for the following
    Sundays, so all weeks are fitted in one aggregation.
    """
    previous_sunday = date_sub(trunc("day", "week"), 1)
    origins = sequence(
        previous_sunday, date_add("day", history_days - 1), expr("INTERVAL 7 DAYS")
    )
    error = col("forecast_mwh") - col("actual_mwh")
    return (
        _fit_and_forecast(daily.withColumn("origin", explode(origins)))
        .filter(
            col("origin_observed")
            & (col("history_days") >= min_history_days)
            & isnotnull("actual_mwh")
        )
        .groupBy("area_id", "horizon")
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(error)).alias("mae_mwh"),
            sqrt(avg(error * error)).alias("rmse_mwh"),
            avg(F.abs(col("history_mean_mwh") - col("actual_mwh"))).alias(
                "baseline_mae_mwh"
            ),
        )
    )
