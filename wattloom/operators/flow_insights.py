"""Peaks, trends, shares and correlations of electricity flows.

Windows here run over daily or hourly aggregates, so partition size is bounded by the date range, not input volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    rank,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from wattloom.functions.numbers import sum_columns, is_finite, zero_if_missing, pearson
from wattloom.functions.time import local_date, local_hour, season
from wattloom.operators.flow_forecast import DAYS_PER_WEEK, week_forecast
from wattloom.operators.flows import (
    EXPORT_COLUMNS,
    IMPORT_COLUMNS,
    LOCAL_TIMEZONE,
    NEIGHBOURS,
    calendar_periods,
    compute_daily_totals,
)

DIRECTIONS = {"import": IMPORT_COLUMNS, "export": EXPORT_COLUMNS}
MEASURES = ["imports", "exports", "net"]
# A net flow this close to zero is treated as rounding error, not an import or an export.
BALANCE_TOLERANCE_MWH = 1e-6
# Storage is recommended where it could replace at least this share of the imports.
MIN_COVERAGE_SHARE = 0.5


def find_peak_days(
    flows: DataFrame, top_n: int = 10, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the ``top_n`` days by imports and by exports, each with the neighbour that had the largest flow."""

    def build_direction_total(direction: str, columns: list[str]) -> Column:
        top_countries = [
            when(col(name) == greatest(*columns), country)
            for name, country in zip(columns, NEIGHBOURS)
        ]
        return struct(
            lit(direction).alias("direction"),
            sum_columns(map(col, columns)).alias("total_mwh"),
            coalesce(*top_countries).alias("top_country"),
        )

    rank_window = Window.partitionBy("direction").orderBy(desc("total_mwh"), "day")
    return (
        compute_daily_totals(flows, zone=timezone)
        .select(
            "day",
            inline(
                array(*(build_direction_total(*item) for item in DIRECTIONS.items()))
            ),
        )
        .select(
            "direction",
            row_number().over(rank_window).alias("position"),
            "day",
            "total_mwh",
            "top_country",
        )
        .filter(col("position") <= top_n)
    )


def compute_country_shares(flows: DataFrame) -> DataFrame:
    """Compute each neighbour's total, share and rank in imports and in exports."""

    def build_border_total(direction: str, country: str, name: str) -> Column:
        total = zeroifnull(F.sum(zero_if_missing(name)))
        return struct(
            lit(direction).alias("direction"),
            lit(country).alias("country"),
            total.alias("total_mwh"),
        )

    border_totals = [
        build_border_total(direction, *flow)
        for direction, names in DIRECTIONS.items()
        for flow in zip(NEIGHBOURS, names)
    ]
    direction_window = Window.partitionBy("direction")
    return (
        flows.agg(array(*border_totals).alias("borders"))
        .select(inline("borders"))
        .withColumn(
            "share", try_divide("total_mwh", F.sum("total_mwh").over(direction_window))
        )
        .withColumn(
            "position", rank().over(direction_window.orderBy(desc("total_mwh")))
        )
    )


def compute_trend(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each area's rolling means over calendar days and the change in net since the previous observed day."""
    area_window = Window.partitionBy("area_id").orderBy(unix_date("day"))
    rolling_window = area_window.rangeBetween(1 - window_days, 0)
    return daily.select(
        "area_id",
        "day",
        "imports_mwh",
        "exports_mwh",
        avg("imports_mwh").over(rolling_window).alias(f"imports_mean_{window_days}d"),
        avg("exports_mwh").over(rolling_window).alias(f"exports_mean_{window_days}d"),
        (col("net_mwh") - lag("net_mwh").over(area_window)).alias("net_change_mwh"),
    )


def build_period_report(daily: DataFrame) -> DataFrame:
    """Report ranked totals by day, week and month, the trend and next week's forecast from the national daily balance."""
    sum_cols = ["imports_mwh", "exports_mwh", "net_mwh", "stream_hours"]
    section_window = Window.partitionBy("section")
    rolling_window = section_window.orderBy(unix_date("period_start")).rangeBetween(
        1 - DAYS_PER_WEEK, 0
    )
    ranks = {
        f"{direction}_rank": row_number().over(
            section_window.orderBy(desc(f"{direction}s_mwh"), "period_start")
        )
        for direction in DIRECTIONS
    }
    forecast = week_forecast(daily.withColumn("area_id", lit(0)))
    return (
        daily.select("*", inline(calendar_periods()).alias("section", "period_start"))
        .groupBy("section", "period_start")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {
                **ranks,
                "net_mean_7d": when(
                    col("section") == "day", avg("net_mwh").over(rolling_window)
                ),
            }
        )
        .unionByName(
            forecast.selectExpr(
                "'forecast' AS section",
                "day AS period_start",
                "forecast_mwh AS net_mwh",
                "horizon",
            ),
            allowMissingColumns=True,
        )
    )


def find_net_periods(daily: DataFrame) -> DataFrame:
    """Find each area's runs of consecutive days of net import, net export or balance."""
    net = col("net_mwh")
    state = (
        when(net > BALANCE_TOLERANCE_MWH, "import")
        .when(net < -BALANCE_TOLERANCE_MWH, "export")
        .otherwise("balanced")
    )
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    run_key = date_sub(
        "day", row_number().over(Window.partitionBy("area_id", "state").orderBy("day"))
    )
    return (
        daily.withColumn("state", state)
        .withColumn("run", run_key)
        .groupBy("area_id", "state", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum(net).alias("net_mwh"),
        )
        .select("area_id", "first_day", "last_day", "state", "days", "net_mwh")
    )


def compute_seasonality(daily: DataFrame) -> DataFrame:
    """Compute mean daily flows per area and season, and the correlation of daily net with the season indicator."""
    area_window = Window.partitionBy("area_id")
    net, day_count = col("net_mwh"), count("*")
    has_variance = F.min(net).over(area_window) < F.max(net).over(area_window)
    z_score = when(
        has_variance,
        try_divide(net - avg(net).over(area_window), stddev_pop(net).over(area_window)),
    )
    # Point-biserial correlation: against a 0/1 flag, Pearson's r is the flagged rows' mean z-score times sqrt(n1 / n0).
    correlation = avg("score") * sqrt(
        try_divide(day_count, F.max("all_days") - day_count)
    )
    return (
        daily.withColumns({"score": z_score, "all_days": day_count.over(area_window)})
        .groupBy("area_id", season("day").alias("season"))
        .agg(
            day_count.alias("days"),
            *(
                avg(f"{measure}_mwh").alias(f"mean_{measure}_mwh")
                for measure in MEASURES
            ),
            correlation.alias("correlation"),
        )
    )


def correlate_with_factor(
    daily: DataFrame, factor: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Correlate daily imports, exports and net with a ``(day, factor)`` series lagged by 0 to ``max_lag_days`` days."""
    lags = daily.sparkSession.range(max_lag_days + 1).selectExpr("int(id) AS lag_days")
    report_rows = lags.select(explode(lit(MEASURES)).alias("measure"), "lag_days")
    lagged_factor = factor.withColumn(
        "lag_days", explode(sequence(lit(0), lit(max_lag_days)))
    ).withColumn("day", date_add("day", "lag_days"))
    correlations = (
        daily.unpivot(
            "day",
            [col(f"{measure}_mwh").alias(measure) for measure in MEASURES],
            "measure",
            "mwh",
        )
        .join(lagged_factor, "day")
        .groupBy("measure", "lag_days")
        .agg(count("*").alias("days"), pearson("mwh", "factor").alias("correlation"))
    )
    return report_rows.join(correlations, ["measure", "lag_days"], "left").fillna(
        0, ["days"]
    )


def compute_hourly_profile(
    hourly: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate net imports by season, weekend flag and local hour."""
    day = local_date("hour_start", timezone)
    return hourly.groupBy(
        season(day).alias("season"),
        (weekday(day) >= 5).alias("weekend"),
        local_hour("hour_start", timezone).alias("local_hour"),
    ).agg(
        count("*").alias("hours"),
        avg("net_mwh").alias("mean_net_mwh"),
        F.min("net_mwh").alias("min_net_mwh"),
        F.max("net_mwh").alias("max_net_mwh"),
        (count_if(col("net_mwh") > BALANCE_TOLERANCE_MWH) / count("*")).alias(
            "import_share"
        ),
    )


def recommend_balancing(hourly: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Recommend a balancing option per area and season, based on the net imports its own exports could have covered.

    Daily storage offsets a day's imports with that day's exports. Seasonal storage allocates the remaining
    exports from all days proportionally across the remaining imports. Both are assumed to be lossless.
    Hours with a null or non-finite net are excluded.
    """
    net = col("net_mwh")
    zero = lit(0.0)
    area_window = Window.partitionBy("area_id")
    seasonal_totals = (
        hourly.filter(is_finite(net))
        .groupBy("area_id", local_date("hour_start", timezone).alias("day"))
        .agg(
            F.sum(greatest(net, zero)).alias("deficit"),
            F.sum(greatest(-net, zero)).alias("surplus"),
        )
        .withColumn("shifted", least("deficit", "surplus"))
        .groupBy("area_id", season("day").alias("season"))
        .agg(
            F.sum("deficit").alias("deficit_mwh"),
            F.sum("shifted").alias("daily_cover_mwh"),
            F.max("shifted").alias("largest_day_mwh"),
            expr("sum(deficit - shifted)").alias("deficit_left"),
            expr("sum(surplus - shifted)").alias("surplus_left"),
        )
    )
    coverage_ratio = least(
        try_divide(
            F.sum("surplus_left").over(area_window),
            F.sum("deficit_left").over(area_window),
        ),
        lit(1.0),
    )
    daily_coverage = col("daily_cover_mwh")
    seasonal_coverage = col("seasonal_cover_mwh")
    recommendation = (
        when(col("deficit_mwh") <= BALANCE_TOLERANCE_MWH, "none needed")
        .when(
            daily_coverage >= MIN_COVERAGE_SHARE * col("deficit_mwh"), "daily storage"
        )
        .when(
            daily_coverage + seasonal_coverage
            >= MIN_COVERAGE_SHARE * col("deficit_mwh"),
            "seasonal storage",
        )
        .otherwise("more supply")
    )
    return seasonal_totals.withColumn(
        "seasonal_cover_mwh", col("deficit_left") * coverage_ratio
    ).select(
        "area_id",
        "season",
        "deficit_mwh",
        daily_coverage,
        "largest_day_mwh",
        seasonal_coverage,
        recommendation.alias("advice"),
    )
