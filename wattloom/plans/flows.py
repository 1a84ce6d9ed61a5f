"""Plans over the cross-border electricity flows.

Only records whose ``datetime`` is a valid timestamp with a UTC offset are used. Missing values count as zero,
and net is imports minus exports. Days are in local time, so DST transition days have 23 or 25 hours.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattloom.models import day_types, hourly_forecast
from wattloom.models.storage import save_and_reload
from wattloom.operators import flow_forecast, flow_insights, flows, grid, series
from wattloom.operators.flows import LOCAL_TIMEZONE
from wattloom.operators.messages import filter_by_topic
from wattloom.session import materialize, new_scratch_path
from wattloom.sources.datasets import read_table, stream_table
from wattloom.sources.tables import publish
from wattloom.streaming.flows import HourlyFlows, LiveBalance, LiveReport

log = logging.getLogger(__name__)


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.filter_dated_flows(read_table(spark, data_dir, "flow_records"))


def _read_daily_area_balance(
    spark: SparkSession, data_dir: str, zone: str
) -> DataFrame:
    return flows.compute_daily_balance(
        _read_flows(spark, data_dir), "area_id", zone=zone
    )


def flows_stream_hourly(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Aggregate per-second kWh messages into hourly MWh rows in the format of the batch records.

    Late and duplicate messages are included, and missing seconds are not imputed. ``messages`` is the
    message count for each hour.
    """
    return HourlyFlows(spark, store or new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "broker_messages")
    )


def flows_live_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    zone: str = LOCAL_TIMEZONE,
    every_seconds: int = 0,
) -> DataFrame:
    """Combine batch and streaming data into a daily balance without double counting any hour.

    Batch data takes precedence for each hour. Returns one row per day, with the number of hours from each
    source. If ``every_seconds`` is set, the job keeps running at that interval.
    """
    job = LiveBalance(spark, store or new_scratch_path(spark), zone=zone)
    job.set_history(_read_flows(spark, data_dir))
    job.run(stream_table(spark, data_dir, "broker_messages"), every_seconds)
    return job.result()


def flows_live_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    zone: str = LOCAL_TIMEZONE,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain the country's period totals, peaks, trend and forecast from batch and streaming data.

    Returns one row per ``section`` (day, week, month) and period, ranked by imports and by exports, plus seven
    ``forecast`` rows. Later batch data replaces a streamed hour. If ``every_seconds`` is set, the job keeps running.
    """
    job = LiveReport(spark, store or new_scratch_path(spark), zone=zone)
    messages, records = (
        stream_table(spark, data_dir, name)
        for name in ("broker_messages", "flow_records")
    )
    job.run(job.with_deliveries(messages, records), every_seconds)
    return job.result()


def flows_period_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Publish each area's flow totals by day, week and month.

    Weeks start on Monday. ``period_start`` is the first calendar day of the period, even if the data
    begins later.
    """
    return publish(
        flows.compute_period_totals(_read_flows(spark, data_dir), zone),
        f"{store or new_scratch_path(spark)}/flow_totals",
    )


def flows_net_balance(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Reconcile each area's computed daily net against the reported net to find discrepancies."""
    return _read_daily_area_balance(spark, data_dir, zone)


def flows_peak_days(
    spark: SparkSession, data_dir: str, *, top: int = 10, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Find the country's highest import days and highest export days.

    Returns ``top`` days per direction, each with the neighbouring country that had the largest flow.
    Ties are broken by earliest date.
    """
    return flow_insights.find_peak_days(_read_flows(spark, data_dir), top, zone)


def flows_trend(
    spark: SparkSession, data_dir: str, *, days: int = 7, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return each area's daily imports and exports with trailing means and the change in net.

    Days without records are excluded from the means rather than treated as zero. The change is relative to
    the previous day with records.
    """
    return flow_insights.compute_trend(
        _read_daily_area_balance(spark, data_dir, zone), days
    )


def flows_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the neighbouring countries by their share of imports and of exports.

    Returns one row per direction and neighbour, across all areas and dates. Ties share a ``position``.
    """
    return flow_insights.compute_country_shares(_read_flows(spark, data_dir))


def flows_net_periods(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Identify each area's periods of net import and net export.

    Returns one row per run of consecutive days that are all ``import``, ``export`` or ``balanced``. A day
    without records ends a run.
    """
    return flow_insights.find_net_periods(
        _read_daily_area_balance(spark, data_dir, zone)
    )


def flows_seasonality(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Measure the seasonality of each area's flows.

    Returns daily means per area and season. A ``correlation`` near 1 indicates that the area's net imports
    are highest in that season.
    """
    return flow_insights.compute_seasonality(
        _read_daily_area_balance(spark, data_dir, zone)
    )


def flows_load_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag_days: int = 7,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Correlate the country's daily flows with same-day and lagged grid load.

    Daily load is the mean of all measurements from kW signals. Returns one row per measure and lag; the
    correlation is null if either series has zero variance.
    """
    measurements = series.filter_valid_measurements(
        read_table(spark, data_dir, "signal_measurements")
    )
    load = grid.compute_daily_load(
        measurements, read_table(spark, data_dir, "grid_signals"), zone
    )
    return flow_insights.correlate_with_factor(
        flows.compute_daily_balance(_read_flows(spark, data_dir), zone=zone),
        load,
        max_lag_days,
    )


def flows_hour_profile(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Profile the country's import dependence by hour for weekdays and weekends.

    Returns one row per season, day type and local hour. ``import_share`` is the fraction of those hours
    with a net import.
    """
    return flow_insights.compute_hourly_profile(
        flows.compute_hourly_balance(_read_flows(spark, data_dir)), zone
    )


def flows_balancing_advice(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Advise for each area and season whether daily storage, seasonal storage or more supply would cut imports.

    ``deficit_mwh`` is the net import of the hours that had one. The two covers say how much of it the
    area's own exports could have replaced within the day and across the year.
    """
    return flow_insights.recommend_balancing(
        flows.compute_hourly_balance(_read_flows(spark, data_dir), "area_id"), zone
    )


def flows_feed_audit(
    spark: SparkSession, data_dir: str, *, topic: str = flows.FLOW_TOPIC
) -> DataFrame:
    """Audit the live flow messages by hour to assess the reliability of the streaming totals.

    One message per second is expected. Every hour from the first message to the last gets a row, so an outage
    appears as hours with 3,600 missing seconds.
    """
    messages = filter_by_topic(read_table(spark, data_dir, "broker_messages"), topic)
    return flows.audit_messages(flows.parse_flow_messages(messages))


def flows_record_audit(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Audit the batch records by area and day.

    Every day in an area's date range gets a row, so a missing batch appears as a day of
    missing hours.
    """
    return flows.audit_records(_read_flows(spark, data_dir), zone)


def flows_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Publish each area's forecast of daily net imports for the next week.

    The forecast is the linear trend of the area's last eight weeks plus a day-of-week effect.
    Returns seven rows per area.
    """
    forecast = flow_forecast.week_forecast(
        _read_daily_area_balance(spark, data_dir, zone)
    )
    return publish(forecast, f"{store or new_scratch_path(spark)}/week_forecast")


def flows_forecast_backtest(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Backtest the weekly forecast on every past week, using the recent mean as a baseline.

    Each Sunday with at least four weeks of history is a forecast origin for the following week, using only
    past data. Returns the errors per area and forecast horizon in days.
    """
    return flow_forecast.backtest(_read_daily_area_balance(spark, data_dir, zone))


def flows_hourly_forecast_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cut: str = "2024-11-24T23:00",
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Train the hourly model on data before the ``cut`` timestamp, save it and predict the remaining hours.

    Returns one row per area and held-out hour with the actual net, the prediction and the four-week mean as a
    baseline. The model and baseline MAE are stored and logged.
    """
    store = store or new_scratch_path(spark)
    hourly_df = materialize(
        flows.compute_hourly_balance(_read_flows(spark, data_dir), "area_id").drop(
            "imports_mwh", "exports_mwh"
        )
    )
    features = materialize(hourly_forecast.with_features(hourly_df, cut, zone))
    model = save_and_reload(
        hourly_forecast.train(features), f"{store}/hourly_forecast_model"
    )
    predictions = publish(
        hourly_forecast.predict(model, features), f"{store}/hourly_forecast"
    )
    errors = publish(
        hourly_forecast.compute_mae(predictions), f"{store}/hourly_forecast_errors"
    )
    log.info("hourly forecast errors: %s", errors.first().asDict())
    return predictions


def flows_day_types(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    types: int = 4,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Cluster the days of all areas by their hourly net import profile, and publish the centroids.

    Profiles are standardised so that large and small areas are comparable. Days that are incomplete, constant
    or not 24 hours long are excluded. ``distance`` measures how far a day is from its centroid.
    """
    profiles = materialize(
        day_types.build_daily_profiles(
            flows.compute_hourly_balance(_read_flows(spark, data_dir), "area_id"), zone
        )
    )
    clustered_df = day_types.assign_day_types(profiles, types)
    centroids = publish(
        day_types.compute_centroids(clustered_df),
        f"{store or new_scratch_path(spark)}/day_type_shapes",
    )
    return day_types.with_centroid_distance(clustered_df, centroids)
