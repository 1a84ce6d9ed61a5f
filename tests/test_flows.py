import json
from datetime import date, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import START, assert_rows, at, data_dir, collect_sorted_rows, table
from wattloom.cli import main
from wattloom.jobs.flow_deliveries import FlowStore
from wattloom.models import day_types
from wattloom.operators import flow_forecast, flow_insights, flows
from wattloom.plans.flows import flows_day_types, flows_hourly_forecast_model
from wattloom.sources.datasets import read_table


def record(record_id, timestamp_str, imports_mwh=1.0, delivered_at=START):
    return (
        record_id,
        1,
        timestamp_str,
        imports_mwh,
        *[0.0] * 7,
        imports_mwh,
        delivered_at,
    )


def days(spark, net_by_day: dict[int, float]):
    rows = [
        (1, date(2024, 1, 1) + timedelta(day), float(net))
        for day, net in net_by_day.items()
    ]
    return spark.createDataFrame(rows, "area_id LONG, day DATE, net_mwh DOUBLE")


def test_only_valid_timestamps_with_utc_offset_are_parsed(spark):
    valid = [
        "2024-01-01T00:00:00Z",
        "2024-01-01T01:00:00+01:00",
        "2023-12-31T20:30:00-03:30",
    ]
    invalid = [
        None,
        "",
        "2024-01-01T00:00:00",
        "2023-02-29T00:00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00Z\n",
    ]
    records_df = table(
        spark,
        "flow_records",
        [record(n, text) for n, text in enumerate(valid + invalid)],
    )
    assert collect_sorted_rows(flows.filter_dated_flows(records_df), "hour_start") == [
        (START,)
    ] * len(valid)
    assert flows.filter_undated_flows(records_df).count() == len(invalid)


def test_national_csv_report_handles_23_and_25_hour_dst_days(spark, store, tmp_path):
    hours = [at(days=90, hours=h - 1) for h in range(23)] + [
        at(days=300, hours=h - 2) for h in range(25)
    ]
    header = "Datetime,AT_CH_MWh,DE_CH_MWh,FR_CH_MWh,IT_CH_MWh,CH_AT_MWh,CH_DE_MWh,CH_FR_MWh,CH_IT_MWh,Nettoimport"
    lines = [
        header,
        *(f"{hour.isoformat()},1,,NaN,0,0,0,0,0,2" for hour in hours),
        "n/a,1,1,1,1,1,1,1,1,0",
    ]
    # Inject malformed rows: a timestamp with a trailing newline and a truncated row.
    lines += ['"2024-01-02T00:00:00Z\n",1,1,1,1,1,1,1,1,0', "2024-01-03T00:00:00Z,1,1"]
    (tmp_path / "flows.csv").write_text("\n".join(lines))
    main(
        [
            "flows-report",
            "--csv",
            str(tmp_path / "flows.csv"),
            "--store",
            store,
            "--no-by-area",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{store}/flows_daily").select(
            "day", "imports_mwh", "difference_mwh"
        ),
        [(date(2024, 3, 31), 23.0, 23.0), (date(2024, 10, 27), 25.0, 25.0)],
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{store}/quarantined_flow_rows"), "datetime"
    )
    assert quarantined == [
        ("2024-01-02T00:00:00Z\n",),
        ("2024-01-03T00:00:00Z",),
        ("n/a",),
    ]


def test_delivery_merge_is_order_independent_and_idempotent(spark, store):
    earlier_rows = [
        record(1, "2024-10-27T02:00:00+02:00"),
        record(2, "2024-10-27T02:00:00+01:00"),
        record(3, None),
    ]
    later_rows = [record(0, "2024-10-27T00:00:00Z", None, at(1))]
    flow_store = FlowStore(spark, store)
    for delivery in (later_rows, earlier_rows, earlier_rows + later_rows):
        flow_store.merge(table(spark, "flow_records", delivery))
    assert_rows(
        flow_store.current.read().select("record_id", "at_ch_mwh", "versions"),
        [(0, None, 2), (2, 1.0, 1)],
    )
    assert flow_store.quarantine.read().count() == 1


def test_hourly_aggregation_sums_messages_and_treats_non_numeric_values_as_zero(spark):
    invalid_fields = {
        "DE_CH_kWh": "n/a",
        "FR_CH_kWh": None,
        "IT_CH_kWh": {"AT_CH_kWh": 5},
        "CH_AT_kWh": "7",
    }
    invalid_fields["CH_DE_kWh"] = "Infinity"
    bodies = [
        {"Datetime": f"{at(n):%Y-%m-%dT%H:%M:%S}", **invalid_fields, "AT_CH_kWh": 10}
        for n in range(3600)
    ]
    messages_df = table(
        spark,
        "broker_messages",
        [("t", json.dumps(body).encode(), START) for body in [*bodies, invalid_fields]],
    )
    assert_rows(
        flows.convert_to_mwh(
            flows.aggregate_hourly_kwh(flows.parse_flow_messages(messages_df))
        ),
        [(START, 36.0, *[0.0] * 8, 3600)],
    )


def test_feed_audit_counts_distinct_seconds_validates_reported_net_and_includes_empty_hours(
    spark,
):
    times_and_nets = [
        ("00:00:00.1", 3),
        ("00:00:00.9", 3),
        ("00:59:59", 4),
        ("noon", 3),
        ("03:00:00.1", 3),
    ]
    bodies = [
        {
            "Datetime": f"2024-01-01T{time}",
            "AT_CH_kWh": 5,
            "CH_IT_kWh": 2,
            "Nettoimport": net,
        }
        for time, net in times_and_nets
    ]
    messages_df = table(
        spark,
        "broker_messages",
        [("t", json.dumps(body).encode(), at(3600.1)) for body in bodies],
    )
    empty_hour_rows = [(at(hours=hour), 0, 3600, 0, 0, None) for hour in (1, 2)]
    assert_rows(
        flows.audit_messages(flows.parse_flow_messages(messages_df)),
        [
            (START, 3, 3598, 1, 1, 3600.0),
            *empty_hour_rows,
            (at(hours=3), 1, 3599, 0, 0, -7200.0),
        ],
    )


def test_balancing_recommends_shortest_duration_storage_covering_half_of_imports(spark):
    summer_hour = 24 * 180
    net_by_area = {
        1: {0: 10, 1: -6},
        2: {0: 10, 1: -1, summer_hour: -5},
        3: {0: 10, 1: -np.inf, summer_hour: -4},
    }
    rows = [
        (area, at(hours=hour), float(net))
        for area in net_by_area
        for hour, net in net_by_area[area].items()
    ]
    advice_df = flow_insights.recommend_balancing(
        spark.createDataFrame(
            rows, "area_id LONG, hour_start TIMESTAMP, net_mwh DOUBLE"
        )
    )
    assert (
        collect_sorted_rows(advice_df.filter("season = 'summer'"), "advice")
        == [("none needed",)] * 2
    )
    assert_rows(
        advice_df.filter("season = 'winter'").select(
            "area_id", "daily_cover_mwh", "seasonal_cover_mwh", "advice"
        ),
        [
            (1, 6.0, 0.0, "daily storage"),
            (2, 1.0, 5.0, "seasonal storage"),
            (3, 0.0, 4.0, "more supply"),
        ],
    )


def test_net_period_ends_on_state_change_or_missing_day(spark):
    periods_df = flow_insights.find_net_periods(
        days(spark, {0: 5, 1: 3, 2: -2, 3: 0, 5: 1e-7})
    )
    assert collect_sorted_rows(periods_df, "state", "days") == [
        ("balanced", 1),
        ("balanced", 1),
        ("export", 1),
        ("import", 2),
    ]


def test_correlation_is_null_for_constant_series(spark):
    constant_df = days(spark, dict.fromkeys(range(100), 0.1)).selectExpr(
        "*", "net_mwh AS imports_mwh", "0d AS exports_mwh"
    )
    assert collect_sorted_rows(
        flow_insights.compute_seasonality(constant_df), "correlation"
    ) == [(None,), (None,)]
    lagged_df = flow_insights.correlate_with_factor(
        constant_df, constant_df.selectExpr("day", "double(unix_date(day)) AS factor")
    )
    assert collect_sorted_rows(lagged_df, "correlation") == [(None,)] * 24


@pytest.mark.parametrize(
    "history, forecast",
    [({0: 4}, [4] * 7), ({-99: 1e6, 0: 0, 1: 2, 3: 6}, [8, 10, 12, 14, 16, 18, 20])],
)
def test_week_forecast_extrapolates_recent_linear_trend(spark, history, forecast):
    forecast_df = flow_forecast.week_forecast(days(spark, history)).select(
        "horizon", "forecast_mwh"
    )
    assert_rows(forecast_df, list(enumerate(map(float, forecast), 1)))


def test_hourly_model_beats_baseline_without_leakage_from_held_out_week(
    spark, store, tmp_path
):
    predictions_df = flows_hourly_forecast_model(spark, data_dir("sf0.01"), store=store)
    actual, baseline, predicted = np.array(
        collect_sorted_rows(
            predictions_df, "actual_mwh", "baseline_mwh", "predicted_mwh"
        )
    ).T
    maes = [
        float(np.abs(forecast - actual).mean()) for forecast in (predicted, baseline)
    ]
    assert maes[0] <= 0.8 * maes[1]
    metrics_df = spark.read.parquet(f"{store}/hourly_forecast_errors").select(
        "model_mae_mwh", "baseline_mae_mwh"
    )
    assert_rows(metrics_df, [tuple(maes)])

    records_df = flows.with_hour_start(
        read_table(spark, data_dir("sf0.01"), "flow_records")
    )
    perturbed_col = expr(
        "if(hour_start >= TIMESTAMP '2024-11-24 23:00:00Z', 5000, at_ch_mwh)"
    )
    records_df.withColumn("at_ch_mwh", perturbed_col).write.parquet(
        str(tmp_path / "flow_records.parquet")
    )
    rerun_df = flows_hourly_forecast_model(spark, str(tmp_path), store=store)
    assert_rows(
        rerun_df.drop("actual_mwh"),
        collect_sorted_rows(predictions_df.drop("actual_mwh")),
    )


def test_days_are_assigned_to_nearest_centroid(spark):
    hourly_df = flows.compute_hourly_balance(
        flows.filter_dated_flows(read_table(spark, data_dir("sf0.01"), "flow_records")),
        "area_id",
    )
    hours_by_area_day = {}
    for area, hour, net in collect_sorted_rows(
        hourly_df, "area_id", "hour_start", "net_mwh"
    ):
        local_time = hour.astimezone(ZoneInfo(flows.LOCAL_TIMEZONE))
        hours_by_area_day.setdefault((area, local_time.date()), []).append(
            (local_time.hour, local_time.utcoffset(), net)
        )
    valid_profiles = {
        area_day: [net for *_, net in hours]
        for area_day, hours in hours_by_area_day.items()
        if len(hours) == 24
        and len({offset for _, offset, _ in hours}) == 1
        and len({net for *_, net in hours}) > 1
    }
    assignments = collect_sorted_rows(flows_day_types(spark, data_dir("sf0.01")))
    assert [row[:2] for row in assignments] == sorted(valid_profiles)

    profiles = np.array([valid_profiles[row[:2]] for row in assignments])
    profiles = (profiles - profiles.mean(1, keepdims=True)) / profiles.std(
        1, keepdims=True
    )
    labels, distances = (
        np.array([row[column] for row in assignments]) for column in (2, 3)
    )
    centroid_distances = np.linalg.norm(
        profiles[:, None] - [profiles[labels == label].mean(0) for label in range(4)],
        axis=2,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )
    assert (centroid_distances.argmin(1) == labels).mean() >= 0.99
    assert (distances**2).sum() <= ((profiles - profiles.mean(0)) ** 2).sum() / 2


@pytest.mark.parametrize("distinct_shapes", [0, 2, 4])
def test_rare_profiles_form_separate_clusters(spark, distinct_shapes):
    profiles = [
        ([float(hour == peak) for hour in range(24)],)
        for peak in range(distinct_shapes)
    ]
    assignments_df = day_types.assign_day_types(
        spark.createDataFrame(profiles + profiles[:1] * 300, "shape ARRAY<DOUBLE>")
    )
    assert assignments_df.select("day_type").distinct().count() == distinct_shapes


def test_clustering_handles_fewer_days_than_clusters(spark):
    profiles = [([1.0 + slope * hour for hour in range(24)],) for slope in (1, 2)]
    assignments_df = day_types.assign_day_types(
        spark.createDataFrame(profiles, "shape ARRAY<DOUBLE>")
    )
    assert collect_sorted_rows(assignments_df, "day_type") == [(0,), (1,)]
