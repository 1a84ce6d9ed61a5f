"""Test plans against hand-computed results on small synthetic datasets with ties, nulls and boundary values."""

import json
import math
from datetime import date

import pytest

from tests.support import START, assert_rows, at, write_tables
from wattloom.operators.flows import METRIC_COLUMNS, FLOW_TOPIC
from wattloom.plans import drones, flows, grid, layers, members, sensors, storage

NAN = math.nan
SUNDAY = date(2023, 12, 31)
MONDAY = date(2024, 1, 1)
NEXT_SUNDAY = date(2024, 1, 7)


def record(record_id, raw_timestamp, **metrics):
    return (
        record_id,
        1,
        raw_timestamp,
        *(metrics.get(name.removesuffix("_mwh"), 0.0) for name in METRIC_COLUMNS),
        START,
    )


def reading(sensor_id, seconds, value, loaded=0):
    return (
        sensor_id,
        None if seconds is None else at(seconds),
        value,
        "a.json",
        at(loaded),
    )


def account(account_id, community, email, zip_code):
    return (account_id, community, email, None, None, None, zip_code, START)


def flow_message(timestamp, **kwh):
    return (FLOW_TOPIC, json.dumps({"Datetime": timestamp, **kwh}).encode(), START)


def square(feature_id, restriction_type, side):
    ring = [
        {"x": float(x), "y": float(y)}
        for x, y in ((0, 0), (side, 0), (side, side), (0, side))
    ]
    return (feature_id, "restriction", restriction_type, ring, None, None, None)


TABLES = {
    "flow_records": [
        record(1, "2023-12-31T22:00:00Z", de_ch=6.0, ch_it=2.0, nettoimport=4.0),
        record(2, "2023-12-31T23:00:00Z", at_ch=3.0, fr_ch=None, ch_it=NAN),
        record(3, "2024-01-01T00:00:00+01:00", fr_ch=3.0, ch_at=6.0, nettoimport=9.0),
        record(4, "2024-01-07T23:00:00+01:00", at_ch=3.0, ch_it=-2.0, nettoimport=5.0),
        record(5, "2024-01-02T00:00:00", at_ch=99.0),
        record(6, None, at_ch=99.0),
    ],
    "broker_messages": [
        flow_message("2023-12-31T22:59:59", AT_CH_kWh=9_000),
        flow_message("2024-01-01T00:00:00", AT_CH_kWh=1_000, CH_IT_kWh=None),
        flow_message("2024-01-01T23:00:00", CH_IT_kWh=500),
    ],
    "sensor_lists": [
        (
            1,
            START,
            json.dumps({"a": {"type": "humidity"}, "quiet": {"type": "temperature"}}),
        ),
        (2, START, json.dumps({"a": {"type": "temperature", "unit": "C", "lat": 1.5}})),
    ],
    "sensor_readings": [
        reading("a", 0, 0.0),
        reading("a", 0, 0.0),
        reading("a", 59, 6.0, loaded=3_601),
        reading("a", 60, 2.0, loaded=3_600),
        reading("a", 3_600, 5.0),
        reading("a", 3_600, 11.0),
        reading("a", 9_000, -1.0),
        reading("a", 9_000, NAN),
        reading("A", 86_400, 1.0),
        reading("b", None, 1.0),
        reading(None, 0, 1.0),
    ],
    "grid_assets": [
        ("1", "1", "1", "corner"),
        ("2", "1.5", "1.5", None),
        ("3", "9", "9", ""),
        ("4", "n/a", "1", ""),
    ],
    "grid_signals": [
        ("g1", "10", "power", "1", "kW"),
        ("g2", "10", None, "2", None),
        ("g3", None, "unnamed", "3", "A"),
        ("g4", "11", "lost", None, "kV"),
    ],
    "signal_measurements": [
        ("10", START, 1.0),
        ("10", START, 2.0),
        ("10", at(3_599), NAN),
        ("10", None, 7.0),
        ("11", at(3_600), -4.0),
        ("010", START, 1.0),
        (None, START, 1.0),
    ],
    "map_features": [
        square(1, "B", 1),
        square(2, "A", 2),
        square(3, None, 2),
        (4, "population", None, None, 64, 64, 10.0),
        (5, "population", None, None, 64, 64, 20.0),
    ],
    "community_members": [
        account(1, "X", " Ä@x ", "02"),
        account(2, "X", "ä@x", " 02"),
        account(3, "Y", "ä@x", "2"),
        account(4, "Y", "b@x", "2"),
        account(5, "Y", "c@x", "10"),
        account(6, "Y", "d@x", ""),
        account(7, "Z", None, "2"),
    ],
    "storage_requests": [
        (1, at(59.9), "GET", "/b", "k", None, 1.0),
        (2, at(60), "PUT", "/b", "k", None, None),
        (3, at(1), "GET", "/b", "k", None, 2.0),
        (4, at(9.9), "GET", "/b", "k", None, NAN),
        (5, at(10), "GET", "/b", "k", None, 4.0),
        (6, at(2), "POST", "/b", "k", None, 8.0),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), **TABLES)
    return lambda plan, **kwargs: plan(spark, data_dir, **kwargs)


def test_period_totals_split_at_local_midnight_and_start_weeks_on_monday(run):
    totals_df = run(flows.flows_period_totals).select(
        "grain", "period_start", "at_ch_mwh", "ch_it_mwh", "records"
    )
    days = [
        ("day", SUNDAY, 0.0, 2.0, 1),
        ("day", MONDAY, 3.0, 0.0, 2),
        ("day", NEXT_SUNDAY, 3.0, -2.0, 1),
    ]
    prior_year = [
        ("week", date(2023, 12, 25), 0.0, 2.0, 1),
        ("month", date(2023, 12, 1), 0.0, 2.0, 1),
    ]
    assert_rows(
        totals_df,
        days
        + prior_year
        + [(grain, MONDAY, 6.0, -2.0, 3) for grain in ("week", "month")],
    )


def test_peak_days_break_ties_by_earliest_day_and_first_country(run):
    imports = [("import", 1, SUNDAY, 6.0, "DE"), ("import", 2, MONDAY, 6.0, "AT")]
    exports = [("export", 1, MONDAY, 6.0, "AT"), ("export", 2, SUNDAY, 2.0, "IT")]
    assert_rows(run(flows.flows_peak_days, top=2), imports + exports)


def test_trend_window_looks_back_six_days_and_skips_missing_days(run):
    expected = [(SUNDAY, 6.0, 2.0, 6.0, 2.0, None), (MONDAY, 6.0, 6.0, 6.0, 4.0, -4.0)]
    assert_rows(
        run(flows.flows_trend).drop("area_id"),
        [*expected, (NEXT_SUNDAY, 3.0, -2.0, 4.5, 2.0, 5.0)],
    )


def test_tied_countries_have_same_rank(run):
    imports = [
        ("AT", 6.0, 0.4, 1),
        ("DE", 6.0, 0.4, 1),
        ("FR", 3.0, 0.2, 3),
        ("IT", 0.0, 0.0, 4),
    ]
    exports = [
        ("AT", 6.0, 1.0, 1),
        *((country, 0.0, 0.0, 2) for country in ("DE", "FR", "IT")),
    ]
    expected = [("import", *row) for row in imports] + [
        ("export", *row) for row in exports
    ]
    assert_rows(run(flows.flows_country_share), expected)


def test_hour_profile_does_not_count_zero_net_flow_as_import(run):
    expected = [
        ("winter", True, 23, 2, 4.5, 4.0, 5.0, 1.0),
        ("winter", False, 0, 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(run(flows.flows_hour_profile), expected)


def test_record_audit_includes_empty_days_and_counts_each_issue_type(run):
    observed_days = [
        (SUNDAY, 24, 23, 0, 0, 0, 0),
        (MONDAY, 24, 23, 1, 1, 0, 1),
        (NEXT_SUNDAY, 24, 23, 0, 0, 1, 0),
    ]
    empty_days = [(date(2024, 1, day), 24, 24, 0, 0, 0, 0) for day in range(2, 7)]
    assert_rows(
        run(flows.flows_record_audit).drop("area_id"), observed_days + empty_days
    )


def test_live_balance_uses_stream_only_for_hours_missing_from_batch(run):
    batch_only = [(SUNDAY, 6.0, 2.0, 4.0, 1, 0), (NEXT_SUNDAY, 3.0, -2.0, 5.0, 1, 0)]
    stream_filled = [
        (MONDAY, 7.0, 6.0, 1.0, 1, 1),
        (date(2024, 1, 2), 0.0, 0.5, -0.5, 0, 1),
    ]
    assert_rows(run(flows.flows_live_balance), batch_only + stream_filled)


def test_backtest_starts_after_28_days_and_scores_only_observed_days(spark, tmp_path):
    net_by_day = {**{day: float(day) for day in range(28)}, 28: 31.0, 30: 30.0}
    records = [
        record(day, f"{at(days=day):%F}T12:00:00Z", at_ch=net)
        for day, net in net_by_day.items()
    ]
    backtest_df = flows.flows_forecast_backtest(
        spark, write_tables(tmp_path, flow_records=records)
    )
    assert_rows(backtest_df, [(1, 1, 1, 3.0, 3.0, 17.5), (1, 3, 1, 0.0, 0.0, 16.5)])


def test_history_includes_start_time_and_only_readings_loaded_by_end_time(run):
    history_df = run(
        sensors.sensor_history, start="2024-01-01T00:00", end="2024-01-01T01:00"
    )
    expected_points = [(START, 0.0), (START, 0.0), (at(60), 2.0)]
    assert_rows(
        history_df, [("a", *point, "C", None, 1.5, None) for point in expected_points]
    )


def test_catalogue_lists_active_silent_and_unknown_sensors(run):
    assert_rows(
        run(sensors.sensor_catalogue).drop("description"),
        [
            ("a", "active", "temperature", "C", 6, START, at(3_600), 0.0, 11.0),
            ("A", "unknown", None, None, 1, at(days=1), at(days=1), 1.0, 1.0),
            ("quiet", "silent", "temperature", None, 0, None, None, None, None),
        ],
    )


def test_heavy_hitter_share_threshold_is_inclusive(run):
    assert_rows(run(sensors.chatty_sensors, min_share=0.8), [("a", 8, 10)])


def test_rollup_weights_means_by_reading_count(run):
    hours = [
        ("hour", START, 4, 2, 2.0, 0.0, 6.0),
        ("hour", at(3_600), 2, 1, 8.0, 5.0, 11.0),
    ]
    rollup_df = (
        run(layers.gold_hour_day_rollup).filter("sensor_id = 'a'").drop("sensor_id")
    )
    assert_rows(rollup_df, [*hours, ("day", START, 6, 3, 4.0, 0.0, 11.0)])


def test_latest_reading_breaks_ties_by_highest_value(run):
    assert_rows(
        run(layers.stream_latest_reading),
        [("a", at(3_600), 11.0, 6), ("A", at(days=1), 1.0, 1)],
    )


def test_deduplicates_readings_by_sensor_timestamp_and_value(run):
    deduped = [
        ("a", at(second), value)
        for second, value in (
            (0, 0.0),
            (59, 6.0),
            (60, 2.0),
            (3_600, 5.0),
            (3_600, 11.0),
        )
    ]
    assert_rows(run(layers.stream_reading_dedup), [*deduped, ("A", at(days=1), 1.0)])


def test_integrity_report_treats_null_ids_as_unmatched(run):
    unmatched = [
        ("unknown_asset", None, 1),
        ("unknown_signal", None, 1),
        ("unknown_signal", "010", 1),
    ]
    duplicates = [("repeated_signal", "10", 1), ("repeated_measurement", "10", 1)]
    assert_rows(
        run(grid.grid_integrity_report),
        [*unmatched, *duplicates, ("asset_without_signal", "4", 1)],
    )


def test_signal_listing_preserves_duplicate_registrations(run):
    listing_df = run(grid.asset_signal_listing).select(
        "signal_gid", "description", "measurements", "first_ts", "last_ts"
    )
    measured_signals = [
        ("g1", "corner", 3, START, at(3_599)),
        ("g2", None, 3, START, at(3_599)),
    ]
    assert_rows(listing_df, [*measured_signals, ("g3", "", 0, None, None)])


def test_export_includes_column_for_signal_without_data(run):
    export_df = run(grid.series_export_csv, signal_ids=["10", "11", "12"])
    assert_rows(export_df, [(START, 1.5, None, None), (at(3_600), None, -4.0, None)])


def test_venn_regions_normalize_emails_and_skip_accounts_without_email(run):
    assert_rows(
        run(members.overlap_venn_regions), [("X+Y", 1, 3, 25.0), ("Y", 3, 3, 75.0)]
    )


def test_overlap_counts_user_in_each_zip_with_all_their_communities(run):
    assert_rows(
        run(members.overlap_by_zip),
        [("02", 1, 1, 1, 100.0), ("2", 2, 1, 1, 50.0), ("10", 1, 0, 0, 0.0)],
    )


def test_zip_ranking_breaks_ties_lexicographically(run):
    zips_df = run(members.member_overlap_report, top=2).filter("section = 'zip'")
    assert_rows(zips_df, [("zip", "2", 2, None, 1), ("zip", "02", 1, None, 2)])


def test_asset_on_corner_is_inside_zone_and_cell(run):
    restricted = [
        ("1", "restricted", 3, "A,B", 20.0),
        ("2", "restricted", 2, "A", None),
    ]
    other_assets = [("3", "clear", 0, "", None), ("4", "no_location", 0, "", None)]
    assert_rows(run(drones.drone_preflight_report), restricted + other_assets)


def test_request_metrics_derive_status_from_sequence_and_minute_from_timestamp(run):
    series = [
        (START, "GET", 200, 3),
        (START, "GET", 404, 1),
        (START, "POST", None, 1),
        (at(60), "PUT", 200, 1),
    ]
    durations = [(6.0, 3.0), (1.0, 1.0), (8.0, 8.0), (None, None)]
    shares = [0.75, 0.25, 1.0, 1.0]
    assert_rows(
        run(storage.request_duration).drop("path"),
        [row + stats for row, stats in zip(series, durations)],
    )
    assert_rows(
        run(storage.request_status_shares).drop("path"),
        [(*row, share) for row, share in zip(series, shares)],
    )


def test_streaming_metrics_use_ten_second_windows(run):
    reads = [
        (START, "GET", 200, 2, 2.0, 2.0),
        (at(10), "GET", 200, 1, 4.0, 4.0),
        (at(50), "GET", 404, 1, 1.0, 1.0),
    ]
    other_requests = [
        (START, "POST", None, 1, 8.0, 8.0),
        (at(60), "PUT", 200, 1, None, None),
    ]
    assert_rows(
        run(storage.request_metrics_stream).drop("path"), reads + other_requests
    )
