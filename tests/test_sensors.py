import json
import random

import pytest

from tests.support import START, assert_rows, at, readings, table
from wattloom.jobs.sensor_lists import SensorRegistry, SensorVersions
from wattloom.models import sensor_faults
from wattloom.operators import sensor_health, sensors
from wattloom.operators.readings import (
    interpolate_gaps,
    minute_means,
    filter_valid_readings,
    evaluate_allowed_lateness,
)

NAN = float("nan")


def test_silver_keeps_zero_and_large_values_and_drops_negative_or_missing(spark):
    rows = [("s", START, value) for value in (0.0, -1.0, NAN, None, 1000.0)] + [
        (None, START, 1.0),
        ("s", None, 1.0),
    ]
    assert_rows(
        filter_valid_readings(readings(spark, rows)).select("value"),
        [(0.0,), (1000.0,)],
    )


def test_sensor_list_load_is_order_independent_and_idempotent(spark, store):
    # The last two documents are intentionally malformed.
    sensor_lists = [
        (
            1,
            START,
            '{"a": {"unit": "C", "range": [1, 2]}, "b": {"range": null, "lat": "north", "unit": "%"}}',
        ),
        (
            3,
            at(5),
            '{"a": {"unit": "K"}, "a": {"unit": "F", "range": [-5, 5.5]}, "c": 7}',
        ),
        (2, at(5), '{"a": {"unit": "X"}}'),
        (4, at(9), '{"a": {"unit": "Y"}} trailing'),
        (5, at(9), '{"a": {"un'),
    ]
    registry = SensorRegistry(spark, store)
    for batch in (sensor_lists[1:4], sensor_lists):
        registry.load(table(spark, "sensor_lists", batch))
    assert_rows(
        registry.sensors().select(
            "sensor_id", "unit", "range_min", "range_max", "list_id"
        ),
        [
            ("a", "F", -5.0, 5.5, 3),
            ("b", "%", 0.0, 100.0, 1),
            ("c", None, 0.0, 100.0, 3),
        ],
    )
    assert_rows(registry.raw.read(), sensor_lists)
    assert_rows(registry.quarantine.read(), sensor_lists[3:])


@pytest.mark.parametrize("slot_seconds", [5, 600])
def test_readings_are_validated_against_range_as_of_event_time(spark, slot_seconds):
    rng = random.Random(8)
    versions = [
        (at(rng.randrange(10, 90)), n, rng.choice("ab"), rng.randrange(4))
        for n in range(40)
    ]
    rows = [
        (rng.choice("abc"), at(rng.randrange(120)), float(rng.randrange(10)))
        for _ in range(400)
    ]
    expected = []
    for sensor, ts, value in rows:
        if published_versions := [
            version for version in versions if version[2] == sensor and version[0] <= ts
        ]:
            _, list_id, _, low = max(published_versions)
            if not low <= value <= low + 5:
                expected.append((sensor, ts, value, float(low), low + 5.0, list_id))
    sensor_lists = [
        (n, ts, json.dumps({sensor: {"range": [low, low + 5]}}))
        for ts, n, sensor, low in versions
    ]
    entries_df = sensors.parse_list_entries(table(spark, "sensor_lists", sensor_lists))
    assert_rows(
        sensors.find_out_of_range_as_of(
            readings(spark, rows), entries_df, slot_seconds
        ),
        expected,
    )


def test_quality_treats_nan_as_missing_and_nulls_as_equal(spark):
    values = [NAN, NAN, None, None, -1.0, 5.0, 5.0, 11.0]
    sensors_df = sensors.get_current_sensors(
        table(spark, "sensor_lists", [(1, START, '{"s": {"range": [0, 10]}}')])
    )
    bronze_df = readings(
        spark, [*(("s", START, value) for value in values), (None, None, 11.0)]
    )
    assert_rows(
        sensors.compute_quality_metrics(bronze_df, sensors_df),
        [
            ("s", START, 8, 4, 1, 2, 3, 3 / 8, 8 / 3600),
            (None, None, 1, 0, 0, 0, 0, 0.0, 1 / 3600),
        ],
    )


def test_outage_must_exceed_threshold_and_can_be_ongoing(spark):
    rows = [("a", at(second), 1.0) for second in (0, 60, 120.5)] + [
        ("b", at(60), 1.0),
        ("c", at(60.5), 1.0),
    ]
    outages_df = sensor_health.detect_outages(readings(spark, rows))
    assert_rows(outages_df, [("a", at(60), at(120.5), 60.5), ("b", at(60), None, 60.5)])


def test_spikes_are_detected_with_large_offset_but_not_with_zero_variance_baseline(
    spark,
):
    offset = 1e9
    amplitudes = {"a": 1, "flat": 0}
    baselines = [
        (name, at(30 * n), offset + amplitude * (-1) ** n)
        for name, amplitude in amplitudes.items()
        for n in range(20)
    ]
    candidates = [
        (name, at(600), offset + delta)
        for name in ("a", "flat")
        for delta in (4, 5, -6)
    ]
    spikes_df = sensor_health.detect_spikes(readings(spark, baselines + candidates))
    assert_rows(spikes_df.select("sensor_id", "score"), [("a", 5.0), ("a", -6.0)])


def test_gaps_up_to_five_minutes_are_interpolated(spark):
    gold_df = minute_means(
        readings(
            spark, [("s", at(minutes=minute), float(minute)) for minute in (0, 6, 13)]
        )
    )
    assert_rows(
        interpolate_gaps(gold_df),
        [("s", at(minutes=m), float(m), 0 < m < 6) for m in (*range(7), 13)],
    )


def test_stuck_run_ignores_duplicates_and_time_gaps_but_ends_on_value_change(spark):
    stuck_rows = [("s", at(hours=n), 5.0) for n in range(45)]
    runs_df = sensor_health.detect_stuck_runs(
        readings(spark, [*stuck_rows, *stuck_rows, ("s", at(hours=25), 6.0)])
    )
    assert_rows(runs_df, [("s", START, at(hours=25), 5.0, 26)])


def test_higher_allowed_lateness_includes_more_late_readings(spark):
    rows = [
        ("s", START, value, "f", at(minutes=minute))
        for value, minute in [(1.0, 4), (3.0, 6), (8.0, 30)]
    ]
    bronze_df = table(
        spark, "sensor_readings", [*rows, ("t", START, 9.0, "f", at(minutes=30))]
    )
    assert_rows(
        evaluate_allowed_lateness(bronze_df, [0, 2, 26]),
        [(0, 2, 2, 1, 1.5, 3.0), (2, 3, 1, 1, 1.0, 2.0), (26, 4, 0, 0, 0.0, 0.0)],
    )


def test_fault_model_detects_each_fault_type_in_unseen_sensors(spark):
    rng = random.Random(4)
    faults = {
        "level": lambda n, ts, value: (ts, value + 30, ts),
        "spike": lambda n, ts, value: (ts, 999.0 if n == 50 else value, ts),
        "stuck": lambda n, ts, value: (ts, 20.0 if 30 < n < 130 else value, ts),
        "missing": lambda n, ts, value: (ts, None if n % 3 == 0 else value, ts),
        "silence": lambda n, ts, value: (None if 40 < n < 120 else ts, value, ts),
        "clock": lambda n, ts, value: (ts, value, at(days=400)),
    }

    def generate_readings(sensor, level=20, fault=lambda n, ts, value: (ts, value, ts)):
        samples = [
            fault(n, at(20 * n), round(rng.gauss(level, 1), 1)) for n in range(180)
        ]
        return [(sensor, ts, value, "f", loaded_at) for ts, value, loaded_at in samples]

    def build_features(rows):
        sensor_types = {
            row[0]: {"type": "humidity" if "damp" in row[0] else "temperature"}
            for row in rows
        }
        sensors_df = sensors.get_current_sensors(
            table(spark, "sensor_lists", [(1, START, json.dumps(sensor_types))])
        )
        return sensor_faults.compute_hourly_features(
            table(spark, "sensor_readings", rows), sensors_df
        )

    def generate_healthy_readings(prefix):
        return [
            row
            for n in range(8)
            for row in generate_readings(f"{prefix}{n}")
            + generate_readings(f"{prefix}-damp{n}", level=50)
        ]

    baselines = sensor_faults.fit_baselines(
        build_features(
            generate_healthy_readings("seen")
            + generate_readings("noisy", fault=faults["spike"])
        )
    )
    unseen_rows = generate_healthy_readings("new") + [
        row
        for name, fault in faults.items()
        for row in generate_readings(name, fault=fault)
    ]
    flagged_df = sensor_faults.score(build_features(unseen_rows), baselines).filter(
        "likely_fault"
    )
    assert_rows(
        flagged_df.select("sensor_id", "symptom"), [(name, name) for name in faults]
    )


def test_late_sensor_list_renumbers_or_invalidates_versions(spark, store):
    def publish(*updates):
        sensor_lists = [
            (list_id, at(second), json.dumps({"s": {"unit": unit}}))
            for list_id, second, unit in updates
        ]
        registry.load(table(spark, "sensor_lists", sensor_lists))
        versions.follow(registry)
        return versions.read().select(
            "version", "valid_from", "valid_to", "unit", "list_id"
        )

    registry = SensorRegistry(spark, store)
    versions = SensorVersions(spark, store)
    assert_rows(
        publish((1, 1, None), (2, 2, "C"), (3, 3, "C"), (4, 4, None)),
        [
            (1, at(1), at(2), None, 1),
            (2, at(2), at(4), "C", 2),
            (3, at(4), None, None, 4),
        ],
    )
    assert_rows(
        publish((0, 0, None), (5, 2, None), (6, 3, None), (2, 2, "C")),
        [(1, START, None, None, 0)],
    )
