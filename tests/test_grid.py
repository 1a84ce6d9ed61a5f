import json
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    START,
    assert_rows,
    at,
    corrupt_parquet_files,
    data_dir,
    physical_plan,
    collect_sorted_rows,
    table,
)
from wattloom.cli import main
from wattloom.jobs.charts import ZoomLevels
from wattloom.jobs.grid_dumps import GridStore
from wattloom.operators import grid, series, thresholds
from wattloom.plans.grid import (
    asset_signal_listing,
    series_chart_thinning,
    signal_clipped_thresholds,
    signal_measurement_range,
)
from wattloom.sources.datasets import read_table
from wattloom.sources.tables import read_published


def measurements(spark, rows):
    return table(spark, "signal_measurements", rows)


def build_signal_register(spark, units: dict[str, str]):
    signals = [
        (signal_id, signal_id, None, "1", unit) for signal_id, unit in units.items()
    ]
    return grid.build_signal_lookup(table(spark, "grid_signals", signals))


def sample_rows(spark):
    return collect_sorted_rows(
        series.filter_valid_measurements(
            read_table(spark, data_dir("sf0.01"), "signal_measurements")
        )
    )


def reference_sigma_clip(rows):
    by_signal = defaultdict(list)
    for signal, _, value in rows:
        by_signal[signal].append(value)
    for signal, values in by_signal.items():
        inliers, iterations = np.array(values), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        mean = float(inliers.mean())
        stddev = float(inliers.std())
        yield signal, len(inliers), len(values) - len(
            inliers
        ), iterations, mean, mean + 3 * stddev


def test_import_quarantines_invalid_rows_with_reason_and_is_idempotent(
    spark, store, tmp_path
):
    assets = [
        {"AssetID": "1", "Latitude": "47,5", "Longitude": "8.5"},
        {"AssetID": "01"},
        {"AssetID": "2"},
    ]
    signals = [("a", "7", "9"), ("b", "7", "1"), ("c", "7", "2"), ("d", "x", "1")]
    (tmp_path / "assets").write_text(json.dumps(assets, indent=2))
    (tmp_path / "signals").write_text(
        json.dumps(
            [dict(zip(["SignalGId", "SignalId", "AssetId"], s)) for s in signals]
        )
    )
    measurement_rows = [("7", START, None), ("7", None, 1.0), ("07", START, 1.0)]
    measurements(spark, measurement_rows).write.parquet(str(tmp_path / "measurements"))
    dump_args = [
        f"--{name}={tmp_path / name}" for name in ("assets", "signals", "measurements")
    ]
    for output in ("first", "second"):
        main(
            [
                "import-grid",
                *dump_args,
                "--store",
                store,
                "--output",
                str(tmp_path / output),
            ]
        )

    assert_rows(
        spark.read.parquet(str(tmp_path / "second")),
        [(1, None, 8.5, None, 1, 1), (2, None, None, None, 0, 0)],
    )
    reasons = {
        "assets": ["bad_id"],
        "signals": ["bad_id", "repeated_id", "unknown_asset"],
        "measurements": ["no_time", "unknown_signal"],
    }
    for name, expected in reasons.items():
        assert collect_sorted_rows(
            read_published(spark, f"{store}/quarantined_{name}"), "reason"
        ) == list(zip(expected))


def test_range_query_pushes_down_filters_and_sorts_by_time(spark):
    october_df = signal_measurement_range(spark, data_dir("sf0.01"))
    pushed_filters = next(
        line
        for line in physical_plan(october_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(signal_id", "GreaterThanOrEqual(ts", "LessThan(ts")
    )
    timestamps = october_df.toArrow()["ts"].to_pylist()
    assert timestamps and timestamps == sorted(timestamps)


def test_adjacent_open_ended_ranges_do_not_overlap(spark):
    df = measurements(
        spark,
        [("s", at(-1), None), ("s", START, 1.0), ("s", None, 2.0), ("t", START, 3.0)],
    )
    assert_rows(series.filter_measurements(df, ["s"], end=START), [("s", at(-1), None)])
    assert_rows(series.filter_measurements(df, ["s"], start=START), [("s", START, 1.0)])


def test_chart_uses_finest_zoom_level_within_max_points_and_prunes_partitions(
    spark, store
):
    levels = ZoomLevels(spark, store)
    rows = [("s", at(minutes=minute), float(minute)) for minute in (-1, 0, 20, 70, 130)]
    levels.rebuild(
        measurements(spark, [*rows, ("t", START, 1.0), ("s", START, float("nan"))])
    )

    def query_chart(max_points):
        return levels.window(at(minutes=10), at(minutes=120), max_points, ["s"])

    assert collect_sorted_rows(query_chart(8), "bucket_seconds", "mean_value") == [
        (900, 0.0),
        (900, 20.0),
        (900, 70.0),
    ]
    assert collect_sorted_rows(query_chart(7), "bucket_seconds", "mean_value") == [
        (3600, 10.0),
        (3600, 70.0),
    ]
    partition_filters = next(
        line
        for line in physical_plan(query_chart(7)).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "= 3600" in partition_filters and ">= 202401" in partition_filters


def test_outliers_are_strictly_above_threshold(spark):
    df = measurements(spark, [("s", at(days=4), 50.0), ("s", START, 20.0)])
    assert_rows(thresholds.outliers(df, 20), [("s", "05-01-2024", 50.0, 30.0)])
    assert thresholds.outliers(df).count() == 2


@pytest.mark.parametrize("threshold", [-1, 101, 2.5, True, "3"])
def test_rejects_non_integer_or_out_of_range_thresholds(spark, threshold):
    with pytest.raises(ValueError):
        thresholds.outliers(measurements(spark, []), threshold)


def test_threshold_sweep_includes_signals_entirely_out_of_range(spark):
    signals = {"low": [-5.0, 0.0], "high": [1e300], "edges": [1.0, 1.5, 100.0]}
    expected = []
    for signal, values in signals.items():
        for threshold in range(101):
            errors = [value - threshold for value in values if value > threshold]
            mean_error = fmean(errors) if errors else None
            expected.append(
                (signal, threshold, len(errors), len(errors) / len(values), mean_error)
            )
    rows = [
        (signal, START, value) for signal, values in signals.items() for value in values
    ]
    assert_rows(thresholds.sweep_thresholds(measurements(spark, rows)), expected)


def test_episode_spans_data_gaps_and_ends_at_first_point_of_normal_run(spark):
    values = [
        (0, 81.0),
        (0, 5.0),
        (10, 90.0),
        (11, 90.0),
        (30, 1.0),
        (31, 80.0),
        (50, 85.0),
    ]
    episodes_df = thresholds.detect_episodes(
        measurements(spark, [("s", at(hours=hour), value) for hour, value in values]),
        80,
    )
    assert_rows(
        episodes_df,
        [
            ("s", START, at(hours=30), 3, 90.0, at(hours=10)),
            ("s", at(hours=50), None, 1, 85.0, at(hours=50)),
        ],
    )


def test_sigma_clipping_matches_reference_on_sample_data(spark):
    assert_rows(
        signal_clipped_thresholds(spark, data_dir("sf0.01")),
        list(reference_sigma_clip(sample_rows(spark))),
    )


def test_sigma_clipping_matches_reference_on_constant_heavy_tailed_and_offset_signals(
    spark,
):
    noise = np.random.default_rng(6).uniform(0, 2, 300).round(1).tolist()
    signals = {
        "flat": [0.1] * 7,
        "tails": [*noise, 30.0, -400.0, 9e3],
        "offset": [1e7 + value for value in noise],
    }
    rows = [
        (signal, START, value) for signal, values in signals.items() for value in values
    ]
    result_df = thresholds.compute_sigma_clipped_thresholds(measurements(spark, rows))
    assert_rows(result_df, list(reference_sigma_clip(rows)))


def test_sigma_clipping_retains_signal_when_moments_overflow(spark):
    rows = [("huge", START, value) for value in (1e308, 1e308, -1e308, 1.5e308)] + [
        ("flat", START, 2.0)
    ]
    result_df = thresholds.compute_sigma_clipped_thresholds(measurements(spark, rows))
    assert collect_sorted_rows(
        result_df, "signal_id", "kept", "discarded", "rounds"
    ) == [("flat", 1, 0, 0), ("huge", 4, 0, 0)]


def test_downsampling_splits_hot_signal_day_and_matches_sequential_reference(spark):
    rng = np.random.default_rng(0)
    seconds = np.arange(43_200)
    values = 6 * np.sin(seconds / 3_000) + rng.normal(
        0, np.where(seconds < 25_000, 0.3, 3)
    )
    points_df = measurements(
        spark,
        [
            ("hot", at(2 * second), value)
            for second, value in enumerate(values.tolist())
        ],
    )
    partition_sizes_df = (
        series.partition_downsampling_candidates(points_df, 4.0).groupBy("lane").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < len(values) / 10

    segment_starts, low, high = [], np.inf, -np.inf
    for index, value in enumerate(values):
        low, high = min(low, value), max(high, value)
        if not segment_starts or high - low > 4:
            segment_starts.append(index)
            low = high = value
    endpoints = {
        *segment_starts,
        *(start - 1 for start in [*segment_starts[1:], len(values)]),
    }
    assert_rows(
        series.downsample_for_chart(points_df),
        [("hot", at(2 * index), float(values[index])) for index in endpoints],
    )


@pytest.mark.parametrize("rows_per_batch", [7, 10_000])
def test_downsampled_days_stay_within_tolerance_and_point_budget(spark, rows_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    raw_by_day = defaultdict(lambda: defaultdict(list))
    sampled_by_day = defaultdict(list)
    for signal, ts, value in sample_rows(spark):
        raw_by_day[signal, ts.date()][ts.timestamp()].append(value)
    for signal, ts, value in collect_sorted_rows(
        series_chart_thinning(session, data_dir("sf0.01"))
    ):
        sampled_by_day[signal, ts.date()].append((ts.timestamp(), value))

    assert sampled_by_day.keys() == raw_by_day.keys()
    for signal_day, points in raw_by_day.items():
        times, values = list(points), [fmean(values) for values in points.values()]
        sampled_times, sampled_values = zip(*sampled_by_day[signal_day])
        assert len(set(sampled_times)) == len(sampled_times) and (
            sampled_times[0],
            sampled_times[-1],
        ) == (times[0], times[-1])
        assert sampled_values == pytest.approx(
            [fmean(points[ts]) for ts in sampled_times]
        )
        assert (
            np.abs(np.interp(times, sampled_times, sampled_values) - values).max() <= 4
        )
        anchors = values[:1]
        for value in values:
            if abs(value - anchors[-1]) > 2:
                anchors.append(value)
        assert len(sampled_times) <= 2 * len(anchors)


def test_asof_join_looks_back_fifteen_minutes_and_breaks_ties_by_highest_voltage(spark):
    voltage = [("u", at(-1), 10.0), ("v", at(-1), 11.0)]
    power = [("p", at(second), 1.0) for second in (-2, -1, 899, 899, 899.5)]
    signals_df = build_signal_register(spark, {"p": "kW", "u": "kV", "v": "kV"})
    aligned_df = grid.align_power_voltage(
        measurements(spark, voltage + power), signals_df
    )
    assert [row[-1] for row in collect_sorted_rows(aligned_df)] == [
        None,
        11.0,
        11.0,
        11.0,
        None,
    ]


def test_asof_join_matches_brute_force_with_skewed_timestamps(spark):
    rng = random.Random(7)
    seconds = [
        *(rng.randrange(20_000) for _ in range(200)),
        *[7_200, 7_201, 15_000] * 40,
    ]
    rows = [
        (rng.choice("ppppuv"), at(second), float(rng.randrange(50)))
        for second in seconds
    ]
    rows += [("p", at(7_300), 1.0), ("p", at(-9_000), 1.0)] * 40

    def get_latest_voltage(ts):
        recent = [
            (kv_ts, kv)
            for name, kv_ts, kv in rows
            if name != "p" and 0 <= (ts - kv_ts).total_seconds() <= 900
        ]
        return max(recent, default=(None, None))

    signals_df = build_signal_register(spark, {"p": "kW", "u": "kV", "v": "kV"})
    aligned_df = grid.align_power_voltage(
        measurements(spark, rows), signals_df, chunk_seconds=600
    )
    assert_rows(
        aligned_df,
        [
            ("1", name, ts, kw, *get_latest_voltage(ts))
            for name, ts, kw in rows
            if name == "p"
        ],
    )


def test_daily_energy_assigns_segments_to_start_day_and_skips_long_gaps(spark):
    power = [
        ("p", at(minutes=minute), kw)
        for minute, kw in [(-10, 2.0), (-10, 4.0), (20, 5.0), (51, 100.0)]
    ]
    energy_df = grid.compute_daily_energy(
        measurements(spark, power), build_signal_register(spark, {"p": "kW"})
    )
    assert_rows(energy_df, [("1", at(-1).date(), 2.0, 0.5, 1)])


def test_constant_signal_has_null_correlation_despite_rounding_error(spark):
    rows = [("a", at(hours=hour), 1.0 * hour) for hour in range(12)]
    rows += [("b", at(hours=hour), 0.1) for hour in range(12) for _ in range(hour + 1)]
    pairs_df = grid.correlate_signal_pairs(
        measurements(spark, rows), build_signal_register(spark, {"a": "kW", "b": "kV"})
    )
    assert_rows(pairs_df, [("1", "a", "b", 12, None)])


def test_lookups_prune_unrelated_measurement_partitions(spark, store):
    assets = [(asset_id, None, None, f"asset {asset_id}") for asset_id in "123"]
    signals = [
        ("g1", "10", "a", "1", "kW"),
        ("g2", "11", "b", "1", None),
        ("g3", "20", "c", "2", "kV"),
    ]
    measurement_rows = [
        ("10", at(5), 2.0),
        ("10", START, None),
        ("10", at(days=31), 3.0),
        ("20", START, 4.0),
    ]
    grid_store = GridStore(spark, store)
    january = {"start": START, "end": at(days=31)}
    grid_store.replace(
        table(spark, "grid_assets", assets),
        table(spark, "grid_signals", signals),
        measurements(spark, measurement_rows),
    )
    group_by_signal = dict(
        collect_sorted_rows(grid_store.signals().select("signal_id", grid_store.group))
    )
    corrupt_parquet_files(store, f"signal_group={group_by_signal[20]}")
    corrupt_parquet_files(store, "month=202402")

    matched_rows = [
        (1, "asset 1", 10, "a", "kW", *point) for point in ((START, None), (at(5), 2.0))
    ]
    unmatched_rows = [
        (1, "asset 1", 11, "b", None, None, None),
        (3, "asset 3", *[None] * 5),
    ]
    assert_rows(
        grid_store.lookup(asset_ids=[1, 3], **january), matched_rows + unmatched_rows
    )
    assert_rows(grid_store.lookup(signal_ids=[10], **january), matched_rows)
    assert [row.value for row in grid_store.measurements(10, **january).collect()] == [
        None,
        2.0,
    ]


def test_asset_listing_pushes_signal_filter_down_to_measurement_scan(spark):
    listing_df = asset_signal_listing(spark, data_dir("sf0.001"), asset_ids=["7000"])
    assert_rows(
        listing_df,
        collect_sorted_rows(
            asset_signal_listing(spark, data_dir("sf0.001")).filter("asset_id = '7000'")
        ),
    )
    pushed_filters = [
        line
        for line in physical_plan(listing_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert any("GreaterThanOrEqual(signal_id" in line for line in pushed_filters)
