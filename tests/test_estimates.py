"""Test that sketch-based estimates stay within their stated error bounds of the exact results."""

from math import ceil

import pytest
from pyspark.sql.functions import col

from tests.support import data_dir, collect_sorted_rows, run_sql
from wattloom.operators import load_stats, overlap
from wattloom.plans.members import overlap_pairs_approx
from wattloom.plans.members_sql import MEMBER_OVERLAP_REPORT
from wattloom.plans.sensors import active_sensors_approx, load_delay_quantiles
from wattloom.plans.sensors_sql import EXACT_ACTIVE_SENSORS, SORTED_LOAD_DELAYS
from wattloom.plans.storage import request_latency_quantiles
from wattloom.plans.storage_sql import SORTED_DURATIONS


def zip_with_exact_results(spark, plan, sql):
    return zip(
        collect_sorted_rows(plan(spark, data_dir("sf0.01"))),
        collect_sorted_rows(run_sql(data_dir("sf0.01"), sql)),
        strict=True,
    )


def assert_quantiles(estimates, sorted_values):
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
        low, high = (
            sorted_values[ceil((quantile + rank_error) * len(sorted_values)) - 1]
            for rank_error in (-0.005, 0.005)
        )
        assert low <= estimate <= high


def test_load_delay_quantiles(spark):
    for (hour, count, *estimates, max_delay), (
        exact_hour,
        delays,
    ) in zip_with_exact_results(spark, load_delay_quantiles, SORTED_LOAD_DELAYS):
        assert (hour, count, max_delay) == (exact_hour, len(delays), delays[-1])
        assert_quantiles(estimates, delays)


def test_request_latency_quantiles(spark):
    for row, (*key, durations) in zip_with_exact_results(
        spark, request_latency_quantiles, SORTED_DURATIONS
    ):
        assert row[:5] == (
            *key,
            len(durations),
            pytest.approx(sum(durations) / len(durations)),
        )
        assert_quantiles(row[5:], durations)


def test_active_sensors(spark):
    for estimate, exact in zip_with_exact_results(
        spark, active_sensors_approx, EXACT_ACTIVE_SENSORS
    ):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=0.05, abs=2))


def test_minute_sketches_merge_accurately_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS sensor_id", "timestamp_seconds(id % 3599) AS ts"
    )
    hourly_df = load_stats.estimate_active_sensors(
        load_stats.activity_sketches(readings_df)
    ).filter(col("grain") == "hour")
    assert collect_sorted_rows(hourly_df, "readings", "sensors") == [
        (600_000, pytest.approx(200_000, rel=0.05))
    ]


def test_overlap_estimates_are_exact_for_small_communities(spark):
    exact_sql = f"SELECT label, users, percent FROM ({MEMBER_OVERLAP_REPORT}) WHERE section = 'pair'"
    for (a, b, intersection_size, _, percent), expected in zip_with_exact_results(
        spark, overlap_pairs_approx, exact_sql
    ):
        assert (f"{a}+{b}", intersection_size, pytest.approx(percent)) == expected


def test_overlap_estimates_are_within_tolerance_for_communities_exceeding_sketch_size(
    spark,
):
    id_ranges = {"a": (0, 400_000), "b": (300_000, 700_000), "c": (800_000, 800_010)}
    a_df, b_df, c_df = (
        spark.range(*bounds).selectExpr(f"'{name}' AS community", "string(id) AS email")
        for name, bounds in id_ranges.items()
    )
    estimates = collect_sorted_rows(
        overlap.estimate_overlap(overlap.user_sketches(a_df.union(b_df).union(c_df)))
    )
    for row, exact in zip(
        estimates, [(100_000, 700_000), (0, 400_010), (0, 400_010)], strict=True
    ):
        assert row[2:4] == pytest.approx(exact, abs=0.03 * exact[1])


@pytest.mark.parametrize("sensors", [3_000, 10_000, 20_000, 60_000])
def test_duplicates_across_partitions_do_not_change_active_sensor_estimate(
    spark, sensors
):
    def estimate(num_copies, num_partitions):
        ids_df = spark.range(num_copies * sensors, numPartitions=num_partitions)
        silver_df = ids_df.selectExpr(
            f"string(id % {sensors}) AS sensor_id", "timestamp_seconds(0) AS ts"
        )
        return collect_sorted_rows(
            load_stats.estimate_active_sensors(load_stats.activity_sketches(silver_df)),
            "sensors",
        )[0][0]

    assert (
        estimate(1, 1)
        == estimate(2, 2)
        == estimate(3, 7)
        == pytest.approx(sensors, rel=0.05)
    )
