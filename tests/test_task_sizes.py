"""Task size stays bounded as the input grows, regardless of the session's shuffle partition count."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    spark_partition_id,
    substring,
)

from tests.support import (
    START,
    assert_rows,
    at,
    corrupt_parquet_files,
    physical_plan,
    collect_sorted_rows,
    table,
)
from wattloom.functions.time import add_seconds, instant
from wattloom.jobs import retention
from wattloom.jobs.layers import Silver
from wattloom.operators import ordered, sensor_health, skew, thresholds


def make_sensor_series(spark, num_sensors: int, num_seconds: int) -> DataFrame:
    """Build one reading per sensor per second in a single partition, alternating 0 and 1 every 25 seconds."""
    second = floor(col("id") / num_sensors)
    return spark.range(num_sensors * num_seconds, numPartitions=1).select(
        format_string("s%02d", col("id") % num_sensors).alias("sensor_id"),
        add_seconds(instant(START), second).alias("ts"),
        (floor(second / 25) % 2).cast("double").alias("value"),
        format_string("f%04d.json", floor(second / 10)).alias("file_name"),
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def ordered_points(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames passed to run detection, with the target task size set to about 500 rows."""
    captured_dfs = []

    def spy_runs(points_df, *args, **kwargs):
        captured_dfs.append(points_df)
        return ordered.runs(points_df, *args, **kwargs)

    monkeypatch.setattr(skew, "WINDOW_BYTES", 500 * 27)
    for module in (sensor_health, thresholds):
        monkeypatch.setattr(module, "runs", spy_runs)
    return captured_dfs


@pytest.mark.parametrize("sensors, seconds", [(1, 5_000), (35, 2_000)])
def test_stuck_run_detection_bounds_task_size(spark, ordered_points, sensors, seconds):
    runs_df = sensor_health.detect_stuck_runs(
        make_sensor_series(spark, sensors, seconds)
    )
    assert max_partition_rows(*ordered_points) < 1_500
    assert physical_plan(runs_df).count("hashpartitioning(") == 2
    expected_runs = [
        (at(start), at(start + 24), float(start // 25 % 2), 25)
        for start in range(0, seconds, 25)
    ]
    assert_rows(
        runs_df,
        [
            (f"s{sensor:02d}", *run)
            for sensor in range(sensors)
            for run in expected_runs
        ],
    )


def test_episode_detection_bounds_task_size(spark, ordered_points):
    measurements_df = make_sensor_series(spark, 1, 10_000).selectExpr(
        "sensor_id AS signal_id", "ts", "1 - value AS value"
    )
    episodes_df = thresholds.detect_episodes(measurements_df, 0.5, chunk_seconds=60)
    assert max_partition_rows(*ordered_points) < 1_500
    assert_rows(
        episodes_df,
        [
            ("s00", at(start), at(start + 25), 25, 1.0, at(start))
            for start in range(0, 10_000, 50)
        ],
    )


def read_keys_per_file(folder: str) -> list[list[tuple]]:
    """Return the ``(sensor_id, ts)`` keys of each Parquet file in write order."""
    tables = (
        pq.ParquetFile(path).read(["sensor_id", "ts"])
        for path in Path(folder).rglob("*.parquet")
    )
    return [list(zip(*arrow_table.to_pydict().values())) for arrow_table in tables]


@pytest.mark.parametrize("sensors, clock_stopped", [(2, False), (1, True)])
def test_sorting_high_volume_hour_bounds_task_size(
    spark, store, monkeypatch, sensors, clock_stopped
):
    monkeypatch.setattr(skew, "SORT_BYTES", 1_000 * 53)
    df = make_sensor_series(spark, sensors, 3_000)
    silver = Silver(spark, store).rows
    df = df.withColumn("ts", instant(START)) if clock_stopped else df
    silver.append(df)
    keys_per_file = read_keys_per_file(silver.path)
    assert len(keys_per_file) == 3 * sensors
    assert all(len(keys) < 1_500 and keys == sorted(keys) for keys in keys_per_file)
    assert_rows(silver.read(), collect_sorted_rows(df))


def test_writes_one_file_per_low_volume_hour(spark, store):
    silver = Silver(spark, store).rows
    silver.append(make_sensor_series(spark, 2, 7_200).repartition(4))
    assert [len(keys) for keys in read_keys_per_file(silver.path)] == [7_200, 7_200]


@pytest.mark.parametrize("one_file", [False, True])
def test_sized_lookup_join_bounds_task_size_above_broadcast_threshold(
    spark, monkeypatch, one_file
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "SORT_BYTES", 500 * 45)
    df = make_sensor_series(spark, 1, 12_000)
    df = df.withColumn("file_name", substring("file_name", 1, 1)) if one_file else df
    joined_df = skew.join_lookup(
        df, df.select("file_name").distinct(), ["file_name"], sized=True
    )
    assert max_partition_rows(joined_df) < 1_000
    assert_rows(joined_df.select(*df.columns), collect_sorted_rows(df))


def test_upkeep_bounds_task_size_and_looks_up_only_files_loaded_after_interruption(
    spark, store, monkeypatch
):
    lookup_files = []

    def spy_join_lookup(df, files_df, *args, **kwargs):
        lookup_files.extend(collect_sorted_rows(files_df, "file_name"))
        return skew.join_lookup(df, files_df, *args, **kwargs)

    monkeypatch.setattr(retention, "join_lookup", spy_join_lookup)
    monkeypatch.setattr(skew, "SORT_BYTES", 1_000 * 61)
    df = make_sensor_series(spark, 2, 4_000)
    job = retention.Retention(spark, store)
    late_df = make_sensor_series(spark, 1, 5).withColumn("file_name", lit("late.json"))
    is_expired = col("ts") < instant(at(3_000))
    job.silver.load(df)
    job.archive.append(df.filter(is_expired).withColumn("moved_at", instant(at(3_000))))
    job.silver.load(late_df)
    job.upkeep(0, START)
    assert lookup_files == [("late.json",)]
    assert max(map(len, read_keys_per_file(job.archive.path))) < 1_500
    assert_rows(
        job.silver.readings(),
        collect_sorted_rows(df.filter(~is_expired).union(late_df)),
    )
    assert_rows(
        job.archived().drop("moved_at"), collect_sorted_rows(df.filter(is_expired))
    )


def test_initial_load_and_upkeep_size_tasks_without_rescanning_readings(
    spark, store, monkeypatch
):
    monkeypatch.setattr(skew, "SORT_BYTES", 1_000 * 53)
    job = retention.Retention(spark, store)
    with patch.object(skew, "_size_bytes", wraps=skew._size_bytes) as spy_size_bytes:
        job.silver.load(make_sensor_series(spark, 2, 2_000))
        assert len(job.silver.readings().inputFiles()) == 4
        job.upkeep(0, at(1_000))
    assert not [
        call
        for call in spy_size_bytes.call_args_list
        if "sensor_id" in call.args[0].columns
    ]
    assert len(job.silver.readings().inputFiles()) == 2
    assert len(job.archived().inputFiles()) == 3


def test_upkeep_splits_edge_case_readings_at_cutoff_without_rereading_archive(
    spark, store, monkeypatch
):
    expired = [
        ("s", START, 1.0, "a"),
        ("s", START, 1.0, "a"),
        ("", at(60, microseconds=-1), 0.0, "b"),
    ]
    retained = [
        ("s", at(60), 2.0, "a"),
        ("s", at(60), 2.0, "a"),
        ("s", at(hours=5), 3.0, "b"),
    ]
    invalid = [
        (None, START, 1.0, "a"),
        ("s", None, 1.0, "a"),
        ("s", START, None, "c"),
        ("s", START, 1.0, None),
    ]
    job = retention.Retention(spark, store)
    original_append = job.archive.append

    def append_and_corrupt(*args, **kwargs):
        original_append(*args, **kwargs)
        assert_rows(job.archived().drop("moved_at"), expired)
        corrupt_parquet_files(job.archive.path, "batch=*")

    monkeypatch.setattr(job.archive, "append", append_and_corrupt)
    for rows in ([], [*expired, *retained, *invalid], expired):
        job.silver.load(
            table(spark, "sensor_readings", [(*row, START) for row in rows])
        )
        job.upkeep(1, at(120))
    assert_rows(job.silver.readings(), retained)
    assert_rows(job.log.read(), [(at(120), 3)])
