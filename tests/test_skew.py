"""Test that a hot key holding a third of all rows is distributed across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, repeat, spark_partition_id

from tests.support import (
    START,
    assert_matches_sql,
    assert_rows,
    data_dir,
    physical_plan,
    collect_sorted_rows,
    table,
)
from wattloom.operators import raw_lines, skew
from wattloom.plans import (
    drones,
    drones_sql,
    grid,
    grid_sql,
    ingest,
    ingest_sql,
    layers_sql,
    members,
    members_sql,
    portioned,
    sensors,
    sensors_sql,
)
from wattloom.session import spread

LOOKUP_JOIN_PLANS = [
    (ingest.stream_range_alerts, ingest_sql.STREAM_RANGE_ALERTS),
    (portioned.silver_incremental_load, layers_sql.SILVER_INCREMENTAL_LOAD),
    (sensors.sensor_history, sensors_sql.SENSOR_HISTORY),
    (sensors.sensor_quality_indicator, sensors_sql.SENSOR_QUALITY_INDICATOR),
    (sensors.readings_range_as_of, sensors_sql.READINGS_RANGE_AS_OF),
    (sensors.sensor_spikes, sensors_sql.SENSOR_SPIKES),
    (grid.asset_power_voltage_align, grid_sql.ASSET_POWER_VOLTAGE_ALIGN),
    (grid.asset_daily_energy, grid_sql.ASSET_DAILY_ENERGY),
    (drones.drone_preflight_report, drones_sql.DRONE_PREFLIGHT_REPORT),
    (members.member_identity_groups, members_sql.MEMBER_IDENTITY_GROUPS),
    (members.member_near_matches, members_sql.MEMBER_NEAR_MATCHES),
]


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)


def skewed_rows(session) -> DataFrame:
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END"
    return session.range(9_000, numPartitions=32).selectExpr(
        f"{key_expr} AS key", "if(id % 3 = 0, 0, id) AS n"
    )


def names(session) -> DataFrame:
    return session.range(400).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "concat('name ', id) AS name"
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_duplicate_hot_key_rows_and_matches_plain_join(
    uncoalesced, nothing_is_small, how
):
    df = skewed_rows(uncoalesced)
    lookup_df = names(uncoalesced)
    joined_df = skew.join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.25
    assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize(
    "extra",
    ["array(map('a', n)) AS tags", "parse_json(string(n)) AS meta", "n AS `a.b`"],
)
def test_skew_joins_support_complex_types_and_dotted_column_names(
    uncoalesced, nothing_is_small, extra
):
    df = skewed_rows(uncoalesced).selectExpr("*", extra)
    lookup_df = names(uncoalesced)
    expected = collect_sorted_rows(df.join(lookup_df, "key").select("key", "n", "name"))
    salted_df = skew.join_lookup(df, lookup_df, ["key"])
    assert largest_partition_share(salted_df) < 0.25
    for joined_df in (salted_df, skew.join_in_tiles(df, lookup_df, ["key"])):
        assert joined_df.columns == [*df.columns, "name"]
        assert_rows(joined_df.select("key", "n", "name"), expected)


def test_join_without_hot_keys_skips_row_hashing(spark, nothing_is_small):
    df = spark.range(2_000).selectExpr("string(id) AS key", "id AS n")
    joined_df = skew.join_lookup(df, names(spark), ["key"], "left")
    assert "xxhash64" not in physical_plan(
        joined_df
    ) and "Broadcast" not in physical_plan(joined_df)
    assert_rows(joined_df, collect_sorted_rows(df.join(names(spark), "key", "left")))


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    df, small_df = skewed_rows(spark), names(spark)
    wide_df = small_df.withColumn("name", repeat("name", skew.BROADCAST_BYTES // 2_000))
    assert "BroadcastHashJoin" in physical_plan(skew.join_lookup(df, small_df, ["key"]))
    assert "Broadcast" not in physical_plan(skew.join_lookup(df, wide_df, ["key"]))


def test_non_hot_keys_are_not_chunked(spark):
    for count in (0, 1_000):
        df = spark.range(count).selectExpr("string(id) AS key", "id")
        assert (
            skew.with_hot_key_chunks(df, "key", "id", "chunk")
            .filter(isnotnull("chunk"))
            .isEmpty()
        )


@pytest.mark.parametrize(
    "plan, sql", LOOKUP_JOIN_PLANS, ids=[plan.__name__ for plan, _ in LOOKUP_JOIN_PLANS]
)
def test_plans_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, nothing_is_small, plan, sql
):
    assert_matches_sql(plan(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(uncoalesced):
    contents = {"large": "\n".join(map(str, range(1, 801))), "small": "1"}
    files_df = table(
        uncoalesced,
        "raw_files",
        [(name, START, content) for name, content in contents.items()],
    )
    lines_df = raw_lines.split_lines(files_df, max_task_bytes=100)
    assert largest_partition_share(lines_df) < 0.25
    assert collect_sorted_rows(lines_df, "line_number", "line") == [
        (n, str(n)) for n in (1, *range(1, 801))
    ]


def test_scan_at_default_parallelism_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df
