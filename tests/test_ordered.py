"""Check that chunked operations match a sequential pass over each key, regardless of chunk boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tests.support import assert_rows, at, collect_sorted_rows
from wattloom.functions.time import time_bucket_index
from wattloom.operators.components import connected_components
from wattloom.operators.ordered import runs, with_global_row_number, with_previous_value
from wattloom.operators.skew import with_hot_key_chunks


@pytest.mark.parametrize("chunk_seconds", [1, 7, 10_000])
def test_runs_are_independent_of_chunk_size(spark, chunk_seconds):
    rng, points, expected = random.Random(5), [], []
    for key in "ab":
        bases = rng.choices([0.0, 10.0], k=40)
        values = [
            base + rng.randrange(3)
            for base in bases
            for _ in range(rng.choice([1, 2, 25]))
        ]
        series = [(at(second), value) for second, value in enumerate(values)]
        points += [(key, *point) for point in series]
        for state, run in groupby(series, lambda point: point[1] >= 10):
            run = list(run)
            peak_ts, peak = max(run, key=lambda point: point[1])
            next_ts = next((ts for ts, _ in series if ts > run[-1][0]), None)
            expected.append(
                (key, state, len(run), run[0][0], run[-1][0], next_ts, peak, peak_ts)
            )
    df = spark.createDataFrame(points, "key STRING, ts TIMESTAMP, value DOUBLE")
    runs_df = runs(
        df,
        "key",
        time_bucket_index("ts", chunk_seconds),
        col("value") >= 10,
        col("points") >= 3,
    )
    assert_rows(runs_df, [run for run in expected if run[2] >= 3])


def test_previous_value_is_forward_filled_across_all_null_chunks(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS key", "id", "if(id IN (4, 5, 7, 40), id, NULL) AS value"
    )
    chunk = when(col("key") == 0, floor(col("id") / 6))
    filled_df = with_previous_value(df, "key", "id", chunk, col("value"), "previous")
    expected = [
        (n, max((v for v in (4, 5, 7, 40) if v < n and v % 2 == n % 2), default=None))
        for n in range(60)
    ]
    assert_rows(filled_df.select("id", "previous"), expected)


def test_hot_key_is_split_evenly_despite_large_gaps_in_sort_column(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id * id * id * id AS seq"
    )
    by_chunk = with_hot_key_chunks(df, "key", "seq", "chunk").groupBy("chunk")
    *hot_chunks, unchunked = collect_sorted_rows(
        by_chunk.agg(F.count("*"), F.min("seq"), F.max("seq"))
    )
    assert unchunked[:2] == (None, 20_000)
    assert max(count for _, count, _, _ in hot_chunks) < 1_000
    assert all(
        earlier[3] < later[2] for earlier, later in zip(hot_chunks, hot_chunks[1:])
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(1000).selectExpr("id * 7 % 1000 AS n"), ["n"]
    )
    assert_rows(numbered_df, [(n, n + 1) for n in range(1000)])


@pytest.mark.parametrize("max_task_edges", [0, 50])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, max_task_edges
):
    chain = list(range(300))
    random.Random(2).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1500)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges_df = spark.createDataFrame(edges, "a LONG, b LONG")
    components = collect_sorted_rows(
        connected_components(edges_df, max_task_edges), "component", "node"
    )
    groups = sorted(
        [node for _, node in group]
        for _, group in groupby(components, lambda row: row[0])
    )
    assert groups == [list(range(300)), list(range(1000, 1500)), [2000, 2001]]
