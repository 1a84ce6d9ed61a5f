import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, data_dir
from wattloom.llm.queries import similar_embeddings
from wattloom.llm.queries_sql import SIMILAR_EMBEDDINGS
from wattloom.llm.similar_vectors import (
    GridConfig,
    find_candidate_block_pairs,
    find_similar_vectors,
)


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ([], [])
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


@pytest.mark.parametrize("dimensions, noise", [(4, 0.1), (64, 0.23)])
def test_neighbour_counts_and_components_match_brute_force(spark, dimensions, noise):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(60, dimensions))[rng.integers(60, size=700)]
    vectors += noise * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(range(700), np.argwhere(adjacency).tolist())
    expected = [
        (row, int(adjacency[row].sum()) - 1, components[row], components[row] == row)
        for row in range(700)
    ]
    small_grid = GridConfig(sample_rows=100, block_rows=20, leaf_rows=4)
    assert_rows(
        find_similar_vectors(
            embeddings(spark, list(enumerate(vectors.tolist()))), grid=small_grid
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_invalid_vectors_have_no_matches_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    parallel_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e298]),
        (23, [1e-300, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *parallel_rows,
        (24, [-1.0, 0.0]),
        (25, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 24, 25, None]]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in parallel_rows]
    assert_rows(find_similar_vectors(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_similar_vectors(embeddings(spark, [])), [])


def test_prunes_distant_block_pairs(spark):
    lower_bound = col("id").cast("double")
    bounds_df = spark.range(40).select(
        col("id").alias("block"), array(lower_bound).alias("low")
    )
    pairs_df = find_candidate_block_pairs(
        bounds_df.withColumn("high", array(col("low")[0] + 0.75)), 40, epsilon=0.3
    )
    assert_rows(
        pairs_df,
        [
            (left, right)
            for left in range(40)
            for right in (left, left + 1)
            if right < 40
        ],
    )


def test_block_size_scales_with_row_count_up_to_memory_limit():
    rows_per_block = GridConfig().rows_per_block
    assert [
        num_rows / rows_per_block(num_rows, 64, cores=100)
        for num_rows in (100_000, 1_000_000)
    ] == [20, 20]
    assert [
        rows_per_block(10**9, dim, cores=100) * dim * 8 for dim in (64, 1_024)
    ] == [32 * 2**20] * 2
    assert rows_per_block(0, 10**8, cores=1) == 1


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        similar_embeddings(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        SIMILAR_EMBEDDINGS,
    )
