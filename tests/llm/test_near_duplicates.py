import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    reference_components,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows, data_dir, collect_sorted_rows
from wattloom.llm import near_duplicates
from wattloom.llm.minhash import MinHashConfig
from wattloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wattloom.llm.queries import near_duplicate_groups
from wattloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS


def reference_shingles(text):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows):
    doc_shingles = [
        (doc_id, reference_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    get_component = reference_components(dict(doc_shingles), edges).get
    return [
        (
            doc_id,
            len(reference_shingles(text)),
            get_component(doc_id),
            get_component(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.usefixtures("nothing_is_small")
def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    base_words = random_words("crowd", 120)
    chain_words = random_words("road", 400)
    boundary_words = random_words("tie", 44)
    cluster_texts = [
        apply_random_edits(base_words, seed % 6, seed) for seed in range(150)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    template_texts = [
        " ".join(base_words[:90] + random_words(seed, 22)) for seed in range(30)
    ]
    # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 of 40 is below it.
    boundary_texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts = cluster_texts + chain_texts + template_texts + boundary_texts + short_texts
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        *edge_case_rows(),
        (700, "one two three"),
        (700, "shared id"),
        (701, "shared id"),
    ]
    assert_rows(
        find_near_duplicates(documents(spark, rows), block_shingles=20_000),
        brute_force_near_duplicates(rows),
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    sizes = []
    original_screen = near_duplicates._screen

    def record_tile_sizes(tiles, minhash):
        sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_screen(tiles, minhash)

    monkeypatch.setattr(near_duplicates, "_screen", record_tile_sizes)
    return sizes


def test_large_cluster_uses_bounded_tiles_without_all_pairs_comparison(
    spark, tile_sizes
):
    base_words = random_words("crowd", 200)
    docs = documents(
        spark,
        [
            (doc_id, apply_random_edits(base_words, 1, doc_id))
            for doc_id in range(3_000)
        ],
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs, block_shingles=100_000)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert max(tile_sizes) < 250 and sum(tile_sizes) < 5 * 3_000


def test_finds_duplicates_among_shared_boilerplate_without_all_pairs_comparison(
    spark, tile_sizes
):
    passage = random_words("passage", 140)
    rows = [
        (doc_id, " ".join([*passage, *random_words(doc_id % 2_500, 60), str(doc_id)]))
        for doc_id in range(3_000)
    ]
    result_df = find_near_duplicates(documents(spark, rows), block_shingles=100_000)
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 2_500) for doc_id in range(3_000)],
    )
    assert sum(tile_sizes) < 5 * 3_000


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(1, 60))
    other_text = " ".join(random_words(2, 60))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, other_text),
        (8, None),
        (None, text),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in rows[2:]],
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 2, 100, 172])
def test_jaccard_estimate_corrects_for_random_collisions(bits, common):
    minhash = MinHashConfig(bits=bits)
    size = 3 if common == 2 else 200
    texts = [random_words((common, i), 2 * size - common + 4) for i in range(60)]
    left_signatures, right_signatures = (
        minhash.signatures(
            minhash.minima(
                *minhash.shingle_sets(
                    pa.array([" ".join(words[span]) for words in texts])
                )
            )
        )
        for span in (slice(size + 4), slice(-size - 4, None))
    )
    errors = minhash.estimate(left_signatures, right_signatures) - common / (
        2 * size - common
    )
    assert left_signatures.shape[1] * 64 == 256 * bits
    assert abs(errors.mean()) < 0.025 and np.std(errors) < 0.08


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        NEAR_DUPLICATE_GROUPS,
    )
