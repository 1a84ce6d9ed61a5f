from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, words_of
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_sources,
    permute,
    shard_counts,
)
from wattloom.llm.queries import cycling_weights, source_mix

SMALL_LAYOUT = MixConfig(block_words=16, shard_blocks=10)
WEIGHTS = {"big": 1, "mid": 2, "tiny": 5, None: 0.5}


def corpus():
    """Yield rows in which each word encodes its document id and position."""
    sources = ["big"] * 60 + ["mid"] * 20 + ["tiny", "unwanted"] + [None] * 8
    for doc_id, source in enumerate(sources):
        yield doc_id, "\n".join(
            f"{doc_id}:{position}" for position in range(doc_id * 7 % 45)
        ), "en", source


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(documents(spark, corpus()), WEIGHTS, SMALL_LAYOUT)


def test_redistributes_excess_from_capped_sources():
    shares = allocate_capped_shares(
        100, np.array([1.0, 1, 2, 4, 0]), np.array([1_000, 28, 0, 30, 50])
    )
    assert shares.tolist() == [42, 28, 0, 30, 0]
    assert allocate_capped_shares(100, np.ones(2), np.array([3, 6])).tolist() == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 4_097])
def test_each_key_produces_valid_permutation(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (7, 2**63)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 16 or (perm_a != perm_b).mean() > 0.7


def test_shards_are_full_and_meet_quotas_with_multinomial_variance():
    quotas = np.array([30_000, 15_000, 5_020, 3, 0])
    config = MixConfig(shard_blocks=100)
    offsets, counts = map(
        np.array, zip(*(shard_counts(shard, quotas, config) for shard in range(501)))
    )
    assert counts.sum(axis=1).tolist() == [100] * 500 + [23]
    assert np.array_equal(offsets + counts, counts.cumsum(axis=0)) and np.array_equal(
        counts.sum(axis=0), quotas
    )
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.25)


def test_blocks_are_full_and_sources_meet_targets_with_uniform_repetition(mixture):
    targets = dict(collect_sorted_rows(mixture.usage(), "source", "target"))
    blocks = mixture.blocks().orderBy("shard", "slot").collect()
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    for source, target in targets.items():
        source_blocks = [block for block in blocks if block.source == source]
        word_counts = Counter(
            word
            for block in source_blocks
            for part in block.parts
            for word in words_of(part.text)
        )
        repeats = [
            word_counts[word]
            for row in corpus()
            if row[3] == source
            for word in words_of(row[1])
        ]
        assert (
            sum(repeats)
            == word_counts.total()
            == sum(block.n_words for block in source_blocks)
            == round(target)
        )
        assert max(repeats) <= min(3, min(repeats) + 1)
        assert sum(block.n_words != 16 for block in source_blocks) <= 3
    assert targets["unwanted"] == 0 and targets["mid"] == pytest.approx(
        2 * targets["big"]
    )


def test_documents_blocks_and_usage_are_consistent(mixture):
    block_texts = collect_sorted_rows(mixture.blocks().select("parts.text"))
    block_word_counts = Counter(
        word for (parts,) in block_texts for word in words_of(" ".join(parts))
    )
    mixed_df = mixture.documents()
    assert mixed_df.columns == mixture.docs.columns
    assert (
        Counter(
            word
            for (text,) in collect_sorted_rows(mixed_df, "text")
            for word in words_of(text)
        )
        == block_word_counts
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert collect_sorted_rows(mixture.usage(), "doc_id", "taken") == [
        (row[0], words_per_doc[row[0]]) for row in corpus()
    ]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mixture):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "9")
    docs = documents(session, reversed(list(corpus())))
    assert collect_sorted_rows(
        mix_sources(docs, WEIGHTS, SMALL_LAYOUT).usage()
    ) == collect_sorted_rows(mixture.usage())
    reseeded_config = MixConfig(block_words=16, shard_blocks=10, seed=1)
    assert collect_sorted_rows(
        mix_sources(docs, WEIGHTS, reseeded_config).usage()
    ) != collect_sorted_rows(mixture.usage())


def test_single_source_of_edge_case_rows_is_sampled_exactly_once(spark):
    rows = edge_case_rows()
    mix = mix_sources(documents(spark, rows), cycling_weights)
    assert_rows(
        mix.usage().select("doc_id", "taken"),
        [(doc_id, len(words_of(text))) for doc_id, text in rows],
    )
    assert_rows(
        mix.documents().select("doc_id", "text"),
        [row for row in rows if words_of(row[1])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), cycling_weights)
    assert_rows(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
    assert_rows(mix.blocks(), [])


def test_query_assigns_source_weights_in_code_point_order(spark):
    mixed_df = source_mix(spark, data_dir("sf0.01"))
    sources = collect_sorted_rows(
        mixed_df.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    words_per_weight = sum(row[1] for row in sources) / sum(
        1 + i % 3 for i in range(len(sources))
    )
    for i, (_, source_size, target, size, sampled_words) in enumerate(sources):
        assert (
            source_size == size
            and target == pytest.approx(words_per_weight * (1 + i % 3))
            and sampled_words == round(target)
        )
