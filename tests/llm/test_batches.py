import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, sqrt, xxhash64

from tests.llm.corpus import reference_components, words_of
from tests.support import assert_rows
from wattloom.llm.arrays import union_sets
from wattloom.llm.batches import bounded_sample, map_groups
from wattloom.llm.words import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \t\n\x0b\x1c ", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [words_of(text, lower=True) for text in texts]
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * size for size in range(1, 42)
    ]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_sets_uses_smallest_member_as_root(edges):
    roots = union_sets(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_components(range(20), edges)


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        return {"group": batch["group"].take(bounds[:-1]), "size": np.diff(bounds)}

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = session.range(100).select(floor(sqrt("id")).alias("group"))
    assert_rows(
        map_groups(df, "group", compute_group_sizes, "group BIGINT, size BIGINT"),
        [(n, 2 * n + 1) for n in range(10)],
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(
            spark.range(5_000, numPartitions=partitions).select(
                xxhash64("id").alias("key")
            ),
            200,
            5_000,
        )
        for partitions in (1, 7)
    )
    assert sample_a == sample_b and 150 < len(sample_a) <= 200
    assert (
        len(
            bounded_sample(
                spark.range(5_000).select(lit(-(2**63)).alias("key")), 200, 5_000
            )
        )
        == 200
    )
