import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, random_words
from tests.support import assert_rows, physical_plan, collect_sorted_rows
from wattloom.llm.fingerprints import (
    compare_texts,
    parse_phrases,
    with_fingerprint,
    with_similarity,
)

TEXT = " ".join(random_words("shared", 800))


def levels(texts, row=0):
    return [
        hashes[rows == row].tolist()
        for hashes, rows in parse_phrases(pa.array(texts, pa.string()))
        if row in rows
    ]


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1_000])
def test_substring_interior_phrases_are_offset_invariant(offset):
    embedded = (
        " ".join(random_words("before", 300))[:offset]
        + TEXT
        + " ".join(random_words("after", offset))
    )
    for standalone_phrases, embedded_phrases in zip(levels([TEXT]), levels([embedded])):
        interior = " ".join(map(str, standalone_phrases[8:-8]))
        assert interior in " ".join(map(str, embedded_phrases))


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é", max_size=60), min_size=1, max_size=5))
def test_text_parses_to_single_root_independent_of_other_rows(texts):
    for row, text in enumerate(texts):
        parsed = levels(texts, row)
        assert parsed == levels([text])
        assert len(parsed) <= 12 and (not text or len(parsed[-1]) == 1)


def test_fingerprints_match_iff_texts_match(spark):
    fingerprinted_df = with_fingerprint(
        documents(
            spark, [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS), (50, TEXT * 100)]
        )
    )
    assert "Exchange" not in physical_plan(fingerprinted_df)
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted_rows(
            fingerprinted_df, "text", "fingerprint"
        )
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert (
        dict(pairs)[""] == ""
        and max(len(fingerprint) for _, fingerprint in pairs) == 8 * 128
    )


def test_similarity_approximates_phrase_jaccard_index(spark):
    unrelated = " ".join(random_words("other", 800))
    variants = [
        unrelated[:offset] + TEXT[offset:] for offset in (0, 500, 1_500, 3_000)
    ] + [TEXT[:2_000] + unrelated[2_000:], unrelated]
    rows = [(doc_id, TEXT, variant) for doc_id, variant in enumerate(variants)] + [
        (8, None, ""),
        (9, None, TEXT),
    ]
    compared_df = compare_texts(documents(spark, rows), {"other": "lang"})
    actual = collect_sorted_rows(
        with_similarity(compared_df, "fingerprint", "other_fingerprint"),
        "doc_id",
        "near_other",
        "likeness",
    )
    phrases = [set(sum(levels([variant])[2:], [])) for variant in variants]
    jaccard = [
        len(phrases[0] & hashes) / len(phrases[0] | hashes) for hashes in phrases
    ]
    assert (
        [row[1] for row in actual]
        == [row[2] for row in actual]
        == pytest.approx([*jaccard, 1, 0], abs=0.12)
    )
    assert actual[0][1] == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fingerprint_handles_empty_input_and_null_text(spark, rows):
    assert_rows(
        with_fingerprint(documents(spark, rows)).select("fingerprint"),
        [("",)] * len(rows),
    )
