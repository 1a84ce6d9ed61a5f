import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_rows, data_dir, physical_plan, collect_sorted_rows
from wattloom.llm.queries import (
    BYTE_BPE_FILE,
    document_token_counts,
    read_corpus,
    tokenizer_path,
)
from wattloom.llm.token_counts import MergeRules, count_tokens

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\u0085  　.,!?'1éß漢🙂՘",
    "  ",
    "the",
    "A",
    "'s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rules():
    return MergeRules.load(tokenizer_path(BYTE_BPE_FILE))


def reference_token_counts(rows):
    texts = [text or "" for _, text in rows]
    encoded = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE)).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encoded)
    ]


def test_counts_match_tokenizers_library_on_edge_cases_and_random_texts(spark, rules):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 14)))
        for doc_id in range(5_000)
    ]
    rows += [*edge_case_rows(), (-1, "a" * 200_000)]
    counts_df = count_tokens(documents(spark, rows), rules)
    assert "Exchange" not in physical_plan(counts_df)
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"), reference_token_counts(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rules, rows):
    assert_rows(
        count_tokens(documents(spark, rows), rules).select("n_bytes", "n_tokens"),
        [(0, 0)] * len(rows),
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.load(tokenizer_path("word_bpe_49k.json"))


def test_query_flags_documents_over_token_limit(spark):
    expected = reference_token_counts(
        collect_sorted_rows(read_corpus(spark, data_dir("sf0.001")), "doc_id", "text")
    )
    assert_rows(
        document_token_counts(spark, data_dir("sf0.001")),
        [(*row, row[2] > 1_024) for row in expected],
    )
