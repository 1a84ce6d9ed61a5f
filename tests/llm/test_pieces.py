import math
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from wattloom.llm.queries import (
    PIECE_MODEL_FILE,
    read_corpus,
    sampled_pieces,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, text[end:])
            )


def test_edge_case_texts_round_trip_with_decode_pieces_and_sentencepiece(
    spark, model, library
):
    rows = edge_case_rows()
    encoded_df = encode_pieces(documents(spark, rows), model)
    assert_rows(
        decode_pieces(encoded_df.drop("text"), model).select("doc_id", "text"), rows
    )
    for text, ids, count, lossless in collect_sorted_rows(
        encoded_df, "text", "piece_ids", "n_pieces", "lossless"
    ):
        assert lossless and count == len(ids or [])
        assert (None if ids is None else library.decode(ids)) == text


def test_sampled_segmentations_match_exact_distribution(spark, model, library):
    alpha, num_samples = 0.2, 20_000
    paths = enumerate_segmentations(library, "▁then▁a")
    weights = {
        path: math.exp(alpha * model.log_probs[list(path)].sum()) for path in paths
    }
    docs = documents(
        spark, [(doc_id, "then a") for doc_id in range(num_samples)], clashing=False
    )
    observed = Counter(
        tuple(ids)
        for (ids,) in collect_sorted_rows(
            encode_pieces(docs, model, alpha=alpha), "piece_ids"
        )
    )
    assert observed.keys() <= weights.keys() and len(observed) > 20
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 4.5 * math.sqrt(expected) + 1


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark, model):
    rows = [(doc_id, " ".join(random_words(doc_id % 2, 80))) for doc_id in range(6)]

    def sample_piece_ids(rows, seed=0):
        return dict(
            collect_sorted_rows(
                encode_pieces(documents(spark, rows), model, seed=seed),
                "doc_id",
                "piece_ids",
            )
        )

    baseline = sample_piece_ids(rows)
    assert sample_piece_ids(rows[:1:-1]).items() <= baseline.items()
    assert (
        baseline[0] != baseline[2] and baseline[0] != sample_piece_ids(rows, seed=1)[0]
    )


def test_decode_skips_control_and_invalid_ids(spark, model, library):
    ids = [1, *library.encode("so it goes"), None, -7, 10**6, 2]
    df = spark.createDataFrame(
        [(ids,), (None,), ([],)], "piece_ids ARRAY<INT>"
    ).coalesce(1)
    assert_rows(
        decode_pieces(df, model).select("text"), [("so it goes",), (None,), ("",)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, model, rows):
    assert_rows(
        encode_pieces(documents(spark, rows), model).select("doc_id", "piece_ids"), rows
    )


def test_query_output_decodes_with_sentencepiece(spark, library):
    encoded = collect_sorted_rows(
        sampled_pieces(spark, data_dir("sf0.001")), "doc_id", "piece_ids"
    )
    decoded = [(doc_id, library.decode(ids)) for doc_id, ids in encoded]
    assert decoded == collect_sorted_rows(
        read_corpus(spark, data_dir("sf0.001")), "doc_id", "text"
    )
