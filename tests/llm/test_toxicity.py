import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.label_model import fit_label_model
from wattloom.llm.queries import read_corpus, toxicity_scores
from wattloom.llm.toxicity import WeakSupervisionConfig, rate_toxicity, score_toxicity
from wattloom.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    with_votes,
)


def corpus(insults):
    """Yield synthetic ``(doc_id, text)`` rows in which every fifth text contains three of the insults."""
    for doc_id in range(300):
        words = random_words(doc_id, 60) + random.Random(doc_id).sample(
            insults, 3 * (doc_id % 5 == 0)
        )
        random.Random(doc_id).shuffle(words)
        yield doc_id, " ".join(words)


def test_label_model_estimates_precisions_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.3
    vote_rates = np.array([[0.05, 0.1, 0.1, 0.05, 0.3], [0.8, 0.7, 0.9, 0.6, 0.6]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    # Add two noisy copies of the least accurate labeling function.
    votes = np.column_stack(
        [votes, votes[:, 4:] ^ (rng.random((len(y_true), 2)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns[:, :4].mean(axis=1)
    )

    assert model.precisions() == pytest.approx(
        [y_true[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.06
    )
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[0, 4]) < 0.05
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > 0.94
        > np.mean((votes.mean(axis=1) > 0.5) == y_true)
    )


def test_labeling_functions_match_whole_words_stems_phrases_and_patterns(spark):
    # The abusive texts are synthetic test data.
    texts = [
        "a foolproof scrap",
        "“IDIOTS”, shut up",
        "calm " * 5_000 + "fool.",
        "what the f**k!!!",
        None,
    ]
    expected = [
        set(),
        {"any_hit", "two_hits", "recurring", "dense", "insults", "dismissals"},
        {"any_hit", "insults"},
        {"masked_word", "exclaiming"},
        set(),
    ]
    actual = collect_sorted_rows(
        with_votes(documents(spark, enumerate(texts)), ENGLISH_LABELING_FUNCTIONS),
        "doc_id",
        "votes",
    )
    assert [
        {
            name
            for bit, name in enumerate(ENGLISH_LABELING_FUNCTIONS.names)
            if votes >> bit & 1
        }
        for _, votes in actual
    ] == expected


def test_detects_toxic_texts_without_labels(spark):
    scores_df, _ = rate_toxicity(
        documents(
            spark, corpus(["idiot", "vermin", "shut up", "crap", "jerk", "go die"])
        )
    )
    assert_rows(
        scores_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
    )


def test_learns_insults_in_unknown_language_and_scores_edge_case_rows(spark):
    rows = [
        *corpus([f"zwörg{suffix}" for suffix in random_words("endings", 200)]),
        *edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id BIGINT, label INT").coalesce(1)
    )
    docs_df = documents(spark, rows)
    scores_df, model = rate_toxicity(
        docs_df,
        labels.withColumn("toxic", labels.label),
        WeakSupervisionConfig(LabelingFunctionSet({}, {})),
    )

    assert_rows(
        scores_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id in range(0, 300, 5))) for doc_id, _ in rows],
    )
    assert all(0 < score < 1 for (score,) in collect_sorted_rows(scores_df, "score"))
    assert_rows(
        score_toxicity(docs_df, model).select(*scores_df.columns),
        collect_sorted_rows(scores_df),
    )


def test_empty_input_returns_no_scores(spark):
    assert_rows(rate_toxicity(documents(spark, []))[0], [])


def test_query_has_high_recall_and_precision_on_held_out_labels(spark):
    labels = dict(
        collect_sorted_rows(
            read_corpus(spark, data_dir("sf0.1"), "labels"), "doc_id", "toxic"
        )
    )
    actual = collect_sorted_rows(toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in actual
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels]
    ).T
    # About 5% of the texts labeled toxic contain no abusive word, which limits recall.
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.95
