import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.language import TrainingConfig, fit_languages, identify_languages
from wattloom.llm.queries import (
    document_languages,
    in_fold,
    train_language_model,
    read_corpus,
)

# Three synthetic languages; the first two share most of their alphabet.
ALPHABETS = {"aa": "abcdefg", "bb": "bcdefgh", "cc": "мнопрст"}
FOREIGN_SCRIPTS = [
    "абвгдежзиклмнопрстуя",
    "αβγδεζηθικλμνοπρστω",
    "漢字かなカナ語文日本中国人大小",
]


def sample(doc_id, num_words):
    language = random.Random(doc_id).choice(list(ALPHABETS))
    return (
        doc_id,
        " ".join(random_words(doc_id, num_words, ALPHABETS[language])),
        language,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, None, "aa"), (-2, "123", "dd"), (None, "abc", None)]
    return fit_languages(
        documents(
            spark,
            [
                *(sample(doc_id, 1 + doc_id % 3) for doc_id in range(4_000)),
                *invalid_rows,
            ],
        )
    )


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    held_out_df = documents(
        spark, [sample(doc_id, 1 + doc_id % 3) for doc_id in range(10_000, 13_000)]
    )
    predictions_df = identify_languages(held_out_df, model).select(
        expr("lang = lang_pred"), "score", "rejected"
    )
    correct, score, rejected = map(np.array, zip(*collect_sorted_rows(predictions_df)))
    assert abs(score.mean() - correct.mean()) < 0.02
    assert (
        correct[~rejected].mean() > 0.975 > correct.mean()
        and 0.01 < rejected.mean() < 0.3
    )


def test_identify_languages_handles_edge_case_texts(spark, model):
    long_text = "abba " * 5_000 + "мор " * 20_000
    rows = [*edge_case_rows(), (1, long_text), (2, "МОР СОН")]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, rows), model),
        "text",
        "lang_pred",
        "score",
        "rejected",
    )
    assert len(predictions) == len(rows)
    for text, language, score, rejected in predictions:
        if not any(char.isalpha() for char in text or ""):
            assert (language, score, rejected) == ("und", 0, True)
        else:
            assert (
                language in (["cc"] if text in (long_text, "МОР СОН") else ALPHABETS)
                and 0 < score <= 1
            )


def test_rejects_text_in_unseen_script(spark, model):
    unseen_script_df = documents(
        spark,
        [
            (doc_id, " ".join(random_words(doc_id, 80, "漢字かなカナ語文")))
            for doc_id in range(5)
        ],
    )
    assert collect_sorted_rows(
        identify_languages(unseen_script_df, model).select("rejected").distinct()
    ) == [(True,)]


def test_handles_empty_and_single_example_training_sets(spark):
    docs = documents(spark, [(1, "some words", "en")])
    for train_df, expected in (
        (documents(spark, []), ("und", True)),
        (docs, ("en", False)),
    ):
        model = fit_languages(train_df, TrainingConfig(steps=5))
        assert_rows(
            identify_languages(docs, model).select("lang_pred", "rejected"), [expected]
        )
    assert_rows(identify_languages(documents(spark, []), model), [])


def test_rejection_is_robust_to_label_noise(spark):
    docs = read_corpus(spark, data_dir("sf0.01"))
    foreign_rows = [
        (doc_id, " ".join(random_words(doc_id, 200, alphabet)))
        for doc_id, alphabet in enumerate(FOREIGN_SCRIPTS)
    ]
    for train_df in (
        docs,
        docs.withColumn(
            "lang", when(col("doc_id") % 20 == 0, "fr").otherwise(col("lang"))
        ),
    ):
        model = fit_languages(train_df)
        assert identify_languages(docs, model).filter("rejected").count() < 20
        assert (
            identify_languages(documents(spark, foreign_rows), model)
            .filter("NOT rejected")
            .collect()
            == []
        )


def test_held_out_rows_do_not_leak_into_training(spark):
    docs = read_corpus(spark, data_dir("sf0.001"))
    corrupted_df = docs.withColumns(
        {
            name: when(in_fold(4, 2), "zz").otherwise(col(name))
            for name in ("lang", "text")
        }
    )
    assert np.array_equal(
        train_language_model(docs).embeddings,
        train_language_model(corrupted_df.repartition(2)).embeddings,
    )


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(
        collect_sorted_rows(read_corpus(spark, data_dir("sf0.01")), "doc_id", "lang")
    )
    predictions = collect_sorted_rows(document_languages(spark, data_dir("sf0.01")))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, *_ in predictions
                if held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row[-1] for row in predictions]) < 0.01
