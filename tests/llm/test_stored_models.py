import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, edge_case_rows, random_words
from tests.support import assert_rows, collect_sorted_rows
from wattloom.llm.language import TrainingConfig, fit_languages, identify_languages
from wattloom.llm.likelihood import LookupConfig, score_texts
from wattloom.llm.stored_models import load_model, save_model
from wattloom.llm.suffix_tree import TreeConfig, fit_suffix_tree
from wattloom.llm.toxicity import rate_toxicity, score_toxicity

MODELS = {
    "language": (
        lambda docs: fit_languages(docs, TrainingConfig(steps=50)),
        identify_languages,
    ),
    "toxicity": (lambda docs: rate_toxicity(docs)[1], score_toxicity),
    "likelihood": (
        lambda docs: fit_suffix_tree(docs, TreeConfig(depth=1, min_count=2)),
        lambda docs, tree: score_texts(docs, tree, LookupConfig(requests_per_token=4)),
    ),
}


def sample(number):
    """Build a row in one of two synthetic languages, appending a synthetic toxic phrase to every fifth text."""
    alphabet = ["abc", "éжz"][number % 2]
    return (
        number,
        " ".join(random_words(number, 20, alphabet))
        + " shut up idiot" * (number % 5 == 0),
        alphabet,
    )


@pytest.mark.parametrize("fit, apply", MODELS.values(), ids=list(MODELS))
def test_saved_model_reloads_with_same_scores_and_cannot_be_overwritten(
    spark, store, fit, apply
):
    model = fit(documents(spark, map(sample, range(40))))
    save_model(spark, model, store)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, model, store)

    held_out_df = documents(spark, [*map(sample, range(100, 110)), *edge_case_rows()])
    expected = collect_sorted_rows(apply(held_out_df, model).select("doc_id", "score"))
    assert len({score for _, score in expected}) > 1
    assert_rows(
        apply(held_out_df, load_model(spark, type(model), store)).select(
            "doc_id", "score"
        ),
        expected,
    )
