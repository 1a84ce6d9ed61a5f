"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions (LFs) vote on every document. A label model estimates their accuracies and
correlations from the votes across the corpus, and converts each vote pattern into a probability. A logistic regression
on term and LF features is then trained on those soft labels and produces the scores.

Ground-truth labels are optional. They are used to mine additional lexicons, and replace the soft labels of their rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    from_json,
    getbit,
    lit,
    xxhash64,
)

from wattloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from wattloom.llm.batches import bounded_sample
from wattloom.llm.label_model import LabelModel, fit_label_model
from wattloom.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    with_mined_lexicons,
    with_votes,
)
from wattloom.session import materialize


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Training settings for a toxicity model.

    Up to ``max_terms`` terms that are at least ``min_ratio`` times as frequent in toxic texts are mined from at most
    ``max_labelled`` labeled documents. The classifier is trained on at most ``max_rows`` documents, labeled or not.
    The label model uses vote counts from all documents.
    """

    panel: LabelingFunctionSet = ENGLISH_LABELING_FUNCTIONS
    max_labelled: int = 10_000
    max_terms: int = 2_000
    min_ratio: float = 6.0
    max_rows: int = 50_000
    steps: int = 300
    shrinkage: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their label model, and the classifier's bias, per-LF weights and per-term weights."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    bias: float
    voter_weights: np.ndarray
    term_weights: np.ndarray


def rate_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    config: WeakSupervisionConfig = WeakSupervisionConfig(),
) -> tuple[DataFrame, ToxicityModel]:
    """Fit a model on a corpus and optional ``labels (doc_id, toxic)``, then score the corpus.

    Returns each row's ``doc_id``, ``score`` and ``predicted``, along with the fitted model. A score depends only on the
    full text and the model, and ``predicted`` is 1 for scores of at least 0.5. A null or empty text scores the same as
    one on which no labeling function fires.

    Labels other than 0 or 1 are ignored, and conflicting labels resolve to 1. Duplicate rows and rows with a null id
    each produce an output row, empty input returns no rows, and other columns are ignored.
    """
    if labels is None:
        labels = docs.sparkSession.range(0).select(
            col("id").alias("doc_id"), lit(0).alias("toxic")
        )
    valid = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    labels = materialize(valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    texts = docs.select(col("doc_id").cast("long"), "text")

    lfs = _extend_labeling_functions(texts, labels, config)
    features = materialize(
        with_votes(texts, lfs)
        .withColumn("key", xxhash64("doc_id", "text"))
        .drop("text")
    )
    model = _fit_model(features.join(labels, "doc_id", "left"), lfs, config)
    return _with_score(features, model).select("doc_id", "score", "predicted"), model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``votes``, ``terms``, ``score`` and ``predicted`` columns, without a shuffle."""
    return _with_score(with_votes(docs, model.panel), model)


def _extend_labeling_functions(
    texts: DataFrame, labels: DataFrame, config: WeakSupervisionConfig
) -> LabelingFunctionSet:
    label_sample = bounded_sample(
        labels.withColumn("key", xxhash64("doc_id")),
        config.max_labelled,
        labels.count(),
    )
    if not len(label_sample):
        return config.panel
    examples = texts.join(
        broadcast(texts.sparkSession.createDataFrame(label_sample.combine_chunks())),
        "doc_id",
    )
    return with_mined_lexicons(
        config.panel, examples, config.max_terms, config.min_ratio
    )


def _fit_model(
    features: DataFrame, lfs: LabelingFunctionSet, config: WeakSupervisionConfig
) -> ToxicityModel:
    num_lfs = len(lfs.names)
    patterns = (
        features.groupBy("votes", "toxic")
        .count()
        .toArrow()
        .sort_by("toxic")
        .sort_by("votes")
    )
    votes = _build_vote_matrix(patterns, num_lfs)
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        votes, counts, _extract_labels(patterns), guesses=votes[:, 0]
    )

    sample = bounded_sample(features.drop("doc_id"), config.max_rows, int(counts.sum()))
    votes = _build_vote_matrix(sample, num_lfs)
    labels = _extract_labels(sample)
    terms = sample["terms"].combine_chunks()
    targets = np.where(np.isnan(labels), label_model.posterior(votes), labels)
    vote_rows, vote_columns = np.nonzero(np.column_stack([np.ones(len(sample)), votes]))
    rows = np.concatenate(
        [
            vote_rows,
            offsets_to_row_indices(
                lengths_to_offsets(terms.value_lengths().to_numpy())
            ),
        ]
    )
    columns = np.concatenate([vote_columns, 1 + num_lfs + terms.flatten().to_numpy()])
    weights = _fit_logistic_regression(
        rows, columns, 1 + num_lfs + len(lfs.terms), targets, config
    )
    return ToxicityModel(
        lfs,
        label_model,
        float(weights[0]),
        weights[1 : 1 + num_lfs],
        weights[1 + num_lfs :],
    )


def _build_vote_matrix(table: pa.Table, num_lfs: int) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(num_lfs) & 1


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).to_numpy()


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    num_features: int,
    targets: np.ndarray,
    config: WeakSupervisionConfig,
) -> np.ndarray:
    """Minimize the L2-regularized cross-entropy against soft ``targets`` with Adagrad.

    The features are a sparse binary matrix with ones at ``(rows, columns)``.
    """
    weights = np.zeros(num_features)
    squared_grad_sum = np.full(num_features, 1e-9)
    for _ in range(config.steps):
        logits = np.bincount(rows, weights[columns], len(targets))
        errors = 0.5 + 0.5 * np.tanh(logits / 2) - targets
        gradient = (
            np.bincount(columns, errors[rows], num_features)
            + config.shrinkage * weights
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
    return weights


def _with_score(features: DataFrame, model: ToxicityModel) -> DataFrame:
    def add_term_weight(acc: Column, term_id: Column) -> Column:
        return (
            acc
            + from_json(lit(str(model.term_weights.tolist())), "ARRAY<DOUBLE>")[term_id]
        )

    logit = aggregate("terms", lit(model.bias), add_term_weight)
    for lf_index, weight in enumerate(model.voter_weights.tolist()):
        logit += getbit("votes", lit(lf_index)) * weight
    scored = features.withColumn("score", 1 / (1 + exp(-logit)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
