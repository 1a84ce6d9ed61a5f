"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017), with calibrated rejection.

Subwords are the 2- to 4-byte n-grams of lower-cased words, including word boundaries. Each is hashed to an embedding.
A text is represented by the mean of its embeddings, from which a linear softmax classifier predicts the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    map_from_arrays,
    xxhash64,
)

from wattloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    row_sums,
    unpack_binary,
)
from wattloom.llm.batches import Columns, with_arrow_columns, bounded_sample
from wattloom.llm.words import is_letter, sliding_int_view

UNDETERMINED = "und"
MAX_LANGUAGES = 500
_BUCKET_BITS = 17
# Padding bucket for positions where no subword starts. Its embedding stays zero.
_NO_SUBWORD = 0
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_CALIBRATION_STRIDE = 5
_BATCH_ROWS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the language classifier.

    At most ``max_rows`` labelled rows are used, split evenly across languages. Each contributes ``subwords_per_row``
    subwords, evenly spaced over its text, so the examples take at most 4 * max_rows * subwords_per_row bytes. A fifth
    are held out to calibrate the scores and to find the threshold below which the error rate exceeds ``max_error``.
    """

    max_rows: int = 10_000
    subwords_per_row: int = 256
    dimensions: int = 16
    steps: int = 1_000
    learning_rate: float = 1.0
    max_error: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings by bucket, softmax weights by language, and the calibrated temperature and rejection threshold."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5


def fit_languages(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. Rows with no label or no letters are skipped, even if none remain."""
    labelled_df = docs.filter(col("lang").isNotNull())
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    subwords, label_names = _sample_training_examples(
        labelled_df.filter(_has_letter("text")), lang_counts, config
    )
    languages, labels = np.unique(label_names, return_inverse=True)

    sort_order = np.argsort(labels, kind="stable")
    rank_in_language = (
        np.arange(len(labels))
        - lengths_to_offsets(np.bincount(labels))[labels[sort_order]]
    )
    is_holdout = np.zeros(len(labels), bool)
    is_holdout[sort_order] = (rank_in_language + 1) % _CALIBRATION_STRIDE == 0

    embeddings, weights = _train_sgd(
        subwords[~is_holdout], labels[~is_holdout], len(languages), config
    )
    if not is_holdout.any():
        return LanguageModel(tuple(languages), embeddings, weights)
    logits = (
        np.array(
            [embeddings[row].mean(axis=0) for row in subwords[is_holdout]], np.float64
        )
        @ weights
    )
    temperature = _calibrate_temperature(logits, labels[is_holdout])
    threshold = _select_rejection_threshold(
        _softmax(logits / temperature), labels[is_holdout], config.max_error
    )
    return LanguageModel(tuple(languages), embeddings, weights, temperature, threshold)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, scoring each full text independently.

    A text is rejected unless its score exceeds the model's threshold. If a text is null or has no letters, or the model
    had no training examples, the result is ``und`` with score 0 and is rejected. Ties are broken by language name.
    Duplicate rows are kept, empty input gives empty output, and columns pass through unless an output shares their name.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> Columns:
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            is_valid = has_letter.to_numpy(False)
            probabilities = _softmax(_compute_logits(model, texts) / model.temperature)[
                is_valid
            ]
            predictions[is_valid], scores[is_valid] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return {
            "lang_pred": languages[predictions],
            "score": scores,
            "rejected": scores <= model.threshold,
        }

    return with_arrow_columns(
        docs,
        predict_batch,
        "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
        text,
        _has_letter(text),
    )


def _has_letter(text: str) -> Column:
    return coalesce(col(text).rlike(r"\p{L}"), lit(False))


def _hash_subwords(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte position for each subword length, and the row offsets of the texts."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()).fill_null(""), "", " "
    )
    data, offsets = unpack_binary(padded)
    letter_mask = np.append(is_letter(data), [False, False])
    four_grams = sliding_int_view(data * letter_mask[:-2], np.uint32).copy()
    within_word = {
        2: letter_mask[:-2] | letter_mask[1:-1],
        3: letter_mask[1:-1],
        4: letter_mask[1:-1] & letter_mask[2:],
    }

    def hash_ngrams(length: int) -> np.ndarray:
        hashes = (four_grams & np.uint32(256**length - 1)) * np.uint32(
            _HASH_MULTIPLIERS[length]
        )
        return ((hashes >> 32 - _BUCKET_BITS) + 1) * within_word[length]

    return map(hash_ngrams, within_word), offsets


def _compute_logits(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    # Project onto the span of the softmax weights: with few languages, this leaves fewer dimensions to average.
    basis, weights = np.linalg.qr(model.weights)
    projected_embeddings = basis.T @ model.embeddings.T
    sums = np.zeros((len(projected_embeddings), len(texts)))
    counts = np.zeros(len(texts))
    buckets_by_length, offsets = _hash_subwords(texts)
    for buckets in buckets_by_length:
        counts += row_sums(buckets != _NO_SUBWORD, offsets, np.int32)
        indices = buckets.astype(np.intp)
        sums += [
            row_sums(component.take(indices), offsets)
            for component in projected_embeddings
        ]
    return (sums / np.maximum(counts, 1)).T @ weights


def _sample_training_examples(
    docs: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    num_subwords = config.subwords_per_row
    if not lang_counts:
        return np.zeros((0, num_subwords), np.uint32), np.array([], object)

    def sample_subwords(texts: pa.Array) -> Columns:
        buckets_by_length, offsets = _hash_subwords(texts)
        buckets = np.column_stack(list(buckets_by_length)).ravel()
        subword_positions = np.flatnonzero(buckets)
        offsets = np.searchsorted(subword_positions, len(_HASH_MULTIPLIERS) * offsets)
        indices = (
            offsets[:-1, None]
            + np.diff(offsets)[:, None] * np.arange(num_subwords) // num_subwords
        )
        return {
            "subwords": to_binary_array(
                buckets[subword_positions[indices]],
                num_subwords * np.arange(len(offsets)),
            )
        }

    scaled_counts = map_from_arrays(
        lit(list(lang_counts)),
        lit([float(n * len(lang_counts)) for n in lang_counts.values()]),
    )
    examples = bounded_sample(
        docs.select("lang", "text", xxhash64("doc_id", "text", "lang").alias("key")),
        config.max_rows,
        element_at(scaled_counts, col("lang")),
        lambda df: with_arrow_columns(
            df, sample_subwords, "subwords BINARY", "text"
        ).drop("text"),
    )
    subwords, _ = unpack_binary(examples["subwords"].combine_chunks(), np.uint32)
    return subwords.reshape(-1, num_subwords), examples["lang"].to_numpy()


def _train_sgd(
    subwords: np.ndarray, labels: np.ndarray, num_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy with SGD. Embeddings are zero-initialised, so unseen subwords contribute no signal."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.dimensions, 2**_BUCKET_BITS + 1), np.float32)
    weights = rng.standard_normal((config.dimensions, num_classes), np.float32)
    num_subwords = subwords.shape[1]
    for step in range(config.steps if len(labels) else 0):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        buckets = subwords[batch_indices].astype(np.intp)
        mean_embeddings = embeddings.take(buckets, axis=1).mean(axis=2)
        errors = _softmax(mean_embeddings.T @ weights)
        errors[np.arange(_BATCH_ROWS), labels[batch_indices]] -= 1
        for component, gradient in zip(embeddings, weights @ errors.T):
            np.subtract.at(
                component,
                buckets.ravel(),
                np.repeat(learning_rate / num_subwords * gradient, num_subwords),
            )
        weights -= learning_rate / _BATCH_ROWS * mean_embeddings @ errors
    return embeddings.T, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature at which the mean score best matches the Laplace-smoothed accuracy."""
    accuracy = (np.sum(logits.argmax(axis=1) == labels) + 1) / (len(labels) + 2)
    candidates = np.geomspace(0.05, 20, 241).tolist()
    return min(
        candidates,
        key=lambda candidate: abs(
            _softmax(logits / candidate).max(axis=1).mean() - accuracy
        ),
    )


def _select_rejection_threshold(
    probabilities: np.ndarray, labels: np.ndarray, max_error: float
) -> float:
    """Return the lowest-cost threshold, at least 0.5, where an error costs 1 and a rejection ``max_error`` (Chow, 1970).

    Unlike a precision target, this does not reject everything when a few labels are wrong.
    """
    scores = probabilities.max(axis=1)
    sort_order = np.argsort(-scores, kind="stable")
    cost_savings = np.append(
        0, np.cumsum(max_error - (probabilities.argmax(axis=1) != labels)[sort_order])
    )
    # Only reject the remaining rows if that lowers the cost by more than two standard deviations.
    stddev = np.sqrt(np.arange(len(sort_order), -1, -1) * max_error * (1 - max_error))
    num_accepted = np.argmax(cost_savings - 2 * stddev)
    return float(scores[sort_order[num_accepted:]].max(initial=0.5))
