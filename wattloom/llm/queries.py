"""Queries that run the operators with production settings on ``documents``, ``labels`` and ``embeddings``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from wattloom.llm.fingerprints import with_fingerprint
from wattloom.llm.language import LanguageModel, fit_languages, identify_languages
from wattloom.llm.likelihood import score_texts
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_duplicates import find_near_duplicates
from wattloom.llm.pieces import PieceModel, encode_pieces
from wattloom.llm.repeated_passages import remove_repeated_passages
from wattloom.llm.similar_vectors import find_similar_vectors
from wattloom.llm.suffix_tree import fit_suffix_tree
from wattloom.llm.token_counts import MergeRules, count_tokens
from wattloom.llm.toxicity import rate_toxicity

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1.0 + i % 3 for i in range(len(sources))]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identifier on three quarters of the documents, holding out the rest for evaluation."""
    return fit_languages(docs.filter(~in_fold(4, 2)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, with ``held_out`` and ``rejected`` flags."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, to be stored and compared with later versions."""
    return with_fingerprint(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and BPE token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        MergeRules.load(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one fifth of the labels held out."""
    held_out = in_fold(5, 0)
    scores, _ = rate_toxicity(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~held_out),
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return the remaining text and the removed spans."""
    deduped = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        (col("cut_words") > 0).alias("has_repeats"),
        "cut_words",
        "cuts",
        "text",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return find_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_pieces(read_corpus(spark, data_dir), model).select(
        "doc_id", "n_pieces", "lossless", "piece_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 1, 2, 3."""
    return mix_sources(read_corpus(spark, data_dir), cycling_weights).usage()


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained with one seventh of the corpus held out."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return (
        score_texts(docs, tree)
        .withColumns(
            {"held_out": held_out, "train_tokens": lit(tree.tokens).cast("long")}
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )
