"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from wattloom.cli import main
from wattloom.functions.once import evaluate_once
from wattloom.llm.language import identify_languages
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.pieces import PieceModel, encode_pieces
from wattloom.llm.queries import (
    PIECE_MODEL_FILE,
    cycling_weights,
    train_language_model,
    read_corpus,
    tokenizer_path,
)
from wattloom.llm.repeated_passages import remove_repeated_passages
from wattloom.llm.stages import resume_stages, run_stages
from wattloom.llm.words import WORD_PATTERN

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the input's ``lang`` labels.

    Texts that are null, empty or have no letters are dropped. If no document has a ``lang`` label, all rows are
    dropped. Other rows are filtered on their full text only, so duplicates get the same result. ``lang`` is unchanged.
    """
    docs = docs.select(*COLUMNS)
    return (
        identify_languages(docs, train_language_model(docs))
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest id, even if that row is duplicated.

    Documents with no words or a null id are not grouped and are always retained.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents that lose all their words are dropped. Rows without such passages, including those with null ids or
    null, empty or short texts, pass through unchanged.
    """
    is_unchanged = col("cut_words") == 0
    deduped_df = remove_repeated_passages(docs.select(*COLUMNS))
    return (
        evaluate_once(
            deduped_df, "stays", is_unchanged | col("text").rlike(WORD_PATTERN)
        )
        .filter("stays")
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cycling weights 1, 2, 3 (null source last), preserving the total word count.

    A document appears up to three times with the same id, each time in full or as the words in the sampled blocks.
    Documents with no words are dropped, and duplicate rows are treated as separate documents.
    """
    mixed_df = mix_sources(docs.select(*COLUMNS), cycling_weights).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece ids, seeded by ``doc_id``.

    A null text is encoded as null and an empty text as an empty array.
    """
    encoded_df = encode_pieces(
        docs.select(*COLUMNS), PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))
    )
    return encoded_df.drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in shared scratch space.

    Every stage ignores extra columns and returns an empty result for empty input.
    """
    *upstream_stages, (_, final_stage) = STAGES
    return final_stage(
        spark, run_stages(upstream_stages, read_corpus(spark, sf_dir), sf_dir), sf_dir
    )


def prepare_corpus(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output so that an interrupted run can resume.

    Returns the output ``documents`` and ``chars`` counts per stage and source, along with the ``table`` path for
    loading that output with ``read_published``.
    """
    outputs = resume_stages(STAGES, read_corpus(spark, data_dir), data_dir, store)
    reports = (
        stage_df.groupBy("source")
        .agg(count("*").alias("documents"), F.sum("n_chars").alias("chars"))
        .select(lit(name).alias("stage"), "*", lit(path).alias("table"))
        for name, path, stage_df in outputs
    )
    return reduce(DataFrame.union, reports).orderBy("table", "source")


if __name__ == "__main__":
    main(functions={"prepare": prepare_corpus})
