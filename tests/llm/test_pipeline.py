import runpy

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_words, words_of
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from wattloom.llm.repeated_passages import remove_repeated_passages
from wattloom.sources.tables import read_published

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = edge_case_rows()
ROWS_WITH_WORDS = [row for row in EDGE_CASE_ROWS if words_of(row[1])]
EXPECTED_ROWS_BY_STAGE = {
    "language_id": [
        row for row in ROWS_WITH_WORDS if any(char.isalpha() for char in row[1])
    ],
    "near_dedup": list(dict.fromkeys(EDGE_CASE_ROWS)),
    "suffix_array_dedup": EDGE_CASE_ROWS,
    "source_mix": ROWS_WITH_WORDS,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_returns_documents_schema(spark, name):
    docs = documents(spark, [(*row, "en") for row in EDGE_CASE_ROWS])
    result_df = STAGES[name](spark, docs, "unused")
    assert result_df.dtypes == docs.select(*corpus_pipeline.COLUMNS).dtypes
    assert_rows(
        result_df,
        [
            (doc_id, text, "en", None, None if text is None else len(text))
            for doc_id, text in EXPECTED_ROWS_BY_STAGE[name]
        ],
    )


def test_final_stage_encodes_all_edge_case_rows(spark):
    encoded_df = STAGES["sentencepiece"](
        spark, documents(spark, EDGE_CASE_ROWS), "unused"
    )
    expected = [(doc_id, bool(text), True) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(encoded_df.selectExpr("doc_id", "n_pieces > 0", "lossless"), expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    first, second, third = (" ".join(random_words(seed, 300)) for seed in range(3))
    excerpt = " ".join(words_of(first)[100:160])
    texts = [first, first + " again", "12 34", second + " " + excerpt, excerpt]
    rows = [
        *((doc_id, text, "en", "a") for doc_id, text in enumerate(texts)),
        (9, third, "en", "b"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece_ids"
    )
    decoded = [(doc_id, processor.decode(ids).strip()) for doc_id, ids in encoded]
    # Of the 900 remaining words, one third is allocated to source a and two thirds to source b.
    assert decoded[0] in [(0, first), (3, second)] and decoded[1:] == [(9, third)] * 2


def test_cli_runs_pipeline_and_reports_counts_per_stage(
    spark, store, tmp_path, monkeypatch
):
    text = " ".join(random_words("kept", 100))
    rows = [(doc_id, text, "en", "a") for doc_id, text in enumerate([text, text, None])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "report")
    args = [
        "prepare",
        "--data-dir",
        str(tmp_path),
        "--store",
        store,
        "--output",
        output_path,
    ]
    monkeypatch.setattr("sys.argv", ["corpus_pipeline", *args])
    runpy.run_path(corpus_pipeline.__file__, run_name="__main__")

    report = collect_sorted_rows(
        spark.read.parquet(output_path), "table", "stage", "documents", "chars"
    )
    assert [row[1:] for row in report] == [
        (name, n, n * len(text)) for name, n in zip(STAGES, [2, 1, 1, 1, 1])
    ]
    assert_rows(
        read_published(spark, report[-1][0]).select("doc_id", "lossless"), [(0, True)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salted_joins_preserve_map_columns(spark):
    text = " ".join(random_words("shared", 60))
    rows = [(1, text), (2, text), *[(None, "no id")] * 3]
    docs = documents(spark, rows).selectExpr("*", "map('a', 1) AS `meta.tags`")
    deduped_df = remove_repeated_passages(docs).selectExpr(
        "doc_id", "cut_words", "`meta.tags`['a']"
    )
    assert_rows(deduped_df, [(1, 0, 1), (2, 60, 1), *[(None, 0, 1)] * 3])


def test_cli_runs_query(spark, tmp_path, monkeypatch):
    output_path = str(tmp_path / "fingerprints")
    args = [
        "document-fingerprints",
        "--data-dir",
        data_dir("sf0.001"),
        "--output",
        output_path,
    ]
    monkeypatch.setattr("sys.argv", ["llm", *args])
    runpy.run_module("wattloom.llm", run_name="__main__")
    assert spark.read.parquet(output_path).count() == 200
