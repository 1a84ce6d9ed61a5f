import random
import re
from itertools import groupby

import pytest

from tests.llm.corpus import documents, edge_case_rows, random_words, words_of
from tests.support import assert_rows, data_dir, collect_sorted_rows
from wattloom.llm.queries import read_corpus, texts_without_repeats
from wattloom.llm.repeated_passages import remove_repeated_passages
from wattloom.llm.words import WORD_PATTERN


def brute_force_passage_dedup(rows, window_size):
    """Yield the expected ``(doc_id, text, cut_words, starts, ends)`` rows by indexing every sliding window."""

    def get_windows(text):
        words = words_of(text)
        return [
            " ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_windows(text):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        removal_mask = [False] * len(words_of(text))
        for start, window in enumerate(get_windows(text) if doc_id is not None else []):
            if min_id_by_window[window] < doc_id:
                removal_mask[start : start + window_size] = [True] * window_size
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        flags = iter(removal_mask)
        deduped_text = text and re.sub(
            rf"{WORD_PATTERN}[ \t-\r]*",
            lambda match: "" if next(flags) else match[0],
            text,
        )
        yield doc_id, deduped_text, sum(removal_mask), [span[0] for span in spans], [
            span[-1] + 1 for span in spans
        ]


def outcome(deduped_df):
    return deduped_df.select("doc_id", "text", "cut_words", "cuts.start", "cuts.end")


@pytest.mark.usefixtures("nothing_is_small")
def test_removes_passages_of_at_least_fifty_words_from_all_but_first_document(spark):
    passage = random_words("passage", 50)
    short_passage = random_words("short", 49)
    rows = [
        (1, " ".join(["before", *passage, "after", *short_passage])),
        (2, "Own start.\n" + "\t".join(passage) + "  own end\n"),
        (3, " ".join(["x", *short_passage, "y"])),
        (4, " ".join(passage)),
        (5, " ".join(2 * random_words("own", 60))),
        *edge_case_rows(),
        (9_500, "é " + "again " * 70 + "ß"),
    ]
    docs = documents(spark, rows)
    deduped_df = remove_repeated_passages(docs)
    actual = outcome(deduped_df).toArrow()
    assert collect_sorted_rows(actual)[1] == (2, "Own start.\nown end\n", 50, [2], [52])
    assert_rows(actual, list(brute_force_passage_dedup(rows, 50)))
    assert deduped_df.columns == [*docs.columns, "cut_words"] and collect_sorted_rows(
        deduped_df.select("marks").distinct()
    ) == [("extra",)]


@pytest.mark.parametrize(
    "width, max_bucket", [(12, 4_096), (12, 6), (50, 1), (130, 4_096)]
)
def test_matches_brute_force_on_overlapping_excerpts_and_near_misses(
    spark, width, max_bucket
):
    rng = random.Random(width)
    base_words = rng.choices("abc", k=6 * width)

    def generate_text():
        starts = rng.choices(range(len(base_words)), k=3)
        return " ".join(
            word
            for start in starts
            for word in base_words[start : start + width + rng.randint(-4, 4)]
        )

    rows = [(rng.randint(-50, 200), generate_text()) for _ in range(120)]
    expected = list(brute_force_passage_dedup(rows, width))
    assert 10 < sum(row[2] > 0 for row in expected) < 120
    assert_rows(
        outcome(remove_repeated_passages(documents(spark, rows), width, max_bucket)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_query_matches_brute_force(spark):
    rows = collect_sorted_rows(read_corpus(spark, data_dir("sf0.01")), "doc_id", "text")
    assert_rows(
        outcome(texts_without_repeats(spark, data_dir("sf0.01"))),
        list(brute_force_passage_dedup(rows, 50)),
    )
