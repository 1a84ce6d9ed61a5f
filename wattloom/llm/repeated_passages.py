"""Deduplicate passages across documents using a sparse word-level suffix array.

A window is a span of the minimum passage length. Its anchor is its minimiser (Roberts et al., 2004): the position
whose next few words, the head, have the lowest hash. Equal windows have equal anchors, so indexing only the suffixes
at anchors finds every duplicate. Each suffix is stored with its context, the words of the windows that it anchors.
Matches never need to extend beyond the context, because a longer passage is a chain of overlapping windows.

Suffixes are deduplicated by context, then partitioned by head and sorted. Matches are extended to the right using the
longest common prefix (LCP) of adjacent suffixes, and to the left using the words before the anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from wattloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    combine,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_binary,
    to_uint64,
    window_hashes,
)
from wattloom.llm.batches import (
    Columns,
    with_arrow_columns,
    map_batches,
    map_groups,
    map_partitions,
)
from wattloom.llm.words import WordSpans, split_words
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

# ``repeats`` is a bitmask: bit n flags the window that starts n words before the anchor.
_MARKS_SCHEMA = "doc_id BIGINT, context BIGINT, repeats BIGINT"
_ALL_WINDOWS = -1
_MAX_REACH = 62
_POSITION_BITS = 30


@dataclass(frozen=True)
class _WindowShape:
    """Window dimensions: a head plus ``reach`` more words, split between its left and right sides."""

    window: int

    @property
    def reach(self) -> int:
        return min(self.window * 3 // 5, _MAX_REACH)

    @property
    def head(self) -> int:
        return self.window - self.reach


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_bucket_size: int = 4_096
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``cut_words`` (the number of words removed) and ``cuts`` (their position ranges). Words must match exactly;
    whitespace is ignored. The first document keeps a passage, and repeats within a single document are retained. To
    avoid skew, a head that occurs more than ``max_bucket_size`` times is not sorted in one task: its extended matches
    are grouped by hash instead, with the same result.

    Texts are searched in full. Null, empty and short texts are unchanged, as are rows with a null id. Rows that share
    an id are never deduplicated against each other. Empty input gives an empty result. Other columns are preserved
    unless they share a name with a new one.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    shape = _WindowShape(min_words)
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    anchors = _find_shared_anchors(texts, shape, max_bucket_size)
    contexts = materialize(
        anchors.groupBy("context", "varied", "crowded").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    duplicates = join_lookup(
        anchors, contexts.filter("rows > 1").select("context", "first"), ["context"]
    )
    suffixes = _extract_suffixes(texts, contexts.filter("varied"), shape)

    marks = duplicates.filter("doc_id > first").select(
        "doc_id", "context", lit(_ALL_WINDOWS).alias("repeats")
    )
    marks = marks.union(_mark_repeats_by_sorting(suffixes.filter("NOT crowded"), shape))
    if not suffixes.filter("crowded").isEmpty():
        marks = marks.union(
            _mark_repeats_by_grouping(suffixes.filter("crowded"), shape)
        )
    marks = materialize(
        marks.groupBy("doc_id").agg(
            collect_set(struct("context", "repeats")).alias("marks")
        )
    )
    return _remove_marked_passages(docs, marks, shape)


class _Anchors:
    """The anchors in a batch of texts, each with the start positions of its ``first`` and ``last`` window."""

    def __init__(self, texts: pa.Array, shape: _WindowShape):
        self.words = split_words(texts)
        self.symbols = self.words.hashes()
        heads = window_hashes(self.symbols, shape.head)
        starts = concat_ranges(
            self.words.bounds[:-1],
            np.maximum(np.diff(self.words.bounds) - shape.window + 1, 0),
        )
        minimisers = _sliding_argmin(heads, shape.reach + 1)[starts]
        runs = run_offsets(minimisers)
        self.at = minimisers[runs[:-1]]
        self.first = starts[runs[:-1]]
        self.last = starts[runs[1:] - 1]
        self.rows = np.searchsorted(self.words.bounds, self.at, side="right") - 1
        self.heads, self.contexts = heads[self.at], (self.last - self.first).view(
            np.uint64
        )
        for offset in range(0, 2 * shape.reach + shape.head, shape.head):
            self.contexts = combine(
                self.contexts,
                heads[np.minimum(self.first + offset, self.last + shape.reach)],
            )

    def distinct(self) -> np.ndarray:
        """Return anchor indices deduplicated by text and context."""
        return np.unique(self._keys(), return_index=True)[1]

    def look_up(
        self, entries_by_row: pa.ListArray, candidates: np.ndarray
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Join candidate anchors to entries on text and context, returning the matched anchor indices and entries."""
        entries = entries_by_row.flatten()
        rows = offsets_to_row_indices(
            lengths_to_offsets(entries_by_row.value_lengths().fill_null(0).to_numpy())
        )
        keys = combine(rows.view(np.uint64), to_uint64(entries.field("context")))
        entry_indices = pc.index_in(self._keys()[candidates], pa.array(keys))
        return candidates[entry_indices.is_valid().to_numpy(False)], entries.take(
            entry_indices.drop_null()
        )

    def _keys(self) -> np.ndarray:
        return combine(self.rows.view(np.uint64), self.contexts)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes. Ties go to the leftmost."""
    minima = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 2**_POSITION_BITS - 1).view(np.int64)


def _find_shared_anchors(
    texts: DataFrame, shape: _WindowShape, max_bucket_size: int
) -> DataFrame:
    """Return anchors whose head occurs in multiple documents. ``varied`` flags heads with more than one context."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        batch_anchors = _Anchors(batch["text"], shape)
        indices = np.sort(batch_anchors.distinct())
        doc_ids = batch["doc_id"].take(batch_anchors.rows[indices])
        return {
            "doc_id": doc_ids,
            "head": batch_anchors.heads[indices],
            "context": batch_anchors.contexts[indices],
        }

    anchors = materialize(
        map_batches(
            texts, extract_anchors, "doc_id BIGINT, head BIGINT, context BIGINT"
        )
    )
    heads = anchors.groupBy("head").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("context") < F.max("context")).alias("varied"),
        (count("*") > max_bucket_size).alias("crowded"),
    )
    return materialize(
        join_lookup(
            anchors, materialize(heads.filter("shared").drop("shared")), ["head"]
        ).drop("head")
    )


def _extract_suffixes(
    texts: DataFrame, contexts: DataFrame, shape: _WindowShape
) -> DataFrame:
    """Extract each context from its first document: the words ``after`` its head and, reversed, those ``before`` it."""

    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        anchors = _Anchors(batch["text"], shape)
        indices, entries = anchors.look_up(batch["wanted"], anchors.distinct())
        positions = anchors.at[indices]
        num_before = positions - anchors.first[indices]
        num_after = anchors.last[indices] + shape.reach - positions
        return {
            "doc_id": batch["doc_id"].take(anchors.rows[indices]),
            "context": anchors.contexts[indices],
            "crowded": entries.field("crowded"),
            "head": anchors.heads[indices],
            "before": to_binary_array(
                anchors.symbols[-concat_ranges(1 - positions, num_before)],
                lengths_to_offsets(num_before),
            ),
            "after": to_binary_array(
                anchors.symbols[concat_ranges(positions + shape.head, num_after)],
                lengths_to_offsets(num_after),
            ),
        }

    contexts_by_doc = contexts.groupBy(col("first").alias("doc_id")).agg(
        collect_list(struct("context", "crowded")).alias("wanted")
    )
    schema = "doc_id BIGINT, context BIGINT, crowded BOOLEAN, head BIGINT, before BINARY, after BINARY"
    return materialize(
        map_batches(
            join_lookup(texts, materialize(contexts_by_doc), ["doc_id"]),
            extract_contexts,
            schema,
        )
    )


class _ContextHashes:
    """Prefix hashes of the words on one side of each head. ``names[n]`` hashes the nearest n words, if n exist."""

    def __init__(self, column: pa.Array, reach: int):
        word_hashes, offsets = unpack_binary(column, np.uint64)
        self.lengths = np.diff(offsets)
        self.words = np.zeros((reach, len(column)), np.uint64)
        self.words[concat_ranges(0, self.lengths), offsets_to_row_indices(offsets)] = (
            word_hashes
        )
        self.names = [np.zeros(len(column), np.uint64)]
        for word in self.words:
            self.names.append(combine(self.names[-1], word))


def _enumerate_extensions(
    before: _ContextHashes, after: _ContextHashes, reach: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each (left, right) extension of a head to a full window, with the indices of the suffixes anchoring one."""
    for left in range(reach + 1):
        yield left, reach - left, np.flatnonzero(
            (before.lengths >= left) & (after.lengths >= reach - left)
        )


def _mark_repeats_by_sorting(suffixes: DataFrame, shape: _WindowShape) -> DataFrame:
    def mark_repeats(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Columns:
        before = _ContextHashes(batch["before"], shape.reach)
        after = _ContextHashes(batch["after"], shape.reach)
        lcp = np.logical_and.accumulate(
            after.words == np.roll(after.words, 1, axis=1)
        ).sum(axis=0)
        lcp[group_offsets[:-1]] = -1
        doc_ids = batch["doc_id"].to_numpy()
        repeats = np.zeros(len(batch), np.int64)
        for left, right, rows in _enumerate_extensions(before, after, shape.reach):
            # Suffixes that share ``right`` words after the head are adjacent in sort order and form one LCP interval.
            intervals = np.cumsum(lcp < right)
            left_hashes = before.names[left]
            rows = rows[np.lexsort((left_hashes[rows], intervals[rows]))]
            match_offsets = run_offsets(intervals[rows], left_hashes[rows])
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids[rows], match_offsets[:-1]),
                np.diff(match_offsets),
            )
            repeats[rows[doc_ids[rows] > min_doc_ids]] |= 1 << left
        return {"doc_id": doc_ids, "context": batch["context"], "repeats": repeats}

    return map_groups(suffixes, "head", mark_repeats, _MARKS_SCHEMA, "after").filter(
        "repeats != 0"
    )


def _mark_repeats_by_grouping(suffixes: DataFrame, shape: _WindowShape) -> DataFrame:
    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            before = _ContextHashes(batch["before"], shape.reach)
            after = _ContextHashes(batch["after"], shape.reach)
            for left, right, rows in _enumerate_extensions(before, after, shape.reach):
                yield {
                    "doc_id": batch["doc_id"].take(rows),
                    "context": batch["context"].take(rows),
                    "repeats": np.full(len(rows), 1 << left),
                    "window": combine(
                        combine(before.names[left], to_uint64(batch["head"])),
                        after.names[right],
                    )[rows],
                }

    windows = materialize(
        map_partitions(suffixes, explode_windows, f"{_MARKS_SCHEMA}, window BIGINT")
    )
    window_stats = windows.groupBy("window").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    return (
        join_lookup(
            windows,
            materialize(window_stats.filter("rows > 1").drop("rows")),
            ["window"],
        )
        .filter("doc_id > first")
        .groupBy("doc_id", "context")
        .agg(bit_or("repeats").alias("repeats"))
    )


def _remove_marked_passages(
    docs: DataFrame, marks: DataFrame, shape: _WindowShape
) -> DataFrame:
    def remove_passages(texts: pa.Array, marks_by_row: pa.ListArray) -> Columns:
        anchors = _Anchors(texts, shape)
        indices, entries = anchors.look_up(marks_by_row, np.arange(len(anchors.at)))
        num_windows = anchors.last[indices] - anchors.first[indices] + 1
        starts = concat_ranges(anchors.first[indices], num_windows)
        bits = (
            np.repeat(entries.field("repeats").to_numpy(), num_windows)
            >> np.repeat(anchors.at[indices], num_windows) - starts
        )
        return _remove_windows(anchors.words, starts[bits & 1 == 1], shape.window)

    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    is_marked = col("marks").isNotNull()
    text = col("row.text")
    schema = (
        "rest STRING, cut_words BIGINT, cuts ARRAY<STRUCT<start BIGINT, end BIGINT>>"
    )
    deduped = with_arrow_columns(
        join_lookup(rows, marks, ["doc_id"], "left"),
        remove_passages,
        schema,
        when(is_marked, text),
        "marks",
    )
    row = col("row").withField("text", when(is_marked, col("rest")).otherwise(text))
    row = row.withField("cut_words", col("cut_words")).withField("cuts", col("cuts"))
    return deduped.select(row.alias("row")).select("row.*")


def _remove_windows(words: WordSpans, starts: np.ndarray, width: int) -> Columns:
    """Merge the windows at ``starts`` (sorted ascending) into passages and remove them with any trailing whitespace."""
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    passages = np.append(
        np.flatnonzero(run_start_mask(rows) | (np.diff(starts, prepend=0) > width)),
        len(starts),
    )
    rows = rows[passages[:-1]]
    word_starts = starts[passages[:-1]]
    word_ends = starts[passages[1:] - 1] + width
    row_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends], words.offsets[rows + 1]
    )
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([words.starts[word_starts], byte_ends]).ravel(),
            [len(words.data)],
        ]
    )
    remaining_bytes = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    spans = pa.StructArray.from_arrays(
        [word_starts - words.bounds[rows], word_ends - words.bounds[rows]],
        ["start", "end"],
    )
    return {
        "rest": to_binary_array(
            remaining_bytes,
            words.offsets
            - lengths_to_offsets(byte_ends - words.starts[word_starts])[row_offsets],
        ),
        "cut_words": row_sums(word_ends - word_starts, row_offsets),
        "cuts": to_list_array(spans, row_offsets),
    }
