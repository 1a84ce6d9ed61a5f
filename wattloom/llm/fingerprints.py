"""Document fingerprinting with locally consistent parsing (Sahinalp and Vishkin, FOCS 1996).

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed recursively until one
remains. Deterministic coin tossing (Cole and Vishkin, 1986) picks each boundary from only a few neighbouring
symbols, so identical substrings produce the same phrases at any position, except near their edges.

A fingerprint is a hex-encoded bottom-k sketch of a text's phrase hashes.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    unpack_binary,
)
from wattloom.llm.batches import Columns, with_arrow_columns

# Phrases below this level are so short that unrelated texts share them. They only pad the fingerprints of short texts.
_MIN_INFORMATIVE_LEVEL = 3
_PHRASE_HASH_BITS = 30
_SLICE_BYTES = 2**18
_COIN_TOSS_ROUNDS = 4


def with_fingerprint(
    docs: DataFrame, sketch_size: int = 128, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` of at most ``sketch_size`` phrase hashes, selected from the full text, without a shuffle.

    Identical texts have identical fingerprints, and null or empty texts have an empty one. Duplicate rows are kept,
    empty input gives empty output, and other columns pass through. An existing ``fingerprint`` column is replaced.
    """
    return compare_texts(docs, {}, sketch_size, text_col)


def compare_texts(
    df: DataFrame,
    other_cols: Mapping[str, Column | str],
    sketch_size: int = 128,
    text_col: str = "text",
) -> DataFrame:
    """Add ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each text column in ``other_cols``.

    Fingerprints are computed as in ``with_fingerprint``, and similarities as in ``with_similarity``.
    """
    names = list(other_cols)

    def compare_batch(*columns: pa.Array) -> Columns:
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        fingerprints = _compute_fingerprints(texts.dictionary, sketch_size).take(
            texts.indices
        )
        num_rows = len(columns[0])
        result = {"fingerprint": fingerprints[:num_rows]}
        for index, name in enumerate(names, 1):
            result[f"{name}_fingerprint"] = other_fingerprints = fingerprints.slice(
                index * num_rows, num_rows
            )
            result[f"near_{name}"] = _estimate_jaccard(
                fingerprints[:num_rows], other_fingerprints, sketch_size
            )
        return result

    schema = ", ".join(
        [
            "fingerprint STRING",
            *(f"{name}_fingerprint STRING, near_{name} DOUBLE" for name in names),
        ]
    )
    return with_arrow_columns(df, compare_batch, schema, text_col, *other_cols.values())


def with_similarity(
    df: DataFrame,
    left_col: Column | str,
    right_col: Column | str,
    sketch_size: int = 128,
) -> DataFrame:
    """Add ``likeness``, the Jaccard similarity of two texts' phrases, estimated from fingerprints of ``sketch_size``.

    Identical fingerprints score 1, including empty ones. Nulls are treated as empty.
    """
    return with_arrow_columns(
        df,
        lambda a, b: {"likeness": _estimate_jaccard(a, b, sketch_size)},
        "likeness DOUBLE",
        left_col,
        right_col,
    )


def parse_phrases(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrase hashes in text order and their row indices for each level, starting at level 1."""
    symbols, offsets = unpack_binary(texts)
    row_indices = np.flatnonzero(np.diff(offsets))
    row_starts = offsets[row_indices]
    while len(row_indices):
        phrase_starts = np.flatnonzero(_phrase_starts(symbols, row_starts))
        hashes = _hash_phrases(symbols, phrase_starts)
        phrase_counts = np.diff(
            np.searchsorted(phrase_starts, row_starts), append=len(phrase_starts)
        )
        yield hashes, np.repeat(row_indices, phrase_counts)
        unfinished = phrase_counts > 1
        symbols = hashes[np.repeat(unfinished, phrase_counts)]
        row_indices = row_indices[unfinished]
        row_starts = lengths_to_offsets(phrase_counts[unfinished])[:-1]


def _phrase_starts(symbols: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Flag phrase starts. A phrase is a run of one symbol or the span between local maxima of the coin-toss labels."""
    is_start = np.zeros(len(symbols) + 1, bool)
    is_start[row_starts] = is_start[-1] = True
    is_repeat = np.append(~run_start_mask(symbols), False) & ~is_start
    in_run = is_repeat[:-1] | is_repeat[1:]
    is_start[:-1] |= in_run
    is_start[1:] |= in_run
    is_start &= ~is_repeat

    # Outside runs, adjacent symbols within a segment differ. Each round preserves this while shrinking the alphabet.
    segment_starts = np.flatnonzero(is_start[:-1])
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, segment_starts)
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_start[1:-2] |= is_local_max & ~(in_run[1:-1] | is_start[:-3] | is_start[2:-1])
    return is_start[:-1]


def _deterministic_coin_toss(
    labels: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Relabel each symbol with the index and value of its lowest bit that differs from its left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[segment_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    bit_index = np.bitwise_count(lowest_bit - 1)
    return bit_index + bit_index + (labels & lowest_bit != 0)


def _hash_phrases(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(starts, append=len(symbols))
    prefix_sums = np.cumsum(
        mix64(concat_ranges(1, lengths).view(np.uint64) * GOLDEN_GAMMA + symbols)
    )[starts + lengths - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)))


def _compute_fingerprints(texts: pa.Array, sketch_size: int) -> pa.Array:
    """Compute fingerprints in slices that fit in the CPU cache."""
    offsets = [
        *np.flatnonzero(run_start_mask(unpack_binary(texts)[1][:-1] // _SLICE_BYTES)),
        len(texts),
    ]
    return pa.concat_arrays(
        [
            _bottom_k_hashes(texts[start:end], sketch_size)
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _bottom_k_hashes(texts: pa.Array, k: int) -> pa.Array:
    level_keys = [np.zeros(0, np.int64)]
    for level, (hashes, row_indices) in enumerate(parse_phrases(texts), 1):
        tier = max(0, _MIN_INFORMATIVE_LEVEL - level)
        level_keys.append(
            row_indices << 32
            | tier << _PHRASE_HASH_BITS
            | (hashes >> 64 - _PHRASE_HASH_BITS).view(np.int64)
        )
    keys = np.sort(np.concatenate(level_keys))
    keys = keys[run_start_mask(keys)]
    bottom_k_indices, offsets = _first_k_per_row(keys, len(texts), k)
    hex_digits = keys[bottom_k_indices].astype(">u4").tobytes().hex().encode()
    return to_binary_array(np.frombuffer(hex_digits, np.uint64), offsets).cast(
        pa.string()
    )


def _estimate_jaccard(left: pa.Array, right: pa.Array, sketch_size: int) -> np.ndarray:
    keys = np.sort(np.concatenate([_row_keyed_hashes(left), _row_keyed_hashes(right)]))
    distinct_indices = np.flatnonzero(run_start_mask(keys))
    in_both = np.diff(distinct_indices, append=len(keys)) - 1
    bottom_k_indices, offsets = _first_k_per_row(
        keys[distinct_indices], len(left), sketch_size
    )
    union_sizes = np.diff(offsets)
    return np.where(
        union_sizes > 0,
        row_sums(in_both[bottom_k_indices], offsets) / np.maximum(union_sizes, 1),
        1.0,
    )


def _row_keyed_hashes(fingerprints: pa.Array) -> np.ndarray:
    hex_digits, offsets = unpack_binary(fingerprints, np.uint64)
    return offsets_to_row_indices(offsets) << 32 | np.frombuffer(
        bytes.fromhex(hex_digits.tobytes().decode()), ">u4"
    )


def _first_k_per_row(
    keys: np.ndarray, num_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and offsets of each row's first ``k`` sorted keys. A key's upper 32 bits are its row index."""
    offsets = np.searchsorted(keys, np.arange(num_rows + 1) << 32)
    lengths = np.minimum(np.diff(offsets), k)
    return concat_ranges(offsets[:-1], lengths), lengths_to_offsets(lengths)
