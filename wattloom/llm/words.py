"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as byte ranges of ``data``.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words at indices ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        return _hash_spans(self.data, self.starts, self.ends - self.starts)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are a-z or part of a non-ASCII character."""
    return (data - np.uint8(ord("a")) < 26) | (data >= 0x80)


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split texts into matches of ``WORD_PATTERN``, lowercasing A-Z if ``lower`` is set. Null texts have no words."""
    data, offsets = unpack_binary(texts)
    if lower:
        data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return WordSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sliding_int_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a strided view of the little-endian integer starting at each byte offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(
        len(data), np.dtype(dtype).newbyteorder("<"), padded, strides=(1,)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte chunks."""
    windows = sliding_int_view(data, np.uint64)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_chunks = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, num_chunks)
        remaining = np.repeat(lengths[long_spans], num_chunks) - offsets
        chunks = (
            windows[np.repeat(starts[long_spans], num_chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        tail_hashes = np.add.reduceat(
            mix64(chunks - offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(num_chunks)[:-1],
        )
        hashes[long_spans] = mix64(hashes[long_spans] + tail_hashes)
    return hashes
