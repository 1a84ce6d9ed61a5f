"""b-bit minwise hashing of word shingles (Li and König, WWW 2010)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    window_hashes,
)
from wattloom.llm.words import split_words


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash/LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. Of the ``hashes`` MinHash values, ``bands`` bands of ``band_rows`` each generate
    candidate pairs, and the low ``bits`` bits of every value are used to estimate similarity. A candidate is discarded
    if its estimate is more than ``margin`` standard errors below the threshold. With the defaults, the false negative
    rate for a pair exactly at the threshold is about 1 in 100,000.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    bits: int = 2
    bands: int = 48
    band_rows: int = 5
    margin: float = 4.5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature a whole number of 64-bit words"
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("the bands need more minima than there are hashes")

    @property
    def cutoff(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - self.margin * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, with row offsets.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = split_words(texts, lower=True)
        padding = self.shingle_words - 1
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that short texts still fill one shingle.
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(words.bounds[-1] + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, lengths)] = words.hashes()
        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = window_hashes(padded, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = run_start_mask(shingles, offsets_to_row_indices(offsets))
        return shingles[distinct], lengths_to_offsets(
            row_sums(distinct, offsets, np.int64)
        )

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation, rehashed so that its low bits are uniform."""
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        nonempty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[nonempty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.hashes, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes.T + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        return (
            minima[:, : self.bands * self.band_rows]
            .reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & 2**self.bits - 1).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(fields << shifts, axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of matching signature fields, corrected for random collisions."""
        mismatches = left ^ right
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> 2**step
        mismatches &= (2**64 - 1) // (2**self.bits - 1)
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.hashes
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )
