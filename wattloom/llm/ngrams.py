"""Exact counts of the frequent word n-grams in a corpus, computed one n-gram order at a time.

An n-gram's key is the hash of the keys of its ``context`` (all but the last token) and its ``suffix`` (all but the
first). It can only be frequent if both of those are, so each order is pruned with a Bloom filter of the previous one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from wattloom.llm.arrays import (
    combine,
    offsets_to_row_indices,
    run_offsets,
    unpack_binary,
    to_uint64,
)
from wattloom.llm.batches import Columns, map_groups, map_partitions
from wattloom.llm.packing import buffer_arrays, pack_by_shard, shard_count
from wattloom.llm.words import split_words
from wattloom.session import materialize

_END_TOKEN = 1
_MAX_FILTER_WORDS = 2**21
# A key's low bits select a 64-bit filter word; the six bits at each of these shifts select a bit within that word.
_PROBE_SHIFTS = (40, 46, 52, 58)
# A context is a hot key if its occurrences alone would fill this fraction of a shard.
_HOT_SHARE = 1 / 8


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of at most 16 MiB. Only an optimisation: a saturated filter passes all keys, with equal results."""

    words: np.ndarray

    @classmethod
    def build(cls, keys_df: DataFrame) -> "KeyFilter":
        """Build a filter from the ``key`` column of a materialized DataFrame."""
        num_words = min(2 ** (keys_df.count() // 4).bit_length(), _MAX_FILTER_WORDS)
        probes = [
            expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
            for shift in _PROBE_SHIFTS
        ]
        word_index = col("key").bitwiseAND(num_words - 1).cast("int").alias("place")
        word_bits = (
            keys_df.groupBy(word_index)
            .agg(bit_or(reduce(Column.bitwiseOR, probes)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.uint64)
        words[word_bits["place"].to_numpy()] = to_uint64(word_bits["bits"])
        return cls(words)

    def leak(self) -> float:
        """Estimate the false positive rate."""
        return float(np.mean((np.bitwise_count(self.words) / 64) ** len(_PROBE_SHIFTS)))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, false negatives are not."""
        words = self.words[(keys & len(self.words) - 1).view(np.int64)]
        return (
            reduce(
                np.bitwise_and,
                (words >> (keys >> shift & 63) for shift in _PROBE_SHIFTS),
            )
            & 1
            == 1
        )


@dataclass(frozen=True)
class Sequences:
    """Occurrences of n-grams of a single order in a batch of texts, indexed by the position of their last token.

    The tokens are a text's lower-cased words followed by an end token. One unused position separates adjacent texts.
    """

    positions: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of_tokens(cls, texts: pa.Array) -> tuple["Sequences", np.ndarray]:
        """Return all unigrams and the start position of each text."""
        words = split_words(texts, lower=True)
        tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        row_indices = np.arange(len(words.bounds))
        positions = np.arange(len(tokens)) + offsets_to_row_indices(
            words.bounds + row_indices
        )
        return (
            cls(positions, np.zeros_like(tokens), tokens),
            words.bounds + 2 * row_indices,
        )

    def passing(self, key_filter: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of the occurrences that pass the Bloom filter."""
        keys = combine(self.contexts, self.suffixes)
        matches = np.flatnonzero(key_filter.may_hold(keys))
        return self.positions[matches], keys[matches]

    @classmethod
    def joining(cls, positions: np.ndarray, keys: np.ndarray) -> "Sequences":
        """Build (n+1)-grams from pairs of n-grams at adjacent positions."""
        left = np.flatnonzero(np.diff(positions) == 1)
        return cls(positions[left + 1], keys[left], keys[left + 1])


def hot_contexts(contexts: DataFrame, total: int) -> np.ndarray:
    """Return each ``key`` whose ``count``, relative to ``total``, would skew a shard (at most a few per shard)."""
    threshold = _HOT_SHARE * total / shard_count(contexts.sparkSession)
    return to_uint64(
        contexts.where(col("count") >= math.ceil(threshold))
        .select("key")
        .toArrow()["key"]
    )


def count_sequences(
    texts: DataFrame,
    shorter: Sequence[KeyFilter],
    min_count: int,
    num_passes: int = 1,
    hot_keys: np.ndarray | None = None,
) -> DataFrame:
    """Materialize ``key``, ``context``, ``suffix`` and ``count`` for n-grams occurring at least ``min_count`` times.

    ``shorter`` holds a Bloom filter of the frequent n-grams for each lower order; unigrams have no context or suffix.
    Tasks pre-aggregate their counts and shard them by key, so a frequent word or context does not cause skew.
    Each of the ``num_passes`` passes scans all texts and counts a subset of the keys, which bounds shuffle disk usage.

    If ``hot_keys`` lists the hot contexts, n-grams with any other context are sharded and sorted by context, so that
    a compressed shuffle stores that context only once.
    """
    num_shards = shard_count(texts.sparkSession)

    def extract_candidates(batch: pa.RecordBatch, pass_index: int) -> np.ndarray:
        ngrams, _ = Sequences.of_tokens(batch["text"])
        for key_filter in shorter:
            ngrams = Sequences.joining(*ngrams.passing(key_filter))
        pairs = np.stack([ngrams.contexts, ngrams.suffixes])
        return pairs.compress(
            (ngrams.contexts + ngrams.suffixes) % num_passes == pass_index, axis=1
        )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch], pass_index: int
    ) -> Iterator[Columns]:
        for contexts, suffixes in buffer_arrays(
            extract_candidates(batch, pass_index) for batch in batches
        ):
            totals = _sum_sequence_counts(
                contexts, suffixes, np.ones(len(contexts), np.uint32), 1
            )
            totals["count"] = totals["count"].astype(np.uint32)
            shard_keys = totals.pop("key")
            if hot_keys is not None:
                shard_keys = np.where(
                    pd.Index(totals["context"]).isin(hot_keys),
                    shard_keys,
                    totals["context"],
                )
                order = np.argsort(shard_keys)
                shard_keys, totals = shard_keys[order], {
                    name: values[order] for name, values in totals.items()
                }
            yield pack_by_shard(shard_keys, num_shards, **totals)

    def merge_partial_counts(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        contexts, suffixes = (
            unpack_binary(batch[name], np.uint64)[0] for name in ("context", "suffix")
        )
        return _sum_sequence_counts(
            contexts, suffixes, unpack_binary(batch["count"], np.uint32)[0], min_count
        )

    def run_pass(pass_index: int) -> DataFrame:
        schema = "shard BIGINT, context BINARY, suffix BINARY, count BINARY"
        packed = map_partitions(
            texts.select("text"),
            partial(emit_partial_counts, pass_index=pass_index),
            schema,
        )
        counts = map_groups(
            packed,
            "shard",
            merge_partial_counts,
            "key BIGINT, context BIGINT, suffix BIGINT, count BIGINT",
        )
        return materialize(counts if shorter else counts.select("key", "count"))

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _sum_sequence_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray, min_count: int
) -> dict[str, np.ndarray]:
    keys = combine(contexts, suffixes)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    totals = np.diff(np.cumsum(counts[order], dtype=np.int64)[runs[1:] - 1], prepend=0)
    is_frequent = totals >= min_count
    first = order[runs[:-1][is_frequent]]
    return {
        "key": keys[first],
        "context": contexts[first],
        "suffix": suffixes[first],
        "count": totals[is_frequent],
    }
