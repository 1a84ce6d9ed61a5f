"""Score texts with a suffix tree that is too large to fit in a single task.

A token's log probability under its longest matching state is a telescoping sum: the root log probability plus one
delta per shorter state on the path. A text's score is therefore its root score plus the lifts of all its sequences,
which reduces to a join and a sum. Frequent entries are broadcast and looked up locally; lookup requests for the rest
are shuffled to the shards that hold them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log10,
    log2,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.arrays import (
    combine,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    unpack_binary,
    to_uint64,
)
from wattloom.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    rebatch_by_key,
)
from wattloom.llm.ngrams import KeyFilter, Sequences
from wattloom.llm.packing import buffer_arrays, pack_by_shard, shard_count
from wattloom.llm.suffix_tree import SuffixTree
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

_BINS_PER_DOUBLING = 8
# Texts are keyed by (doc_id, variant). The variant distinguishes texts that share an id and is odd for a null id.
_TEXT_KEY_FIELDS = [("doc_id", np.int64), ("variant", np.int64)]
_WEIGHT_FIELDS = [("log_counts", float), ("lift", float)]
_SUM_FIELDS = [
    ("copies", np.int64),
    ("n_tokens", np.int64),
    ("n_known", np.int64),
    *_WEIGHT_FIELDS,
]
_ENTRY_DTYPE = np.dtype([("key", np.uint64), *_WEIGHT_FIELDS])
_REQUEST_DTYPE = np.dtype([("key", np.uint64), *_TEXT_KEY_FIELDS])
_TOTAL_DTYPE = np.dtype(_TEXT_KEY_FIELDS + _SUM_FIELDS)


@dataclass(frozen=True)
class LookupConfig:
    """Performance settings for looking up tree entries. None of them affect the results.

    Entries that account for at least ``local_share`` of the training tokens are broadcast, up to ``max_local`` entries
    of 24 bytes each. Documents are scored in enough passes that each issues about ``requests_per_token`` lookup
    requests per token of the full corpus, which bounds the size of the shuffle files on disk.
    """

    local_share: float = 2e-7
    max_local: int = 2**20
    requests_per_token: float = 0.125


def score_texts(
    docs: DataFrame, tree: SuffixTree, config: LookupConfig = LookupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``base_score`` scores the whole text under the root, and ``score`` under the full tree. A null or empty text is
    scored as a single end-of-text marker. Duplicate rows and rows with a null id each produce an output row. Empty
    input produces empty output, and other columns are ignored.
    """
    cutoff_bin, remote_occurrences = _choose_broadcast_cutoff(tree, config)
    log_counts = (
        when(col("length") == 1, log10(col("count") + 1))
        .otherwise(0.0)
        .alias("log_counts")
    )
    local_df, remote_df = (
        tree.entries.where(condition).select("key", log_counts, "lift")
        for condition in (_count_bin() >= cutoff_bin, _count_bin() < cutoff_bin)
    )
    spark = docs.sparkSession
    key_filter = KeyFilter.build(tree.entries)
    num_shards = shard_count(spark)
    scorer = _LocalScorer(
        spark.sparkContext.broadcast(
            (_to_records(_ENTRY_DTYPE, local_df.toArrow()), key_filter.words)
        ),
        tree.depth,
        num_shards,
    )
    remote_df = map_batches(
        remote_df.where("log_counts != 0 OR lift != 0"),
        lambda batch: pack_by_shard(
            to_uint64(batch["key"]),
            num_shards,
            entries=_to_records(_ENTRY_DTYPE, batch),
        ),
        "shard BIGINT, entries BINARY",
    )

    requests_per_token = (
        remote_occurrences / max(tree.tokens, 1) + (tree.depth + 1) * key_filter.leak()
    )
    texts = _keyed_texts(docs)
    num_passes = max(1, math.ceil(requests_per_token / config.requests_per_token))
    pass_id = pmod(xxhash64("doc_id", "variant"), num_passes)
    totals = [
        materialize(_compute_text_totals(texts.where(pass_id == i), scorer, remote_df))
        for i in range(num_passes)
    ]
    scorer.tables.destroy()

    means = {
        name: col(name) / col("copies")
        for name in ("n_tokens", "n_known", "log_counts", "lift")
    }
    base_score = means["log_counts"] - means["n_tokens"] * math.log10(
        tree.tokens + tree.vocabulary + 1
    )
    return (
        reduce(DataFrame.union, totals)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            when(col("variant") % 2 == 0, col("doc_id")).alias("doc_id"),
            *(means[name].cast("long").alias(name) for name in ("n_tokens", "n_known")),
            base_score.alias("base_score"),
            (base_score + means["lift"]).alias("score"),
        )
    )


def _count_bin() -> Column:
    return floor(_BINS_PER_DOUBLING * log2("count"))


def _choose_broadcast_cutoff(tree: SuffixTree, config: LookupConfig) -> tuple[int, int]:
    """Return the lowest count bin to broadcast and the total occurrences of the entries below it."""
    # There are at most a few hundred bins, so the histogram is safe to collect.
    histogram = (
        tree.entries.groupBy(_count_bin()).agg(count("*"), F.sum("count")).collect()
    )
    capacity = config.max_local
    for count_bin, num_entries, occurrences in sorted(histogram, reverse=True):
        capacity -= num_entries
        if capacity < 0 or occurrences / num_entries < config.local_share * tree.tokens:
            return count_bin + 1, sum(
                occurrences
                for other_bin, _, occurrences in histogram
                if other_bin <= count_bin
            )
    return 0, 0


def _keyed_texts(docs: DataFrame) -> DataFrame:
    """Key each text by ``(doc_id, variant)``. Unique ids get variant 0, which compresses away in the shuffle."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    duplicate_ids = materialize(texts.groupBy("doc_id").count().where("count > 1"))
    even_hash = shiftleft(xxhash64("text"), 1)
    variant = (
        when(isnull("doc_id"), even_hash + 1)
        .when(isnotnull("count"), even_hash)
        .otherwise(0)
    )
    return join_lookup(texts, duplicate_ids, ["doc_id"], "left").select(
        zeroifnull("doc_id").alias("doc_id"), variant.alias("variant"), "text"
    )


@dataclass(frozen=True)
class _LocalScorer:
    """Compute per-text ``totals`` from the broadcast entries and emit lookup ``requests`` for the other sequences.

    ``tables`` holds the local entries and the bit array of the key filter over all entries. It is broadcast once and
    reused across passes.
    """

    tables: Broadcast
    depth: int
    shards: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_entries, filter_words = self.tables.value
        index = pd.Index(local_entries["key"])
        key_filter = KeyFilter(filter_words)
        for batch in batches:
            totals, requests = self._read(batch, local_entries, index, key_filter)
            yield pack_by_shard(requests["key"], self.shards, requests=requests)
            yield pack_by_shard(_hash_text_keys(totals), self.shards, totals=totals)

    def _read(
        self,
        batch: pa.RecordBatch,
        local_entries: np.ndarray,
        index: pd.Index,
        key_filter: KeyFilter,
    ) -> tuple[np.ndarray, np.ndarray]:
        sequences, starts = Sequences.of_tokens(batch["text"])
        text_keys = batch.drop_columns("text")
        totals = _to_records(_TOTAL_DTYPE, text_keys)
        requests = []
        totals["copies"], totals["n_tokens"] = 1, np.diff(starts) - 1
        for _ in range(self.depth + 1):
            positions, keys = sequences.passing(key_filter)
            entry_indices = index.get_indexer(keys)
            is_hit = entry_indices >= 0
            is_miss = entry_indices < 0
            offsets = np.searchsorted(positions[is_hit], starts)
            for name, values in _entry_contributions(
                local_entries.take(entry_indices[is_hit])
            ).items():
                totals[name] += row_sums(values, offsets)
            request_rows = text_keys.take(
                offsets_to_row_indices(np.searchsorted(positions[is_miss], starts))
            )
            requests.append(
                _to_records(
                    _REQUEST_DTYPE,
                    request_rows.append_column("key", pa.array(keys[is_miss])),
                )
            )
            sequences = Sequences.joining(positions, keys)
        return totals, np.concatenate(requests)


def _compute_text_totals(
    texts: DataFrame, scorer: _LocalScorer, remote_df: DataFrame
) -> DataFrame:
    """Sum the local and remote contributions for each text across all its ``copies``."""
    num_shards = scorer.shards

    def resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partial_totals in buffer_arrays(
            map(_resolve_requests, rebatch_by_key(batches, "shard"))
        ):
            totals = _sum_by_text(partial_totals)
            yield pack_by_shard(_hash_text_keys(totals), num_shards, totals=totals)

    def merge_totals(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        totals = _sum_by_text(unpack_binary(batch["totals"], _TOTAL_DTYPE)[0])
        return {name: totals[name] for name in _TOTAL_DTYPE.names}

    partials = map_partitions(
        texts, scorer, "shard BIGINT, requests BINARY, totals BINARY"
    )
    by_shard = (
        partials.unionByName(remote_df, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return map_groups(
        map_partitions(by_shard, resolve_partition, "shard BIGINT, totals BINARY"),
        "shard",
        merge_totals,
        "doc_id BIGINT, variant BIGINT, copies BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, lift DOUBLE",
    )


def _resolve_requests(batch: pa.RecordBatch) -> np.ndarray:
    """Join a shard's requests to its entries and return their contributions, passing existing totals through."""
    entries = unpack_binary(batch["entries"], _ENTRY_DTYPE)[0]
    requests = unpack_binary(batch["requests"], _REQUEST_DTYPE)[0]
    entry_indices = pd.Index(entries["key"]).get_indexer(requests["key"])
    hits = np.flatnonzero(entry_indices >= 0)
    text_keys = {name: requests[name][hits] for name, _ in _TEXT_KEY_FIELDS}
    resolved = _to_records(
        _TOTAL_DTYPE,
        pa.record_batch(
            text_keys | _entry_contributions(entries.take(entry_indices[hits]))
        ),
    )
    return np.concatenate([resolved, unpack_binary(batch["totals"], _TOTAL_DTYPE)[0]])


def _entry_contributions(entries: np.ndarray) -> dict[str, np.ndarray]:
    """Return each entry's contribution to the totals. Only unigrams have log counts, so these identify known words."""
    is_word = entries["log_counts"] > 0
    return {
        "n_known": is_word.astype(np.int64),
        "log_counts": entries["log_counts"],
        "lift": entries["lift"],
    }


def _sum_by_text(totals: np.ndarray) -> np.ndarray:
    order = np.lexsort((totals["variant"], totals["doc_id"]))
    starts = run_offsets(totals["doc_id"][order], totals["variant"][order])[:-1]
    sums = totals.take(order[starts])
    for name, _ in _SUM_FIELDS:
        sums[name] = np.add.reduceat(totals[name][order], starts)
    return sums


def _hash_text_keys(totals: np.ndarray) -> np.ndarray:
    return combine(totals["doc_id"].view(np.uint64), totals["variant"].view(np.uint64))


def _to_records(dtype: np.dtype, table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert an Arrow table to a structured array, filling missing fields with zeros."""
    records = np.zeros(len(table), dtype)
    for name in table.column_names:
        records[name] = table[name].to_numpy()
    return records
