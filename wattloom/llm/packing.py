"""Shuffle per-token records as packed arrays, which is much cheaper than shuffling one row per record.

Each task hash-partitions its records into shards and emits one binary value per shard.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

from wattloom.llm.arrays import to_binary_array, run_offsets
from wattloom.llm.batches import Columns
from wattloom.session import get_shuffle_partitions

_SHARDS_PER_PARTITION = 4
_BUFFER_BYTES = 16 * 2**20


def shard_count(spark: SparkSession) -> int:
    """Return a shard count large enough to balance the shuffle partitions."""
    return _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)


def pack_by_shard(
    hashes: np.ndarray, num_shards: int, **columns: np.ndarray
) -> Columns:
    """Hash-partition records into one row per ``shard``, packing each column into a binary value."""
    shard_ids = (hashes >> 32) * num_shards >> 32
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return {"shard": shard_ids[order[offsets[:-1]]], **packed}


def buffer_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis until the buffer fills, to improve pre-aggregation before a shuffle."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            chunk = np.hstack(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffered_bytes:
        yield np.hstack(buffer)
