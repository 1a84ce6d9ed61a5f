"""A linear-time prefilter, with no false negatives, that prunes documents with too many unique shingles.

To match, a document must share at least the threshold fraction of its shingles with another. Documents that collide in
LSH buckets only through a common passage miss that bound even against all other components combined, so need no pairing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from wattloom.llm.arrays import row_sums, run_offsets, unpack_binary
from wattloom.llm.batches import Columns, map_groups, map_partitions
from wattloom.llm.minhash import MinHashConfig
from wattloom.llm.packing import pack_by_shard, shard_count
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

# A shingle, one component that contains it, and whether it also occurs in another component.
_OCCURRENCE_DTYPE = np.dtype(
    [("shingle", np.uint64), ("component", np.int64), ("shared", bool)]
)
_SHUFFLE_SCHEMA = "shard BIGINT, uses BINARY, doc_id BIGINT, component BIGINT, size BIGINT, shared BIGINT"


def find_cross_component_candidates(
    docs: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the ``doc_id`` of each ``(doc_id, component, text)`` row sharing enough shingles with other components.

    Each batch flags the shingles it sees in multiple components and deduplicates shingles before the shuffle. Shingles
    found to be shared only after the shuffle count towards every document in their component.
    """
    num_shards = shard_count(docs.sparkSession)

    def emit_counts_and_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            shingles, offsets = minhash.shingle_sets(batch["text"])
            records = np.zeros(len(shingles), _OCCURRENCE_DTYPE)
            records["shingle"], records["component"] = shingles, np.repeat(
                batch["component"].to_numpy(), np.diff(offsets)
            )
            merged, is_shared = _merge(records)
            counts = {
                "size": np.diff(offsets),
                "shared": row_sums(is_shared, offsets, np.int64),
            }
            yield {"doc_id": batch["doc_id"], "component": batch["component"], **counts}
            yield pack_by_shard(merged["shingle"], num_shards, uses=merged)

    def count_newly_shared(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        records, _ = unpack_binary(batch["uses"], _OCCURRENCE_DTYPE)
        components, counts = np.unique(
            records["component"][_merge(records)[1] & ~records["shared"]],
            return_counts=True,
        )
        return {"component": components, "late": counts}

    map_output = materialize(
        map_partitions(docs, emit_counts_and_shingles, _SHUFFLE_SCHEMA)
    )
    newly_shared = map_groups(
        map_output.select("shard", "uses").dropna(),
        "shard",
        count_newly_shared,
        "component BIGINT, late BIGINT",
    )
    newly_shared = materialize(
        newly_shared.groupBy("component").agg(F.sum("late").alias("late"))
    )
    return (
        join_lookup(
            map_output.drop("shard", "uses").dropna(),
            newly_shared,
            ["component"],
            "left",
        )
        .filter(
            100 * (col("shared") + zeroifnull("late")) >= minhash.percent * col("size")
        )
        .select("doc_id")
        .distinct()
    )


def _merge(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``records`` deduplicated by shingle, and a mask of the input records whose shingle is shared."""
    order = np.argsort(records["shingle"])
    runs = run_offsets(records["shingle"][order])
    components = records["component"][order]
    merged = records.take(order[runs[:-1]])
    is_shared = np.zeros(len(records), bool)
    is_other_component = components != np.repeat(merged["component"], np.diff(runs))
    merged["shared"] = (
        row_sums(is_other_component | records["shared"][order], runs, np.int64) > 0
    )
    is_shared[order] = np.repeat(merged["shared"], np.diff(runs))
    return merged, is_shared
