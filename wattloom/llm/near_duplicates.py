"""Cluster near-duplicate documents with b-bit MinHash.

Documents with identical shingle sets are deduplicated to one representative. Representatives that share an LSH band
key are candidates. Their packed signatures are compared by popcount, and texts are joined in for exact verification
only for documents with a likely match.

Pairs are never materialized as rows. Candidates are partitioned into bounded-size tiles, each of which returns a
spanning forest. The first round links documents in large buckets block by block, in linear time. The second covers
every candidate pair that is still in different components and not provably dissimilar. This loses no links while
avoiding all-pairs comparisons within a large component or among many documents that only share a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine,
    to_list_array,
    mix64,
    concat_ranges,
    row_sums,
    union_sets,
    unpack_binary,
    to_uint64,
)
from wattloom.llm.batches import Columns, map_batches, map_groups
from wattloom.llm.links import with_component
from wattloom.llm.minhash import MinHashConfig
from wattloom.llm.overlap_bound import find_cross_component_candidates
from wattloom.operators.components import connected_components
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

# Minimum document weight, in shingles. This also bounds the number of documents per block.
_MIN_DOC_WEIGHT = 1_024
_LARGE_BUCKET_SIZE = 8
_FIRST_ROUND_BUCKETS = 3


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_shingles: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    Every match is verified against the full shingle sets of the untruncated texts. A tile holds two blocks of about
    ``block_shingles`` shingles each, or more if a single text is longer. This setting does not affect the results.

    A null, empty or blank text never matches. Neither does a row with a null id, which is kept with a null component.
    Rows that share an id are treated as one document that can match on any of their texts, and each produces an output
    row. Empty input produces empty output, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    exact_duplicates = materialize(
        sketches.groupBy("content")
        .agg(F.min("doc_id").alias("original"), count("content").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )

    def with_node(*columns: str) -> DataFrame:
        joined = join_lookup(
            sketches.select("doc_id", "n_shingles", "content", *columns),
            exact_duplicates,
            ["content"],
            "left",
        )
        return joined.withColumn("node", coalesce("original", "doc_id"))

    members = _bucket_members(
        with_node("bands").filter("node = doc_id AND n_shingles > 0")
    )
    candidate_ids = materialize(members.select("doc_id").distinct())
    signatures, texts = (
        materialize(join_lookup(df, candidate_ids, ["doc_id"]).distinct())
        for df in (sketches.select("doc_id", "signature"), texts)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = _screen(tiles.join(signatures.hint("merge"), "doc_id"), minhash)
        return _verify_candidates(
            candidates.join(texts.hint("merge"), "doc_id"), minhash
        )

    components = materialize(
        connected_components(find_edges(_large_bucket_tiles(members, block_shingles)))
    )
    pools = _prune_pools(
        _build_candidate_pools(members, components), texts, minhash, block_shingles
    )
    edges = components.toDF("a", "b").union(
        find_edges(_pool_tiles(pools, block_shingles))
    )
    duplicate_ids = materialize(sketches.groupBy("doc_id").count().filter("count > 1"))
    edges = edges.union(
        join_lookup(with_node(), duplicate_ids, ["doc_id"]).select("doc_id", "node")
    )
    return with_component(with_node(), edges, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by text.

    All columns are preserved, and rows with a null id are always kept.
    """
    duplicate_flags = materialize(
        find_near_duplicates(docs, minhash)
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("doc_id").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .drop("rows")
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unique_docs = (
        join_lookup(keyed_docs, duplicate_flags, ["doc_id"], "left")
        .filter("kept IS NULL")
        .select("row.*")
    )
    duplicate_ids = duplicate_flags.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    first_per_id = (
        join_lookup(keyed_docs, duplicate_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")))
    )
    return unique_docs.union(first_per_id.toDF("doc_id", "row").select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Compute the MinHash signature and LSH band keys for each text.

    ``content`` is a 128-bit hash of the shingle set, or null for rows that cannot match (null id or no shingles).
    """

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        minima = minhash.minima(shingles, offsets)
        unit_offsets = np.arange(len(offsets))
        content = np.column_stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
        )
        signatures = minhash.signatures(minima)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "content": to_binary_array(content.ravel(), 2 * unit_offsets),
            "signature": to_binary_array(
                signatures.ravel(), signatures.shape[1] * unit_offsets
            ),
            "bands": to_list_array(
                minhash.band_keys(minima).ravel().view(np.int64),
                minhash.bands * unit_offsets,
            ),
        }

    schema = "doc_id BIGINT, n_shingles BIGINT, content BINARY, signature BINARY, bands ARRAY<BIGINT>"
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return map_batches(texts, sketch_batch, schema).withColumn(
        "content", when(can_match, col("content"))
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with the bucket's ``size`` and total weight (``load``)."""
    postings = representatives.select(
        "doc_id",
        greatest("n_shingles", lit(_MIN_DOC_WEIGHT)).alias("weight"),
        explode("bands").alias("band"),
    )
    buckets = postings.groupBy("band").agg(
        count("*").alias("size"), F.sum("weight").alias("load")
    )
    return materialize(
        join_lookup(
            postings, materialize(buckets.filter("size > 1")), ["band"]
        ).distinct()
    )


def _large_bucket_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document in a large bucket to one random block in each of its largest buckets and in its smallest.

    The largest buckets overlap, which connects large clusters. The smallest is the most likely to contain a match
    specific to that document.
    """
    doc_window = Window.partitionBy("doc_id")
    rank = row_number().over(doc_window.orderBy(desc("size"), "band"))
    in_large_bucket = F.max("size").over(doc_window) > _LARGE_BUCKET_SIZE
    block = _assign_block("band", ceil(col("load") / block_shingles))
    return (
        members.withColumn(
            "chosen",
            in_large_bucket
            & ((rank <= _FIRST_ROUND_BUCKETS) | (rank == count("*").over(doc_window))),
        )
        .filter("chosen")
        .select(
            xxhash64("band", block).alias("tile"),
            "doc_id",
            col("doc_id").alias("component"),
        )
    )


def _build_candidate_pools(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pool the members of buckets that still span multiple components by ``hub``, the highest-weight component.

    Buckets with the same hub form one pool, which avoids comparing the same pair once per band.
    """
    labelled = join_lookup(
        members, components.toDF("doc_id", "component"), ["doc_id"], "left"
    ).select(
        "band", "doc_id", "weight", coalesce("component", "doc_id").alias("component")
    )
    hubs = materialize(
        labelled.groupBy("band", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("band")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("hub"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    return materialize(join_lookup(labelled, hubs, ["band"]).drop("band").distinct())


def _prune_pools(
    pools: DataFrame, texts: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Remove documents that cannot match another component from large pools.

    Pools whose non-hub documents fit in one block are left unchanged, since comparing them takes linear time.
    """
    pool_weights = (
        pools.filter("component != hub")
        .groupBy("hub")
        .agg(F.sum("weight").alias("load"))
    )
    large_pools = materialize(pool_weights.filter(col("load") > block_shingles))
    if large_pools.isEmpty():
        return pools
    flagged = join_lookup(pools, large_pools, ["hub"], "left")
    docs_to_check = materialize(
        flagged.filter("load IS NOT NULL").select("doc_id", "component").distinct()
    )
    candidates = find_cross_component_candidates(
        join_lookup(texts, docs_to_check, ["doc_id"]), minhash
    ).withColumn("hopeful", lit(True))
    pruned_pools = join_lookup(
        flagged, materialize(candidates), ["doc_id"], "left"
    ).filter("load IS NULL OR hopeful")
    return pruned_pools.select(*pools.columns)


def _pool_tiles(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each non-hub block with every other block in its pool, skipping hub-to-hub pairs."""
    is_non_hub = col("component") != col("hub")

    def count_blocks(condition: Column) -> Column:
        return greatest(
            ceil(F.sum(when(condition, col("weight"))) / block_shingles), lit(1)
        )

    block_counts = pools.groupBy("hub").agg(
        count_blocks(is_non_hub).alias("outer"),
        count_blocks(~is_non_hub).alias("inner"),
    )
    non_hub_blocks = col("outer")
    hub_blocks = col("inner")
    return (
        join_lookup(pools, materialize(block_counts), ["hub"])
        .withColumn(
            "own",
            when(is_non_hub, _assign_block("hub", non_hub_blocks)).otherwise(
                non_hub_blocks + _assign_block("hub", hub_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_non_hub, non_hub_blocks + hub_blocks).otherwise(
                        non_hub_blocks
                    )
                    - 1,
                )
            ),
        )
        .filter("own != other")
        .select(
            xxhash64("hub", sort_array(array("own", "other"))).alias("tile"),
            "doc_id",
            "component",
        )
    )


def _assign_block(group_column: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(group_column, "doc_id"), num_blocks)


def _screen(tiles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Keep rows whose signature indicates a likely match in the same tile."""

    def filter_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _TileBatch(batch, offsets, minhash).plausible_pairs():
            is_candidate[left] = is_candidate[right] = True
        return {name: batch[name].filter(is_candidate) for name in batch.column_names}

    return map_groups(
        tiles,
        "tile",
        filter_batch,
        "tile BIGINT, doc_id BIGINT, component BIGINT, signature BINARY",
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return each tile's spanning forest as edges ``(a, b)``."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        tiles = _TileBatch(batch, offsets, minhash)
        shingle_sets = _SharedShingles(batch, minhash)
        initial_roots = tiles.roots
        for left, right in tiles.plausible_pairs():
            tiles.roots = union_sets(tiles.roots, *shingle_sets.alike(left, right))
        merged = np.flatnonzero(
            (initial_roots == np.arange(len(batch))) & (tiles.roots != initial_roots)
        )
        components = batch["component"].to_numpy()
        return {"a": components[tiles.roots[merged]], "b": components[merged]}

    return map_groups(candidates, "tile", verify_batch, "a BIGINT, b BIGINT")


class _TileBatch:
    """A batch of tiles for vectorized comparison. ``roots`` holds the union-find root of each row."""

    def __init__(
        self, batch: pa.RecordBatch, offsets: np.ndarray, minhash: MinHashConfig
    ):
        self.bounds, self.minhash = offsets, minhash
        self.signatures = unpack_binary(batch["signature"], np.uint64)[0].reshape(
            len(batch), -1
        )
        group_keys = combine(to_uint64(batch["tile"]), to_uint64(batch["component"]))
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        self.roots = first_indices[group_ids]

    def plausible_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of unconnected rows whose estimated similarity meets the cutoff.

        Each iteration compares one row per tile with the later rows in that tile.
        """
        left = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        right = np.arange(self.bounds[-1])
        while len(remaining := np.flatnonzero(right > left)):
            left, right = left[remaining], right[remaining]
            unconnected = np.flatnonzero(self.roots[left] != self.roots[right])
            if len(unconnected):
                estimates = self.minhash.estimate(
                    self.signatures[left[unconnected]],
                    self.signatures[right[unconnected]],
                )
                if len(similar := unconnected[estimates >= self.minhash.cutoff]):
                    yield left[similar], right[similar]
            left = left + 1


class _SharedShingles:
    """Shingle sets for a batch of tiles. Shingles unique to one row of a tile are counted but not stored."""

    def __init__(self, batch: pa.RecordBatch, minhash: MinHashConfig):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        self.minhash = minhash
        self.sizes = np.diff(offsets)
        encoded = pa.array(
            shingles ^ np.repeat(to_uint64(batch["tile"]), self.sizes)
        ).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        self.numbers = shingle_ids[is_shared]
        self.counts = row_sums(is_shared, offsets, np.int64)
        self.starts = lengths_to_offsets(self.counts)
        self.marks = np.zeros(len(encoded.dictionary), bool)

    def alike(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that meet the Jaccard threshold. ``left`` must reference at most one row per tile."""
        size_sums = self.sizes[left] + self.sizes[right]
        can_match = self.minhash.reaches_threshold(
            np.minimum(self.counts[left], self.counts[right]), size_sums
        )
        left, right = left[can_match], right[can_match]
        left_shingles = self._of(np.unique(left))
        self.marks[left_shingles] = True
        intersection_sizes = row_sums(
            self.marks[self._of(right)],
            lengths_to_offsets(self.counts[right]),
            np.int64,
        )
        self.marks[left_shingles] = False
        is_match = self.minhash.reaches_threshold(
            intersection_sizes, size_sums[can_match]
        )
        return left[is_match], right[is_match]

    def _of(self, rows: np.ndarray) -> np.ndarray:
        return self.numbers[concat_ranges(self.starts[rows], self.counts[rows])]
