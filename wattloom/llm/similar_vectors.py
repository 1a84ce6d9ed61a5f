"""Cluster near-duplicate embeddings with an epsilon grid order similarity join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as do their
projections onto any orthonormal axes. Vectors are sorted by grid cell on the leading principal axes. Pairs of
intervals in that order are split recursively, first by Spark down to blocks and then within each task. A pair is
pruned once its bounding boxes are more than epsilon apart.

The join is exact, but pruning depends on the data. When vectors are spread evenly over many dimensions, few pairs can
be pruned and the cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wattloom.llm.arrays import to_list_array, run_offsets, union_sets
from wattloom.llm.batches import Columns, with_arrow_columns, bounded_sample, map_groups
from wattloom.llm.links import with_component
from wattloom.operators.ordered import with_global_row_number
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

_FAN_OUT = 16
_ROUNDING_TOLERANCE = 1e-9
# Smaller blocks do not justify the task overhead.
_MIN_BLOCK_ROWS = 4_096
# Caps a block at 32 MiB of float64 values.
_MAX_BLOCK_VALUES = 2**22


@dataclass(frozen=True)
class GridConfig:
    """Performance settings for the similarity join. None of them affects the result.

    ``axes`` principal axes are fitted on at most ``sample_rows`` vectors. High-dimensional unit vectors barely span
    two epsilons on any axis, so each epsilon is divided into ``cells_per_epsilon`` cells. A task joins two blocks of
    up to ``block_rows`` vectors at a time, and compares intervals of up to ``leaf_rows`` by matrix multiplication.
    """

    axes: int = 12
    sample_rows: int = 4_096
    cells_per_epsilon: int = 4
    block_rows: int = 65_536
    leaf_rows: int = 256

    def rows_per_block(self, num_vectors: int, dimensions: int, cores: int) -> int:
        """Return a block size that gives about two block pairs per core, within the size limits.

        A vector is shuffled once for each block it is paired with, so larger blocks reduce shuffle volume.
        """
        target_rows = max(
            math.ceil(num_vectors / (2 * math.sqrt(cores))), _MIN_BLOCK_ROWS
        )
        return max(
            1, min(target_rows, self.block_rows, _MAX_BLOCK_VALUES // dimensions)
        )


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Link all rows whose ``embedding`` values have cosine similarity of at least ``threshold``, computed in float64.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest id in its
    connected component) and ``kept``. Identical vectors, including duplicate rows, are linked to each other and
    deduplicated before being compared with the rest.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of different
    lengths are not linked to each other. A row with a null id has no links and is kept with a null component. Empty
    input returns no rows, and other columns are ignored.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    points = materialize(
        rows.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    matches = materialize(_similarity_join(points, threshold, grid))

    members = join_lookup(
        rows, points.filter("copies > 1"), ["embedding"], "left"
    ).select(
        "vec_id",
        coalesce("node", "vec_id").alias("node"),
        xxhash64("embedding").alias("point"),
        "copies",
    )
    degrees = materialize(
        matches.groupBy("node", "point").agg(F.sum("links").alias("links"))
    )
    link_counts = join_lookup(members, degrees, ["node", "point"], "left").withColumn(
        "n_links", zeroifnull(col("copies") - 1) + zeroifnull("links")
    )
    edges = matches.select(col("node").alias("a"), col("root").alias("b"))
    return with_component(link_counts, edges, "vec_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def find_candidate_block_pairs(
    boxes: DataFrame, num_blocks: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``left <= right`` whose bounding ``boxes (block, low, high)`` are within ``epsilon``.

    The search runs top-down from the full range of blocks and only subdivides interval pairs within that distance.
    """
    span = 1
    while span * _FAN_OUT < num_blocks:
        span *= _FAN_OUT
    pairs = boxes.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    while span:
        merged_boxes = materialize(_merge_bounding_boxes(boxes, span))
        for side in ("left", "right"):
            first_child = col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = join_lookup(pairs, merged_boxes.toDF(side, f"{side}_box"), [side])
        gaps = zip_with(
            "left_box",
            "right_box",
            lambda a, b: greatest(a.low - b.high, b.low - a.high, lit(0.0)),
        )
        distance = sqrt(aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap))
        pairs = pairs.filter(
            (col("left") <= col("right")) & (distance <= epsilon)
        ).select("left", "right")
        pairs = materialize(pairs.repartition("left", "right"))
        span = span // _FAN_OUT
    return pairs


def _merge_bounding_boxes(boxes: DataFrame, span: int) -> DataFrame:
    """Return the bounding box of each group of ``span`` consecutive blocks, as one range per axis."""
    return (
        boxes.select(
            floor(col("block") / span).alias("part"),
            posexplode(arrays_zip("low", "high")),
        )
        .groupBy("part", "pos")
        .agg(F.min("col.low").alias("low"), F.max("col.high").alias("high"))
        .groupBy("part")
        .agg(array_sort(collect_list(struct("pos", "low", "high"))).alias("box"))
    )


def _similarity_join(
    points: DataFrame, threshold: float, grid: GridConfig
) -> DataFrame:
    """Return the matched points of each candidate block pair, with their ``links`` count and union-find ``root``."""
    epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    cell_width = epsilon / grid.cells_per_epsilon
    num_points, dimensions = points.agg(count("*"), F.max(size("embedding"))).first()
    block_rows = grid.rows_per_block(
        num_points, dimensions or 1, points.sparkSession.sparkContext.defaultParallelism
    )
    points = points.withColumn("point", xxhash64("embedding"))
    sample = bounded_sample(
        points.select("embedding", col("point").alias("key")),
        grid.sample_rows,
        num_points,
    )
    axes = _principal_axes(
        _unit_vectors(sample["embedding"].combine_chunks()), grid.axes
    )

    def project_batch(embeddings: pa.Array) -> Columns:
        coordinates = _project(_unit_vectors(embeddings), axes)
        return {
            "coordinates": to_list_array(
                coordinates.ravel(), grid.axes * np.arange(len(embeddings) + 1)
            )
        }

    projected = with_arrow_columns(
        points, project_batch, "coordinates ARRAY<DOUBLE>", "embedding"
    )
    projected = projected.withColumn(
        "cell", transform("coordinates", lambda value: floor(value / cell_width))
    )
    ordered = with_global_row_number(projected, ["cell", "node", "point"])
    ordered = ordered.withColumn("block", floor((col("position") - 1) / block_rows))
    coordinates = [col("coordinates")[axis] for axis in range(grid.axes)]
    boxes = ordered.groupBy("block").agg(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    )
    pairs = find_candidate_block_pairs(
        materialize(boxes), math.ceil(num_points / block_rows), epsilon
    )
    tiles = pairs.select(
        xxhash64("left", "right").alias("tile"),
        explode(array_distinct(array("left", "right"))).alias("block"),
    )

    def join_tiles(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        sorted_vectors = _SortedVectors(
            batch["embedding"], axes, threshold, epsilon, grid.leaf_rows
        )
        copies, blocks, nodes = (
            batch[name].to_numpy() for name in ("copies", "block", "node")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            block_offsets = start + run_offsets(blocks[start:end])
            for left, right in sorted_vectors.join(
                range(*block_offsets[:2]), range(*block_offsets[-2:])
            ):
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = union_sets(roots, left, right)
        matched = np.flatnonzero(link_counts)
        keys = batch["point"].take(matched)
        return {
            "node": nodes[matched],
            "point": keys,
            "links": link_counts[matched],
            "root": nodes[roots[matched]],
        }

    tile_rows = ordered.drop("cell", "coordinates").join(tiles.hint("merge"), "block")
    return map_groups(
        tile_rows,
        "tile",
        join_tiles,
        "node BIGINT, point BIGINT, links BIGINT, root BIGINT",
        "position",
    )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return the embeddings as a zero-padded matrix of L2-normalized rows."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Rescale first to avoid overflow and underflow when the components are squared.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(sample: np.ndarray, num_axes: int) -> np.ndarray:
    """Return orthonormal PCA axes as columns by decreasing variance, zero-padded if the sample yields too few."""
    axes = np.zeros((sample.shape[1], num_axes))
    if len(sample):
        components = np.linalg.svd(
            sample - sample.mean(axis=0), full_matrices=False
        ).Vh[:num_axes]
        axes[:, : len(components)] = components.T
    return axes


def _project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return vectors[:, : len(axes)] @ axes[: vectors.shape[1]]


class _SortedVectors:
    """In-memory similarity join over vectors sorted in grid order."""

    def __init__(
        self,
        embeddings: pa.Array,
        axes: np.ndarray,
        threshold: float,
        epsilon: float,
        leaf_rows: int,
    ):
        self.threshold = threshold
        self.epsilon = epsilon
        self.leaf_rows = leaf_rows
        self.lengths = embeddings.value_lengths().to_numpy()
        self.vectors = _unit_vectors(embeddings)
        self.coordinates = np.ascontiguousarray(_project(self.vectors, axes).T)
        self.rough = self.vectors.astype(np.float32)
        self.rough_threshold = (
            threshold - (self.vectors.shape[1] + 2) * np.finfo(np.float32).eps
        )
        self.boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}

    def join(
        self, first: range, second: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching index pairs from joining an interval with itself or with a later interval."""
        if first.start >= second.stop or self._distance(first, second) > self.epsilon:
            return
        if max(len(first), len(second)) <= self.leaf_rows:
            yield from self._multiply(
                slice(first.start, first.stop), slice(second.start, second.stop)
            )
        elif len(first) >= len(second):
            for half in _split_interval(first):
                yield from self.join(half, second)
        else:
            for half in _split_interval(second):
                yield from self.join(first, half)

    def _distance(self, first: range, second: range) -> float:
        (low, high), (other_low, other_high) = self._box(first), self._box(second)
        gaps = np.maximum(np.maximum(low - other_high, other_low - high), 0)
        return math.sqrt(gaps @ gaps)

    def _box(self, interval: range) -> tuple[np.ndarray, np.ndarray]:
        if interval not in self.boxes:
            coordinates = self.coordinates[:, interval.start : interval.stop]
            self.boxes[interval] = coordinates.min(axis=1), coordinates.max(axis=1)
        return self.boxes[interval]

    def _multiply(
        self, first: slice, second: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prefilter candidate rows in float32, allowing for rounding error, then verify matches in float64."""
        max_similarity = (self.rough[second] @ self.rough[first].T).max(axis=0)
        if len(
            candidates := first.start
            + np.flatnonzero(max_similarity >= self.rough_threshold)
        ):
            left, right = np.nonzero(
                self.vectors[candidates] @ self.vectors[second].T >= self.threshold
            )
            left = candidates[left]
            right = second.start + right
            is_match = (left < right) & (self.lengths[left] == self.lengths[right])
            yield left[is_match], right[is_match]


def _split_interval(interval: range) -> tuple[range, range]:
    return interval[: len(interval) // 2], interval[len(interval) // 2 :]
