"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Every output shard samples how many
of its slots go to each source. A pseudorandom permutation, different for each epoch, maps a source's n-th slot to a
block index, and a join on that index finds the block's documents. No step sorts an entire source in a single task,
and texts are shuffled only when the requested output needs them.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.functions.once import let
from wattloom.llm.arrays import combine, mix64, concat_ranges
from wattloom.llm.batches import Columns, map_partitions
from wattloom.llm.words import WORD_PATTERN
from wattloom.session import materialize, get_shuffle_partitions

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 4
_SHARDS_PER_GROUP = 64
_WORD_AND_SPACE = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"
_DOC_COLUMNS = ["doc_id", "content", "source_no", "start", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mixture of ``share`` times the corpus word count, using each word at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixturePlan:
    """An assignment of document segments to output shards and slots.

    ``placed`` holds each document's start offset within its source. Each row of ``segments`` assigns ``length`` words
    of a document, starting at word ``first``, to a ``slot`` of a ``shard``.
    """

    docs: DataFrame
    layout: MixConfig
    placed: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``, including repeats."""
        sampled_words = self.segments.groupBy("source_no", "start", "size").agg(
            F.sum("length").alias("taken")
        )
        return self.placed.join(
            sampled_words, ["source_no", "start", "size"], "left"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return packed blocks: ``shard``, ``slot``, ``source``, ``n_words`` and ``parts`` (ids and texts in order)."""
        segments = collect_list(struct("shard", "slot", "first", "length")).alias(
            "segments"
        )
        parts = _map_segments(lambda segment, text: segment.withField("text", text))
        return (
            self._with_rows(self.segments.groupBy(*_DOC_COLUMNS).agg(segments))
            .select("doc_id", "start", "row.source", inline(parts))
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum("length").alias("n_words"),
                collect_list(struct("start", "doc_id", "text")).alias("parts"),
            )
            .withColumn(
                "parts",
                transform(array_sort("parts"), lambda part: part.dropFields("start")),
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema: one row per sampled document and epoch, with the sampled words."""
        doc_segments = self.segments.groupBy(*_DOC_COLUMNS, "epoch").agg(
            array_sort(collect_list(struct("first", "length"))).alias("segments"),
            F.sum("length").alias("taken"),
        )
        excerpt = array_join(_map_segments(lambda _, text: text), "")
        text = when(col("taken") == col("size"), col("row.text")).otherwise(excerpt)
        return (
            self._with_rows(doc_segments)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _with_rows(self, doc_segments: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            col("doc_id").cast("long").alias("id"),
            _content_hash(self.layout).alias("key"),
            struct("*").alias("row"),
        )
        # The join reuses the deduplication shuffle, so texts are shuffled only once.
        keyed_docs = keyed_docs.withColumn("id", zeroifnull("id")).dropDuplicates(
            ["key", "id"]
        )
        join_condition = (col("key") == col("content")) & (
            col("id") == zeroifnull("doc_id")
        )
        return keyed_docs.join(doc_segments.hint("merge"), join_condition)


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixturePlan:
    """Plan a mixture in which each ``source`` contributes its target word count, rounded to a whole word.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that computes weights
    from the sources in code point order, nulls last. Targets are proportional to the weights but capped at
    ``max_epochs`` times the source's size; any excess is redistributed. The plan is deterministic for the given rows
    and seed. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.

    Null is treated as a regular source. A null, empty or blank text has size 0 and is never sampled; a long text spans
    several blocks. Duplicate rows and rows with a null id count as separate documents. Empty input produces an empty
    mixture. Other columns are ignored, except that ``MixturePlan.documents`` passes them through.
    """
    doc_sizes = materialize(
        docs.select(
            col("doc_id").cast("long"),
            "source",
            _content_hash(config).alias("content"),
            regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = np.array([totals[name] for name in names], np.int64)
    shares = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        config.share * sizes.sum(), np.array(shares, float), config.max_epochs * sizes
    )

    spark = docs.sparkSession
    source_columns = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
    }
    sources = spark.createDataFrame(
        pa.table({**source_columns, "source_size": sizes, "target": targets})
    )
    enriched_docs = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    doc_offsets = materialize(_with_start_offset(enriched_docs))
    slots = _assign_slots(spark, sizes, np.round(targets).astype(np.int64), config)
    return MixturePlan(
        docs,
        config,
        doc_offsets,
        _build_segments(doc_offsets, slots, config.block_words),
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing the excess until no share exceeds its cap."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (total - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], active = caps[over_cap], active & ~over_cap
    return shares


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses cycle walking: a Feistel network over the next even power of two is reapplied until the result is in range.
    """
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ combine(keys[pending] + step, right) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def shard_counts(
    shard: int, quotas: np.ndarray, config: MixConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards and in this shard.

    The shards in a group sample their slots sequentially from the group's remaining quotas, so all quotas are met.
    Groups sample from their parent groups in the same way. Each task replays the few draws that lead to its shard,
    so tasks need no coordination.
    """
    preceding, span = np.zeros_like(quotas), 1
    while span * _SHARDS_PER_GROUP * config.shard_blocks < quotas.sum():
        span *= _SHARDS_PER_GROUP
    while span:
        group, position = divmod(shard // span, _SHARDS_PER_GROUP)
        rng = np.random.default_rng([config.seed, span, group])
        counts = 0
        for _ in range(position + 1):
            preceding = preceding + counts
            quotas = quotas - counts
            counts = _capped_multinomial(
                rng, min(span * config.shard_blocks, quotas.sum()), quotas
            )
        quotas, span = counts, span // _SHARDS_PER_GROUP
    return preceding, quotas


def _capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _content_hash(config: MixConfig) -> Column:
    return xxhash64(
        col("doc_id").cast("long"), isnull("source"), "source", "text", lit(config.seed)
    )


def _with_start_offset(df: DataFrame) -> DataFrame:
    """Add ``start``, each row's word offset in its source in ``content`` order, using a chunked prefix sum."""
    chunk_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    df = df.withColumn("chunk", shiftright("content", 64 - chunk_bits))
    preceding_frame = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source_no").orderBy("chunk").rowsBetween(*preceding_frame)
    )
    chunk_window = (
        Window.partitionBy("source_no", "chunk")
        .orderBy("content", "doc_id")
        .rowsBetween(*preceding_frame)
    )
    chunk_offsets = df.groupBy("source_no", "chunk").agg(
        F.sum(F.sum("size")).over(source_window).alias("skipped")
    )
    start = zeroifnull("skipped") + zeroifnull(F.sum("size").over(chunk_window))
    return (
        df.join(chunk_offsets, ["source_no", "chunk"])
        .withColumn("start", start)
        .drop("chunk", "skipped")
    )


def _assign_slots(
    spark: SparkSession, sizes: np.ndarray, target_words: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign each slot a source block and the number of ``words`` to read from it.

    A source's partial block comes last in each epoch, and its final slot is truncated to meet the target.
    """
    block_words = config.block_words
    full_blocks = sizes // block_words
    epoch_blocks = -(-sizes // block_words)
    epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    quotas = epochs * epoch_blocks - (-remainder // block_words)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            preceding, counts = shard_counts(shard, quotas, config)
            source = np.repeat(np.arange(len(sizes)), counts)
            epoch, index = np.divmod(
                concat_ranges(preceding, counts), epoch_blocks[source]
            )
            keys = combine(
                mix64(source.view(np.uint64) + (config.seed << 32)),
                epoch.view(np.uint64),
            )
            block = index.copy()
            is_full = index < full_blocks[source]
            block[is_full] = permute(
                index[is_full], full_blocks[source[is_full]], keys[is_full]
            )
            yield {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([config.seed, 0, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "words": np.minimum(
                    block_words,
                    target_words[source] - epoch * sizes[source] - index * block_words,
                ),
            }

    num_shards = math.ceil(quotas.sum() / config.shard_blocks)
    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_shuffle_partitions(spark)))
    )
    schema = "shard BIGINT, slot BIGINT, source_no BIGINT, epoch BIGINT, block BIGINT, words BIGINT"
    return map_partitions(shard_ids, generate_slots, schema)


def _build_segments(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    blocks = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words - col("start")
    return (
        doc_offsets.filter("size > 0")
        .select(*_DOC_COLUMNS, explode(blocks).alias("block"))
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("first", greatest(block_start, lit(0)))
        .withColumn("length", least(block_start + col("words"), "size") - col("first"))
        .filter("length > 0")
        .drop("words")
    )


def _map_segments(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(segment, text)`` to each of a row's ``segments``. Words keep their trailing whitespace."""

    def transform_segments(words: Column) -> Column:
        return transform(
            "segments",
            lambda s: func(
                s, array_join(F.slice(words, s["first"] + 1, s["length"]), "")
            ),
        )

    return let(
        regexp_extract_all("row.text", lit(_WORD_AND_SPACE), 0), transform_segments
    )
