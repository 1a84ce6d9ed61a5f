"""Helpers for joins and windows over skewed data, where a few keys hold most of the rows.

Key frequency is measured in shares: equal fractions of the row count, a few per shuffle partition.
A key is hot if it holds at least one share, which bounds the number of hot keys. A frequent-items sketch
detects them in one pass without shuffling rows. It only affects partitioning, never the result.

Spark's AQE skew join optimization is not enough. It does not apply when one side is already
partitioned by the join key, and it uses compressed size, which hides skew from duplicate rows.
"""

import math
import re
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform_values,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattloom.functions.numbers import sum_columns
from wattloom.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
# Target input size per window task. The window and its surrounding aggregations hold many copies of the rows.
WINDOW_BYTES = 16 * 2**20
# Target input size per sort-only task.
SORT_BYTES = 128 * 2**20
MAX_SHARES = 4_096
_SHARES_PER_PARTITION = 4
# This many counters per share keeps the sketch error below a quarter of a share.
_COUNTERS_PER_SHARE = 16
_SALTS_PER_SHARE = 16
_SLOT_BYTES = 8


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    sized: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to a materialized lookup ``table`` that has few rows per key.

    The table is broadcast if its estimated size is small. Otherwise each hot key is salted in proportion
    to its row count, and its lookup rows are replicated for every salt. In that case, ``sized`` also
    estimates the size of ``df`` and sorts it in more tasks than the shuffle partition count if needed.
    """
    if _size_bytes(table) <= BROADCAST_BYTES:
        return df.join(broadcast(table), list(key), how)

    num_tasks = _estimate_sort_tasks(df) if sized else 1

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_tasks > get_shuffle_partitions(df.sparkSession):
            left = left.repartition(num_tasks, *on)
            right = right.repartition(num_tasks, *on)
        return left.join(right.hint("merge"), on, how)

    (hot_keys,) = _aggregate_sketches(
        df, _hot_keys_agg(key, _compute_num_shares(df, num_tasks))
    )
    if not hot_keys:
        return sort_merge_join(df, table, list(key))

    shares = try_element_at(
        map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values()))),
        xxhash64(*key),
    )
    num_salts = when(
        xxhash64(*key).isin(*hot_keys), shares * _SALTS_PER_SHARE
    ).otherwise(1)
    # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), _hashable_row(df)), num_salts)
    )
    cast_lookup_df = table.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in key}
    )
    replicated_df = cast_lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return sort_merge_join(salted_df, replicated_df, [*key, "_salt"]).drop("_salt")


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Inner join two DataFrames, splitting keys with many distinct rows on both sides across tasks.

    Each key's ``left`` rows are hashed into tiles of about ``tile_rows``, and its ``right`` rows are replicated
    to every tile. The partition count is fixed because AQE would coalesce partitions based on input size.
    """
    left = materialize(left)
    tile_key = [*key, "_tile"]
    tile_counts = materialize(
        left.groupBy(*key)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = coalesce("_tiles", lit(1))

    def partition_by_tile(df: DataFrame, tile_id: Column) -> DataFrame:
        tiled_df = (
            join_lookup(df, tile_counts, key, "left")
            .withColumn("_tile", tile_id)
            .drop("_tiles")
        )
        return tiled_df.repartition(get_shuffle_partitions(df.sparkSession), *tile_key)

    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    hashed_tile = pmod(xxhash64(_hashable_row(left)), num_tiles)
    return (
        partition_by_tile(left, hashed_tile)
        .join(partition_by_tile(right, all_tiles).hint("merge"), tile_key)
        .drop("_tile")
    )


def has_hot_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate for the hot keys of ``df``. If there are none, the optimizer prunes dependent branches."""
    (hot_keys,) = _aggregate_sketches(df, _hot_keys_agg(key, _compute_num_shares(df)))
    return xxhash64(*key).isin(*hot_keys) if hot_keys else lit(False)


def estimate_window_tasks(df: DataFrame) -> int:
    """Estimate the task count for a window over ``df``, so that task size stays bounded as the input grows."""
    size = _size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(size / WINDOW_BYTES), min(size // 2**20 + 1, parallelism))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes, as used by this module's size thresholds."""
    return sum_columns(
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in schema
    )


def range_partition_for_sort(
    df: DataFrame, order: Sequence[str], size: int | None = None
) -> DataFrame | None:
    """Range partition ``df`` by ``order``, one range per sort task. Return None if one task is enough.

    Estimating the size takes an extra scan unless ``size``, the sum of ``estimate_row_bytes``, is provided.
    """
    num_tasks = _estimate_sort_tasks(df, size)
    if num_tasks <= 1:
        return None
    tiebreaker = xxhash64(_hashable_row(df, [f"`{name}`" for name in df.columns]))
    return df.repartitionByRange(num_tasks, *order, tiebreaker)


def with_hot_key_chunks(
    df: DataFrame, key: str, order: Column | str, name: str, num_tasks: int = 1
) -> DataFrame:
    """Add the quantile bucket of a numeric, non-null ``order`` as column ``name`` for hot keys; others get null.

    A window partitioned by key and bucket then holds at most about one share per partition. Shares get
    smaller if the window's ``num_tasks`` exceeds the shuffle partition count.
    """
    num_shares = _compute_num_shares(df, num_tasks)
    with_order_df = df.withColumn(
        "_order", (col(order) if isinstance(order, str) else order).cast("double")
    )
    quantiles = percentile_approx(
        "_order", [i / num_shares for i in range(1, num_shares)], 4 * num_shares
    )
    hot_keys, splits = _aggregate_sketches(
        with_order_df, _hot_keys_agg([key], num_shares), quantiles
    )
    if not hot_keys:
        return df.withColumn(name, lit(None).cast("int"))

    bucketizer = Bucketizer(
        splits=[float("-inf"), *sorted(set(splits)), float("inf")],
        inputCol="_order",
        outputCol=name,
    )
    chunk_id = when(xxhash64(key).isin(*hot_keys), col(name).cast("int"))
    return bucketizer.transform(with_order_df).withColumn(name, chunk_id).drop("_order")


def _hashable_row(df: DataFrame, columns: Sequence[str] = ("*",)) -> Column:
    """Pack a row with any column names into a struct, cast to string if it has unhashable map or variant types."""
    row = struct(*columns)
    schema_string = df.schema.simpleString()
    return row.cast("string") if re.search(r"map<|variant[,>]", schema_string) else row


def _estimate_sort_tasks(df: DataFrame, size: int | None = None) -> int:
    return math.ceil((_size_bytes(df) if size is None else size) / SORT_BYTES)


def _compute_num_shares(df: DataFrame, num_tasks: int = 1) -> int:
    return min(
        MAX_SHARES,
        _SHARES_PER_PARTITION * max(num_tasks, get_shuffle_partitions(df.sparkSession)),
    )


def _aggregate_sketches(df: DataFrame, *aggregates: Column) -> Row:
    """Aggregate over a bounded number of partitions, since a single task merges all partial sketches."""
    return df.coalesce(_compute_num_shares(df)).agg(*aggregates).first()


def _hot_keys_agg(key: Sequence[str], num_shares: int) -> Column:
    """Build an aggregate that maps each hot key's hash to the number of whole shares it holds."""
    top_k = call_function(
        "approx_top_k",
        xxhash64(*key),
        lit(num_shares),
        lit(_COUNTERS_PER_SHARE * num_shares),
    )
    shares_by_key = transform_values(
        map_from_entries(top_k), lambda _, n: floor(n * num_shares / count("*"))
    )
    return map_filter(shares_by_key, lambda _, shares: shares > 0)


def _size_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    match kind:
        case StringType() | BinaryType():
            return slot_bytes + zeroifnull(octet_length(value))
        case StructType():
            return slot_bytes + sum_columns(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType():
            array_bytes = aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
            return coalesce(array_bytes, slot_bytes)
        case MapType():
            return _estimate_value_bytes(to_json(value), StringType())
        case _:
            return slot_bytes
