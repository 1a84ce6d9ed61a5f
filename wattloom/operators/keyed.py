"""Deduplication, aggregation and filtering by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Each task shuffles only one row per key, even for hot keys."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def sum_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that sums all non-key columns per key, for merging partial totals."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def semi_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    distinct_keys = other.select(
        *(col(name).alias(f"_wanted_{name}") for name in keys)
    ).distinct()
    return df.join(
        distinct_keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys],
        "left_semi",
    )


def filter_to_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter to the min/max ``key`` range of ``other``. Unlike a join, this predicate is pushed down to the scan."""
    return df.filter(col(key).between(*other.agg(F.min(key), F.max(key)).first()))
