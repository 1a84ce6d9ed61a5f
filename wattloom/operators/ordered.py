"""Order-dependent operations that avoid sorting all rows of a key in one task.

A window partitioned by key alone sends all rows of a hot key to one task. These operations split each
key's rows into chunks, which are contiguous ranges of the sort order. The window runs within each chunk,
and only one or two summary rows per chunk are shuffled by key to handle chunk boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wattloom.functions.time import add_seconds, seconds_between, time_bucket_index
from wattloom.session import materialize


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: str,
    chunk: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows with the same key.

    ``order_by`` must be unique within a key, and ``chunk`` must be non-decreasing in that order. A key
    whose chunk is null on all its rows is not split.
    """
    df = df.withColumns({"_chunk": chunk, "_value": value})
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = Window.partitionBy(key).orderBy("_chunk").rowsBetween(*preceding_frame)
    chunk_window = (
        Window.partitionBy(key, "_chunk")
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    carryover_values = (
        df.filter(col("_chunk").isNotNull())
        .groupBy(key, "_chunk")
        .agg(
            max_by("_value", when(col("_value").isNotNull(), col(order_by))).alias(
                "_last"
            )
        )
        .select(
            key,
            "_chunk",
            last("_last", ignorenulls=True).over(key_window).alias("_carried"),
        )
    )
    return (
        df.withColumn(output_col, last("_value", ignorenulls=True).over(chunk_window))
        .join(carryover_values, [key, "_chunk"], "left")
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_chunk", "_value", "_carried")
    )


def with_recent_value(
    df: DataFrame,
    key: str,
    value: Column,
    output_col: str,
    lookback_seconds: int,
    chunk_seconds: int,
) -> DataFrame:
    """Add the key's previous non-null ``value`` within ``lookback_seconds`` as a ``(ts, value)`` struct.

    Ties on ``ts`` are ordered by value, nulls last. Each row with a value is replicated into later chunks
    that start within ``lookback_seconds`` of it, so chunks can be processed independently.
    """
    source_chunk = time_bucket_index("ts", chunk_seconds)
    last_chunk = time_bucket_index(
        add_seconds("ts", when(value.isNull(), 0).otherwise(lookback_seconds)),
        chunk_seconds,
    )
    chunk_window = Window.partitionBy(key, "_chunk").orderBy(
        "ts", value.asc_nulls_last()
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    point = when(value.isNotNull(), struct("ts", value.alias("value")))
    return (
        df.withColumn("_chunk", explode(sequence(source_chunk, last_chunk)))
        .withColumn(output_col, last(point, ignorenulls=True).over(preceding_window))
        .filter(col("_chunk") == source_chunk)
        .withColumn(
            output_col,
            when(
                seconds_between(col(output_col)["ts"], "ts") <= lookback_seconds,
                col(output_col),
            ),
        )
        .drop("_chunk")
    )


def runs(
    points: DataFrame,
    key: str,
    chunk: Column,
    state: Column,
    run_filter: Column,
    with_peak: bool = True,
) -> DataFrame:
    """Find maximal runs of the same non-null ``state`` in each key's distinct ``(ts, value)`` points (gaps and islands).

    Returns ``state``, ``points``, ``first_ts``, ``last_ts`` and ``next_ts`` (of the first point after the run).
    ``with_peak`` adds ``peak_value`` and its earliest timestamp ``peak_ts``, at the cost of a second sort.
    ``run_filter`` is a predicate on ``state`` and ``points``. Input already partitioned by key and chunk is
    not reshuffled, so callers can bound per-task memory with ``skew.estimate_window_tasks``.
    """
    peak_aggs = [F.min("peak").alias("peak")] if with_peak else []
    chunk_window = Window.partitionBy(key, "chunk").orderBy("ts", "value")
    partial_runs = (
        points.withColumns(
            {
                "chunk": chunk,
                "state": state,
                "peak": struct((-col("value")).alias("depth"), "ts"),
            }
        )
        .withColumns(
            {
                "before": lag("state").over(chunk_window),
                "next_ts": lead("ts").over(chunk_window),
            }
        )
        .withColumn(
            "piece",
            running_count(~col("state").eqNullSafe(col("before")), chunk_window),
        )
        .groupBy(key, "chunk", "piece", "state")
        .agg(
            count("*").alias("points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            _run_end_ts().alias("next_ts"),
            *peak_aggs,
        )
    )

    # Only a chunk's first and last runs can span chunks, so they share one window partition per key (null lane).
    is_boundary = (col("piece") == 1) | col("next_ts").isNull()
    merge_window = Window.partitionBy(key, "lane").orderBy("chunk", "piece")
    is_continuation = (col("piece") == 1) & col("state").eqNullSafe(
        lag("state").over(merge_window)
    )
    merged_runs = (
        partial_runs.filter(is_boundary | run_filter)
        .withColumn("lane", when(~is_boundary, col("chunk")))
        .withColumns(
            {
                "continues": is_continuation,
                "next_ts": coalesce("next_ts", lead("first_ts").over(merge_window)),
            }
        )
        .withColumn("run", running_count(~col("continues"), merge_window))
        .groupBy(key, "lane", "run", "state")
        .agg(
            F.sum("points").alias("points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            _run_end_ts().alias("next_ts"),
            *peak_aggs,
        )
        .filter(run_filter)
    )
    if with_peak:
        merged_runs = merged_runs.withColumns(
            {"peak_value": -col("peak.depth"), "peak_ts": col("peak.ts")}
        )
    return merged_runs.drop("lane", "run", "peak")


def _run_end_ts() -> Column:
    return when(count("next_ts") == count("*"), F.max("next_ts"))


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count the rows matching ``condition`` in an ordered window, up to and including the current row."""
    return count_if(condition).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number using a distributed sort and cumulative per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_part"))
    offsets = sorted_df.groupBy("_part").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    return sorted_df.join(offsets, "_part").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )
