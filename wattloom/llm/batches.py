"""Apply vectorised functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.arrays import run_offsets

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: intermediate arrays are tens of times larger than the input text.
_BATCH_BYTES = 2 * 2**20


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` as an Arrow UDF, replacing columns of the same name."""
    spark_schema, arrow_schema = _prepare_arrow_map(rows, schema)

    @arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*columns), arrow_schema).to_struct_array()

    result = compute_udf(*input_cols)
    return rows.withColumns({name: result[name] for name in spark_schema.names})


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches. Columns missing from its output are null."""
    spark_schema, arrow_schema = _prepare_arrow_map(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each record batch."""
    return map_partitions(rows, lambda batches: map(compute, batches), schema)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    *order: str
) -> DataFrame:
    """Call ``compute`` with batches of complete groups, each sorted by ``order``, and the group offsets.

    One call handles many small groups. ``key`` must be numeric and non-null, and the caller must limit group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, key):
            yield compute(batch, run_offsets(batch[key].to_numpy()))

    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key, *order), process_groups, schema
    )


def bounded_sample(
    rows: DataFrame,
    max_rows: int,
    total_rows: Column | int,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> pa.Table:
    """Collect at most ``max_rows`` of ``total_rows``, sampled by the hash column ``key`` regardless of partitioning.

    ``transform`` can shrink the sampled rows on the executors before they are collected.
    """
    rank = (col("key") / 2.0**64 + 0.5) * total_rows
    # Filter before the limit so that each task does not send its own top ``max_rows`` rows.
    return (
        transform(rows.where(rank <= max_rows)).orderBy(rank).limit(max_rows).toArrow()
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches that are sorted by ``key`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _prepare_arrow_map(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    conf = rows.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(
        values: np.ndarray | pa.Array | Sequence, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    null_column = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [
            to_arrow_array(columns.get(field.name, null_column), field.type)
            for field in schema
        ],
        schema=schema,
    )
