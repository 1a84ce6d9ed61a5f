"""Streaming jobs over the request log of the key-value service."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, pmod, when, xxhash64
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from wattloom.functions.time import hour_key
from wattloom.jobs.bucket_snapshot import BucketSnapshot
from wattloom.operators import buckets, request_metrics
from wattloom.operators.keyed import sum_by_key
from wattloom.session import STATE_SETTINGS, cached, defaults
from wattloom.sources.tables import KeyedTable
from wattloom.streaming.job import StreamJob

# Determines each id's grouping key in the state store, so it must not change for an existing checkpoint.
_NUM_ID_GROUPS = 4_096
# Number of Arrow batches a task aggregates at a time (a few MiB of ids).
_BATCHES_AT_ONCE = 16
_MUTATING_METHODS = ("PUT", "DELETE")


class BucketState(StreamJob):
    """Maintains a durable snapshot of the key-value store. Tolerates out-of-order and duplicate requests."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, "buckets")
        self.snapshot = BucketSnapshot(spark, store)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        mutations_df = stream_df.filter(buckets.is_mutation()).select(
            "bucket_id", "seq", "method", "payload"
        )
        return mutations_df.writeStream.foreachBatch(
            lambda batch_df, _: self.snapshot.apply(batch_df)
        )

    def result(self) -> DataFrame:
        return self.snapshot.read()


class RequestMetrics(StreamJob):
    """Aggregates request counts and durations by time window, path, method and status.

    A request's status depends on prior requests, so micro-batches must arrive in ``seq`` order. Stored ids
    are tracked in Spark's state store, and each micro-batch looks up only the ids it references.
    """

    def __init__(self, spark: SparkSession, store: str, step_seconds: int = 10):
        super().__init__(spark, store, "request_metrics")
        schema = (
            "window_start TIMESTAMP, path STRING, method STRING, status INT, "
            "requests BIGINT, timed BIGINT, duration_sum_s DOUBLE"
        )
        key_cols = ["window_start", *request_metrics.SERIES_KEY]
        self.totals = KeyedTable(
            spark,
            self.path,
            schema,
            key_cols,
            sum_by_key(*key_cols),
            {"hour": hour_key("window_start")},
        )
        self.step_seconds = step_seconds

    def start(
        self, stream_df: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query with RocksDB, the only state store that stores map entries separately."""
        with defaults(stream_df.sparkSession, STATE_SETTINGS):
            return super().start(stream_df, trigger_seconds)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        with_prior_writes_df = stream_df.drop("payload").unionByName(
            _get_prior_writes(stream_df), allowMissingColumns=True
        )
        return with_prior_writes_df.writeStream.outputMode("update").foreachBatch(
            self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Derive statuses and upsert totals for one micro-batch. Prior writes have a null ``ts`` and are not recounted."""
        with cached(batch_df):
            # Force evaluation: state only updates when rows are computed, and a retried batch skips the write.
            batch_df.count()
            current_requests_df = buckets.with_status(batch_df).filter(isnotnull("ts"))
            self.totals.upsert(
                request_metrics.compute_duration_totals(
                    current_requests_df, self.step_seconds
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return request_metrics.with_mean_duration(self.totals.read())


class _StoredIds(StatefulProcessor):
    """Maps each stored id in a group to its latest PUT's ``seq``. Entries are read, updated and removed individually."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getMapState("stored", "id BINARY", "seq BIGINT")

    def handleInputRows(
        self, key: tuple[int], rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        latest_mutations: dict[bytes, tuple] = {}
        for row in rows:
            mutations = (
                (row[method], method)
                for method in _MUTATING_METHODS
                if row[method] is not None
            )
            latest_mutations[row.id] = max(
                [latest_mutations.get(row.id, ()), *mutations]
            )

        has_state = self.stored.exists()
        for bucket_id, mutation in latest_mutations.items():
            prior_write = self.stored.getValue((bucket_id,)) if has_state else None
            match mutation:
                case (seq, "PUT"):
                    self.stored.updateValue((bucket_id,), (seq,))
                case (_, "DELETE") if prior_write:
                    self.stored.removeKey((bucket_id,))
            if prior_write:
                yield Row(id=bucket_id, seq=prior_write[0])


def _get_prior_writes(requests_df: DataFrame) -> DataFrame:
    """Return the latest prior PUT for each id in a micro-batch that is still stored from earlier batches.

    The state for an id is that PUT's ``seq``, and a DELETE removes it. Each task pre-aggregates to the latest PUT
    and DELETE per id, so a hot key sends only a few rows to the stateful processor. Python call overhead far
    exceeds the cost of processing one id, so ids are hashed into groups.
    """

    def aggregate_max_seq_by_method(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_AT_ONCE):
            grouped_by_id = pa.Table.from_batches(chunk).group_by(
                "id", use_threads=False
            )
            max_seqs = grouped_by_id.aggregate(
                [(method, "max") for method in _MUTATING_METHODS]
            )
            yield from pa.table(
                {"id": max_seqs["id"]}
                | {name: max_seqs[f"{name}_max"] for name in _MUTATING_METHODS}
            ).to_batches()

    # Cast ids to binary so they reach Python unchanged even if they are not valid UTF-8.
    bucket_requests_df = requests_df.filter(buckets.is_bucket_request()).select(
        col("bucket_id").cast("binary").alias("id"),
        *(
            when(col("method") == method, col("seq")).alias(method)
            for method in _MUTATING_METHODS
        ),
    )
    return (
        bucket_requests_df.mapInArrow(
            aggregate_max_seq_by_method, bucket_requests_df.schema
        )
        .withColumn("id_group", pmod(xxhash64("id"), _NUM_ID_GROUPS))
        .groupBy("id_group")
        .transformWithState(_StoredIds(), "id BINARY, seq BIGINT", "update", "none")
        .selectExpr("string(id) AS bucket_id", "'PUT' AS method", "seq")
    )
