"""Plans for the key-value service's request log.

Responses are not logged. They are derived by replaying the requests in ``seq`` order against an empty store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.operators import buckets, request_metrics
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table, stream_table
from wattloom.streaming.requests import BucketState, RequestMetrics


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storage_requests")


def bucket_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to reconstruct each request's response status and body.

    PUT returns 200. GET returns 200 or 404. DELETE returns 400 if the id is missing and 500 on success,
    a bug in the service that the replay preserves.
    """
    return buckets.replay_requests(_read_requests(spark, data_dir)).select(
        "seq", "bucket_id", "status", "outcome", "body"
    )


def bucket_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every id from the GET requests in the store's final state.

    Returns one row per id: 200 with its value, which may be empty, or 404.
    """
    requests = _read_requests(spark, data_dir)
    return buckets.look_up(
        buckets.snapshot(requests), requests.filter(col("method") == "GET")
    )


def bucket_state_stream(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain a durable replica of the store from the stream of writes and deletes.

    Changes may arrive out of order: a late write never restores an id that has a newer delete.
    Returns one row per existing id.
    """
    return BucketState(spark, store or new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "storage_requests")
    )


def request_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    step_seconds: int = 10
) -> DataFrame:
    """Incrementally aggregate request counts and durations by path, method and status from the stream.

    Returns one row per window and series. Requests that the store ignores have a null status, and late
    requests are never dropped.
    """
    job = RequestMetrics(spark, store or new_scratch_path(spark), step_seconds)
    return job.catch_up(stream_table(spark, data_dir, "storage_requests"))


def request_duration(
    spark: SparkSession, data_dir: str, *, step_seconds: int = 60
) -> DataFrame:
    """Backfill request counts and durations by path, method and status from the full log."""
    totals = request_metrics.compute_duration_totals(
        buckets.with_status(_read_requests(spark, data_dir)), step_seconds
    )
    return request_metrics.with_mean_duration(totals)


def request_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's request count and share of endpoint traffic over time, to help locate errors.

    Returns one row per minute, path, method and status.
    """
    return request_metrics.compute_status_shares(
        buckets.with_status(_read_requests(spark, data_dir))
    )


def request_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize error responses by cause, separating client errors from successful deletes.

    Returns one row per path, method, status and ``cause``, with counts of the affected requests and ids.
    """
    return buckets.summarize_error_causes(_read_requests(spark, data_dir))


def request_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cumulative duration histogram that a metrics endpoint would have exposed.

    Returns one counter per series, minute with traffic and upper bound. Each counts all requests through that
    minute with a duration at or below the bound.
    """
    return request_metrics.build_duration_histogram(
        buckets.with_status(_read_requests(spark, data_dir))
    )


def request_latency_quantiles(
    spark: SparkSession, data_dir: str, *, window_seconds: int = 300
) -> DataFrame:
    """Estimate median and tail latency per endpoint over time, along with the exact mean.

    Returns one row per window, path and method. The quantiles have a rank error of at most 0.05%.
    """
    return request_metrics.compute_latency_quantiles(
        _read_requests(spark, data_dir), window_seconds
    )
