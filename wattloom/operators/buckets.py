"""Replay a key-value service's request log or compact it into a snapshot."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from wattloom.operators.keyed import get_latest_by_key
from wattloom.operators.ordered import with_previous_value
from wattloom.operators.skew import with_hot_key_chunks

METHODS = ("GET", "PUT", "DELETE")
# Status codes returned by the service. It really does return 500 for a successful delete.
STATUS_BY_OUTCOME = {
    "stored": 200,
    "found": 200,
    "not found": 404,
    "deleted": 500,
    "bad request": 400,
}


def status_for_outcome(outcome_col: str) -> Column:
    """Map an outcome column to its HTTP status code."""
    status_map = create_map(
        *(lit(item) for pair in STATUS_BY_OUTCOME.items() for item in pair)
    )
    return try_element_at(status_map, outcome_col)


def is_bucket_request() -> Column:
    """Return whether a request has a bucket id and a supported method. Never null."""
    return isnotnull("bucket_id") & col("method").isin(*METHODS)


def is_mutation() -> Column:
    """Return whether a request is a write or a delete."""
    return isnotnull("bucket_id") & col("method").isin("PUT", "DELETE")


def _put_payload() -> Column:
    return when(col("method") == "PUT", coalesce("payload", lit(b"")))


def extract_mutations(requests: DataFrame) -> DataFrame:
    """Return the ``bucket_id``, ``seq`` and ``payload`` of each write and delete. A null payload is a tombstone."""
    return requests.filter(is_mutation()).select(
        "bucket_id", "seq", _put_payload().alias("payload")
    )


def mutation_order() -> list[Column]:
    """Return the sort keys for mutations. A bulk delete reuses the ``seq`` of the write it removes and sorts after it."""
    return [col("seq"), isnull("payload")]


def get_latest_mutations(mutations: DataFrame) -> DataFrame:
    """Return the latest mutation per id. Tombstones are kept so that older, late-arriving writes are ignored."""
    return get_latest_by_key(mutations, ["bucket_id"], mutation_order())


def snapshot(requests: DataFrame) -> DataFrame:
    """Return the state of the store after applying the requests."""
    return get_latest_mutations(extract_mutations(requests)).filter(
        isnotnull("payload")
    )


def look_up(store: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the GET response for each distinct ``bucket_id``. An empty payload is a valid value."""
    error = when(isnull("payload"), "not found")
    return (
        ids.select("bucket_id")
        .dropna()
        .distinct()
        .join(store, "bucket_id", "left")
        .withColumn("outcome", error.otherwise("found"))
        .select(
            "bucket_id",
            status_for_outcome("outcome").alias("status"),
            "payload",
            error.alias("error"),
        )
    )


def _with_responses(requests: DataFrame) -> DataFrame:
    """Return bucket requests with their response and ``last_change``, the id's previous mutation (null if none)."""
    chunked_requests = with_hot_key_chunks(
        requests.filter(is_bucket_request()), "bucket_id", "seq", "chunk"
    )
    mutation = when(is_mutation(), struct(_put_payload().alias("payload")))
    method = col("method")
    is_missing = isnull("last_change.payload")
    outcome = (
        when(method == "PUT", "stored")
        .when(method == "GET", when(is_missing, "not found").otherwise("found"))
        .otherwise(when(is_missing, "bad request").otherwise("deleted"))
    )
    return (
        with_previous_value(
            chunked_requests, "bucket_id", "seq", col("chunk"), mutation, "last_change"
        )
        .withColumn("outcome", outcome)
        .withColumn("status", status_for_outcome("outcome"))
    )


def _nullify_payloads(requests: DataFrame) -> DataFrame:
    return requests.withColumn("payload", lit(None).cast("binary"))


def replay_requests(requests: DataFrame) -> DataFrame:
    """Replay bucket requests against an empty store, adding each response's ``status``, ``outcome`` and ``body``."""
    body = when(col("method") == "GET", col("last_change.payload"))
    return _with_responses(requests).select(
        *requests.columns, "status", "outcome", body.alias("body")
    )


def with_status(requests: DataFrame) -> DataFrame:
    """Add the replayed ``status`` to all requests, null for other routes and methods. Does not read payloads."""
    without_payloads = _nullify_payloads(requests)
    replayed = _with_responses(without_payloads).select(
        *without_payloads.columns, "status"
    )
    return replayed.unionByName(
        without_payloads.filter(~is_bucket_request()), allowMissingColumns=True
    ).drop("payload")


def summarize_error_causes(requests: DataFrame) -> DataFrame:
    """Aggregate error responses by endpoint and ``cause``, the state of the id at request time."""
    cause = (
        when(col("outcome") == "deleted", "delete succeeded")
        .when(isnull("last_change"), "id never changed before")
        .otherwise("id already deleted")
    )
    return (
        _with_responses(_nullify_payloads(requests))
        .filter(col("status") >= HTTPStatus.BAD_REQUEST.value)
        .groupBy("path", "method", "status", cause.alias("cause"))
        .agg(
            count("*").alias("requests"),
            count_distinct("bucket_id").alias("ids"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
