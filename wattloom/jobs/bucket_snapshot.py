"""Persisted snapshot of a key-value store, with bulk upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wattloom.operators import buckets
from wattloom.sources.tables import KeyedTable


class BucketSnapshot:
    """The latest mutation for each bucket ID. Deletes are stored as tombstones (rows with a null payload).

    Mutations are ordered by ``seq``, so reapplying one is idempotent. Every write therefore uses the next
    available batch ID, and batch and streaming jobs can alternate writes to the same store.
    """

    def __init__(self, spark: SparkSession, store: str):
        schema = "bucket_id STRING, seq BIGINT, payload BINARY"
        self.table = KeyedTable(
            spark,
            f"{store}/buckets",
            schema,
            ["bucket_id"],
            order=buckets.mutation_order(),
        )

    def read(self) -> DataFrame:
        """Return the current buckets and their payloads, excluding tombstones."""
        return self.table.read().filter(isnotnull("payload"))

    def apply(self, requests: DataFrame) -> int:
        """Apply the write and delete requests. The highest ``seq`` takes precedence, regardless of arrival order."""
        return self.table.upsert(
            buckets.get_latest_mutations(buckets.extract_mutations(requests))
        )

    def upsert(self, put_requests: DataFrame) -> DataFrame:
        """Apply write requests and return the snapshot with the ``action`` taken for each ID."""
        before = col("before")
        action = when(before["payload"].isNull(), "inserted").when(
            before["seq"] < col("seq"), "replaced"
        )
        return (
            self.table.compared_with(self.apply(put_requests))
            .filter(isnotnull("payload"))
            .select(
                "bucket_id", "seq", "payload", action.otherwise("kept").alias("action")
            )
        )

    def delete(self, ids: DataFrame) -> DataFrame:
        """Delete the given IDs regardless of ``seq``, and return the outcome for each requested or remaining ID."""
        requested_ids = ids.select("bucket_id").dropna().distinct()
        batch_id = self.table.upsert(
            self.table.lookup(requested_ids).withColumn("payload", lit(None))
        )
        existing_buckets = self.table.compared_with(batch_id).filter(
            isnotnull("before.payload")
        )
        outcome = (
            when(isnull("before"), "bad request")
            .when(isnull("payload"), "deleted")
            .otherwise("kept")
        )
        return (
            existing_buckets.join(requested_ids, "bucket_id", "full")
            .withColumn("outcome", outcome)
            .select(
                "bucket_id",
                "outcome",
                buckets.status_for_outcome("outcome").alias("status"),
                "payload",
            )
        )
