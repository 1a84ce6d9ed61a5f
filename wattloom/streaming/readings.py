"""Streaming jobs for raw files and bronze readings.

Jobs that must handle arbitrarily late readings keep their history in the output table rather than in
Spark's state store, and each micro-batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, struct, window
from pyspark.sql.streaming import DataStreamWriter

from wattloom.functions.time import (
    DAY,
    add_seconds,
    from_micros,
    hour_key,
    time_bucket_index,
)
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.operators.readings import MINUTE_KEY, minute_window, filter_valid_readings
from wattloom.operators.sensor_health import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from wattloom.session import cached
from wattloom.sources.tables import KeyedTable, Table, read_sink
from wattloom.streaming.job import StreamJob


class EtlStream(StreamJob):
    """Updates bronze, silver and gold from the ``listing_stream`` of a folder of fully written raw files.

    The bronze log tracks which files have been processed, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, store: str, late: str = "correct"):
        super().__init__(spark, store, "sensor_etl")
        self.etl = SensorEtl(spark, store, late)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda listing_df, _: self.etl.load_listed(listing_df)
        )

    def result(self) -> DataFrame:
        return self.etl.gold.means()


class MinuteMeans(StreamJob):
    """Appends each minute's mean and evicts its state once the watermark (lagging by ``delay``) passes its end."""

    SCHEMA = "sensor_id STRING, minute_window TIMESTAMP, avg_temperature DOUBLE, records_per_minute INT"

    def __init__(self, spark: SparkSession, store: str, delay: str = "2 minutes"):
        super().__init__(spark, store, "closed_minutes")
        self.delay = delay

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Clamp to the Unix epoch: Spark's watermark starts there and would drop readings from clocks reset to earlier.
        event_time = greatest("ts", from_micros(0)).alias("event_time")
        means_df = (
            filter_valid_readings(stream)
            .select("sensor_id", minute_window(), event_time, "value")
            .withWatermark("event_time", self.delay)
            .groupBy(*MINUTE_KEY, window("event_time", "1 minute"))
            .agg(
                avg("value").alias("avg_temperature"),
                count("*").cast("int").alias("records_per_minute"),
            )
            .drop("window")
        )
        return means_df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return read_sink(self.spark, self.path, self.SCHEMA)


class LatestReadings(StreamJob):
    """Maintains each sensor's latest valid reading and valid reading count. State is one row per sensor."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, "latest_readings")
        schema = "sensor_id STRING, ts TIMESTAMP, value DOUBLE, readings BIGINT"
        self.table = KeyedTable(spark, self.path, schema, ["sensor_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_df = (
            filter_valid_readings(stream)
            .groupBy("sensor_id")
            .agg(
                F.max(struct("ts", "value")).alias("latest"),
                count("*").alias("readings"),
            )
            .select("sensor_id", "latest.*", "readings")
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self.add)

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed sensors. Replayed micro-batches are rewritten so that Spark can commit its state."""
        self.table.upsert(updates_df)

    def result(self) -> DataFrame:
        return self.table.read()


class DistinctReadings(StreamJob):
    """Appends valid readings, deduplicating against the full history with no time limit."""

    KEY = ["sensor_id", "ts", "value"]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, "distinct_readings")
        schema = "sensor_id STRING, ts TIMESTAMP, value DOUBLE"
        self.table = Table(spark, self.path, schema, {"event_hour": hour_key("ts")})

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            filter_valid_readings(stream)
            .select(*self.KEY)
            .writeStream.foreachBatch(self.add)
        )

    def add(self, readings_df: DataFrame, batch_id: int) -> None:
        """Deduplicate one micro-batch and append the readings that are not already stored."""
        self.table.append_unseen(readings_df.distinct(), self.KEY, batch_id)
        self.table.compact_recent()

    def result(self) -> DataFrame:
        return self.table.read()


class Sessions(StreamJob):
    """Groups each sensor's readings into sessions of continuous activity. Late readings extend or merge sessions.

    Sessions are partitioned by UTC day and merged across midnight on read, so a micro-batch scans only its own days.
    """

    KEY = ["sensor_id", "session_start"]

    def __init__(
        self, spark: SparkSession, store: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, store, "sessions")
        schema = "sensor_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, readings BIGINT, total DOUBLE"
        self.table = KeyedTable(
            spark,
            self.path,
            schema,
            self.KEY,
            partitions={"day": time_bucket_index("session_start", DAY)},
        )
        self.gap_seconds = gap_seconds

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            filter_valid_readings(stream)
            .select("sensor_id", "ts", "value")
            .writeStream.foreachBatch(self.add)
        )

    def add(self, readings_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch with the stored sessions it could overlap or extend.

        A session merged into an earlier one leaves a tombstone row with a null ``session_end``.
        """
        with cached(
            build_partial_sessions(readings_df, self.gap_seconds)
        ) as partial_sessions_df:
            earliest_end = add_seconds(F.min("session_start"), -self.gap_seconds)
            cutoffs_df = partial_sessions_df.groupBy("sensor_id").agg(
                earliest_end.alias("reach")
            )
            stored_df = self.table.lookup(partial_sessions_df, ["sensor_id"]).join(
                cutoffs_df, "sensor_id"
            )
            affected_df = stored_df.filter(col("session_end") >= col("reach")).drop(
                "reach"
            )
            merged_df = merge_sessions(
                affected_df.unionByName(partial_sessions_df),
                self.gap_seconds,
                within_days=True,
            )
            self.table.upsert(
                merged_df.join(affected_df.select(*self.KEY), self.KEY, "full"),
                batch_id,
            )

    def result(self) -> DataFrame:
        sessions_df = merge_sessions(
            self.table.read().filter(isnotnull("session_end")), self.gap_seconds
        )
        return sessions_df.withColumn(
            "mean_value", col("total") / col("readings")
        ).drop("total")
