"""Streaming jobs that consume broker messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wattloom.functions.time import minute_key, month_key
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.jobs.sensor_lists import SensorRegistry
from wattloom.operators import messages, sensors
from wattloom.operators.keyed import sum_by_key
from wattloom.session import cached, spread
from wattloom.sources.landing import MinuteFolder
from wattloom.sources.tables import KeyedTable, Table, read_sink
from wattloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


class RawIngest(StreamJob):
    """Writes a topic's messages to ``<store>/raw`` as JSON Lines, partitioned by arrival minute.

    Payloads that are not valid UTF-8 are skipped. Their count appears in each progress report as the
    observed metric ``ingest.undecodable`` and is logged as a warning.
    """

    def __init__(
        self, spark: SparkSession, store: str, topic: str = messages.SENSOR_TOPIC
    ):
        super().__init__(spark, store, "raw")
        self.topic = topic

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines_df = (
            messages.normalize_payloads(messages.filter_by_topic(stream, self.topic))
            .observe(
                "ingest",
                count("line").alias("landed"),
                count_if(isnull("line")).alias("undecodable"),
            )
            .filter(isnotnull("line"))
            .select("line", minute_key("received_at").alias("minute_key"))
        )
        return (
            lines_df.writeStream.format("text")
            .partitionBy("minute_key")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        raw_df = read_sink(
            self.spark, self.path, "value STRING, minute_key STRING", "text"
        )
        return raw_df.select("minute_key", col("value").alias("line"))

    def report(self, progress: StreamingQueryProgress) -> None:
        super().report(progress)
        if (counts := progress.observedMetrics.get("ingest")) and counts["undecodable"]:
            log.warning(
                "skipped %d payloads on %s that are not UTF-8",
                counts["undecodable"],
                self.topic,
            )


def ingest_and_load(
    stream: DataFrame, store: str, topic: str = messages.SENSOR_TOPIC
) -> DataFrame:
    """Ingest a complete message backlog, load it in one ETL cycle and return the gold means.

    Published means are immutable, so for live traffic run ``RawIngest`` and buffered load cycles instead.
    """
    ingest = RawIngest(stream.sparkSession, store, topic)
    etl = SensorEtl(stream.sparkSession, store)
    ingest.catch_up(stream)
    etl.run_cycle(MinuteFolder(ingest.spark, ingest.path), buffer_minutes=None)
    if rejected_count := etl.bronze.rejected.read().count():
        log.warning(
            "%d arrival minutes have bad lines; they are listed in %s",
            rejected_count,
            etl.bronze.rejected.path,
        )
    return etl.gold.means()


class TopicHealth(StreamJob):
    """Tracks message volume and invalid payload counts per topic and arrival minute."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store, "topic_health")
        schema = (
            "topic STRING, minute_start TIMESTAMP, "
            "messages BIGINT, payload_bytes BIGINT, undecodable BIGINT, not_object BIGINT"
        )
        key = ["topic", "minute_start"]
        self.table = KeyedTable(
            spark,
            self.path,
            schema,
            key,
            sum_by_key(*key),
            {"month": month_key("minute_start")},
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of messages to the stored counts."""
        self.table.upsert(messages.topic_health(spread(batch_df)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RangeAlerts(StreamJob):
    """Appends an alert for each message whose value is outside its sensor's range.

    Sensors are reloaded for every micro-batch (from the store's registry by default), so new
    ranges apply without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        read_sensors: Callable[[], DataFrame] | None = None,
        topic: str = messages.SENSOR_TOPIC,
    ):
        super().__init__(spark, store, "range_alerts")
        schema = "sensor_id STRING, ts TIMESTAMP, received_at TIMESTAMP, value DOUBLE, side STRING, excess DOUBLE"
        self.table = Table(spark, self.path, schema)
        self.read_sensors = read_sensors or SensorRegistry(spark, store).sensors
        self.topic = topic

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return messages.filter_by_topic(stream, self.topic).writeStream.foreachBatch(
            self.add
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the alerts for one micro-batch of messages."""
        with cached(messages.extract_readings(spread(batch_df))) as readings_df:
            self.table.append(
                sensors.range_alerts(readings_df, self.read_sensors()), batch_id
            )
        self.table.compact_recent()

    def result(self) -> DataFrame:
        return self.table.read()
