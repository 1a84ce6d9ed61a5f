"""Streaming jobs for the per-second electricity flow messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct, unix_date
from pyspark.sql.streaming import DataStreamWriter

from wattloom.jobs.flow_deliveries import FlowStore
from wattloom.operators import flows
from wattloom.operators.flow_insights import build_period_report
from wattloom.operators.keyed import sum_by_key
from wattloom.operators.messages import filter_by_topic
from wattloom.session import cached, materialize
from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.tables import KeyedTable, Table
from wattloom.streaming.job import StreamJob

_BALANCE_SCHEMA = "imports_mwh DOUBLE, exports_mwh DOUBLE, net_mwh DOUBLE"


class HourlyFlows(StreamJob):
    """Maintains hourly flow totals and quarantines messages without a valid timestamp."""

    def __init__(self, spark: SparkSession, store: str, topic: str = flows.FLOW_TOPIC):
        super().__init__(spark, store, "streamed_flows")
        kwh_fields = ", ".join(f"{name} DOUBLE" for name in flows.KWH_COLUMNS)
        schema = f"hour_start TIMESTAMP, {kwh_fields}, messages BIGINT"
        self.hours = KeyedTable(
            spark, self.path, schema, ["hour_start"], sum_by_key("hour_start")
        )
        self.quarantine = Table(
            spark, f"{store}/quarantined_flow_messages", SCHEMAS["broker_messages"]
        )
        self.topic = topic

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return flows.parse_flow_messages(
            filter_by_topic(stream, self.topic)
        ).writeStream.foreachBatch(self.add)

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of parsed messages to the hourly totals."""
        with cached(parsed_df):
            self.quarantine.append(parsed_df.filter(isnull("ts")), batch_id)
            self.hours.upsert(flows.aggregate_hourly_kwh(parsed_df), batch_id)
        self.quarantine.compact_recent()

    def result(self) -> DataFrame:
        return flows.convert_to_mwh(self.hours.read())


class LiveBalance(HourlyFlows):
    """Maintains the daily balance, preferring batch deliveries over streamed data for each hour."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        topic: str = flows.FLOW_TOPIC,
        zone: str = flows.LOCAL_TIMEZONE,
    ):
        super().__init__(spark, store, topic)
        self.delivered = Table(
            spark,
            f"{store}/delivered_balance",
            f"hour_start TIMESTAMP, {_BALANCE_SCHEMA}",
        )
        schema = f"day DATE, {_BALANCE_SCHEMA}, batch_hours INT, stream_hours INT"
        self.days = KeyedTable(spark, f"{store}/live_balance", schema, ["day"])
        self.zone = zone

    def set_history(self, dated_flows_df: DataFrame) -> None:
        """Replace the batch history, aggregating it by hour once rather than in every micro-batch."""
        self.delivered.replace(flows.compute_hourly_balance(dated_flows_df))
        self._update_days()

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        super().add(parsed_df, batch_id)
        self._update_days()

    def result(self) -> DataFrame:
        return self.days.read()

    def _update_days(self) -> None:
        daily_df = flows.merge_balances(
            self.delivered.read(),
            flows.compute_hourly_balance(super().result()),
            self.zone,
        )
        self.days.upsert(daily_df.subtract(self.days.read()))


class LiveReport(HourlyFlows):
    """Maintains the national flow report from a combined stream of deliveries and flow messages.

    The report is built from stored hourly totals. Each hour uses the merged deliveries when available and
    falls back to the messages otherwise. Use ``with_deliveries`` to build the input stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        topic: str = flows.FLOW_TOPIC,
        zone: str = flows.LOCAL_TIMEZONE,
    ):
        super().__init__(spark, f"{store}/live_report", topic)
        self.deliveries = FlowStore(spark, store)
        self.zone = zone
        hourly_schema = f"hour_start TIMESTAMP, {_BALANCE_SCHEMA}"
        self.delivered = KeyedTable(
            spark, f"{store}/live_report/delivered_hours", hourly_schema, ["hour_start"]
        )
        report_schema = (
            f"section STRING, place INT, period_start DATE, {_BALANCE_SCHEMA}, "
            "stream_hours INT, import_rank INT, export_rank INT, net_mean_7d DOUBLE"
        )
        self.lines = KeyedTable(
            spark, f"{store}/live_report/lines", report_schema, ["section", "place"]
        )

    def with_deliveries(
        self, messages_df: DataFrame, records_df: DataFrame
    ) -> DataFrame:
        """Union the topic's parsed messages and the delivery records into one stream."""
        return flows.parse_flow_messages(
            filter_by_topic(messages_df, self.topic)
        ).unionByName(
            records_df.select(struct("*").alias("record")), allowMissingColumns=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of messages and delivery records, then upsert the report rows that changed."""
        with cached(batch_df):
            super().add(batch_df.filter(isnull("record")), batch_id)
            records_df = batch_df.filter(isnotnull("record")).select("record.*")
            if not records_df.isEmpty():
                self.deliveries.merge(records_df)
        source = self.deliveries.current
        for source_batch_id in self.delivered.behind(source):
            self.delivered.upsert(
                flows.compute_hourly_balance(
                    source.near(source.read_batch(source_batch_id))
                ),
                source_batch_id,
            )
        daily_df = flows.merge_balances(
            self.delivered.read(),
            flows.compute_hourly_balance(super().result()),
            self.zone,
        )
        # Key forecasts by horizon so that each day's forecasts replace the previous day's.
        row_key = coalesce("horizon", unix_date("period_start"))
        report_df = build_period_report(materialize(daily_df)).withColumn(
            "place", row_key
        )
        stored_df = self.lines.read()
        self.lines.upsert(report_df.select(*stored_df.columns).subtract(stored_df))

    def result(self) -> DataFrame:
        return self.lines.read().drop("place")
