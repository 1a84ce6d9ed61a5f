"""Ingest deliveries of hourly electricity flow data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from wattloom.functions.time import month_key
from wattloom.operators import flows
from wattloom.session import materialize
from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.dumps import read_flow_csv
from wattloom.sources.tables import KeyedTable, Table, publish

FLOW_RECORD_SCHEMA = ", ".join(
    [
        "area_id BIGINT, hour_start TIMESTAMP, record_id BIGINT",
        *(f"{name} DOUBLE" for name in flows.METRIC_COLUMNS),
        "delivered_at TIMESTAMP",
    ]
)


def _month_partitioning() -> dict[str, Column]:
    return {"month": month_key("hour_start")}


def report_daily_flows(
    spark: SparkSession,
    csv_folder: str,
    store: str,
    zone: str = flows.LOCAL_TIMEZONE,
    by_area: bool = True,
) -> DataFrame:
    """Load flow CSV files into a typed hourly table, then publish and return the national daily balance.

    Rows that are malformed or have no valid timestamp are quarantined. The files are parsed once, into typed columns.
    """
    records = materialize(
        flows.with_hour_start(read_flow_csv(spark, csv_folder, by_area))
    )
    is_valid = isnotnull("hour_start") & isnull("damaged_row")
    hourly_flows = publish(
        records.filter(is_valid).drop("datetime", "damaged_row"),
        f"{store}/flows_hourly",
        _month_partitioning(),
    )
    publish(
        records.filter(~is_valid).drop("hour_start"), f"{store}/quarantined_flow_rows"
    )
    return publish(
        flows.compute_daily_balance(hourly_flows, zone=zone), f"{store}/flows_daily"
    )


class FlowStore:
    """The latest flow record per area and hour, plus the full history of delivered versions."""

    def __init__(self, spark: SparkSession, store: str):
        self.quarantine = Table(
            spark, f"{store}/quarantined_flow_records", SCHEMAS["flow_records"]
        )
        self.versions = Table(
            spark, f"{store}/flow_versions", FLOW_RECORD_SCHEMA, _month_partitioning()
        )
        self.current = KeyedTable(
            spark,
            f"{store}/flows_current",
            f"{FLOW_RECORD_SCHEMA}, versions BIGINT",
            ["area_id", "hour_start"],
            flows.latest_versions,
            _month_partitioning(),
        )

    def merge(self, records: DataFrame) -> None:
        """Merge a delivery. Records are deduplicated by ID, so the merge is idempotent and order-independent."""
        self.quarantine.append_unseen(
            flows.filter_undated_flows(records), ["record_id"]
        )
        self.versions.append_unseen(flows.filter_dated_flows(records), ["record_id"])
        for batch_id in self.current.behind(self.versions):
            self.current.upsert(
                self.versions.read_batch(batch_id).withColumn("versions", lit(1)),
                batch_id,
            )
