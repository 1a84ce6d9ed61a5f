"""Operational CLI commands. Each takes a SparkSession and its options, and may return a DataFrame to display."""

import time
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.jobs.bucket_snapshot import BucketSnapshot
from wattloom.jobs.flow_deliveries import FlowStore, report_daily_flows
from wattloom.jobs.grid_dumps import GridStore, import_dumps
from wattloom.jobs.layers import Bronze, ErrorPolicy, LatePolicy, Silver
from wattloom.jobs.quarantine_replay import replay_quarantine
from wattloom.jobs.raw_zone import RawArchive, quarantine_files
from wattloom.jobs.retention import Retention
from wattloom.jobs.sensor_etl import LATE_POLICIES, REFRESH_SECONDS, SensorEtl
from wattloom.jobs.sensor_lists import SensorRegistry, SensorVersions
from wattloom.operators.flows import LOCAL_TIMEZONE
from wattloom.operators.messages import SENSOR_TOPIC
from wattloom.operators.raw_lines import BUFFER_MINUTES
from wattloom.operators.readings import filter_valid_readings
from wattloom.sources.datasets import SCHEMAS, read_table, stream_table
from wattloom.sources.landing import (
    LandingFolder,
    MinuteFolder,
    read_sensor_lists,
    write_files,
)
from wattloom.streaming.flows import HourlyFlows
from wattloom.streaming.ingest import RangeAlerts, RawIngest, TopicHealth
from wattloom.streaming.readings import (
    DistinctReadings,
    EtlStream,
    LatestReadings,
    MinuteMeans,
    Sessions,
)
from wattloom.streaming.requests import BucketState, RequestMetrics

# Maps each streaming job name to its job class and source table.
STREAMS = {
    "topic-health": (TopicHealth, "broker_messages"),
    "range-alerts": (RangeAlerts, "broker_messages"),
    "hourly-flows": (HourlyFlows, "broker_messages"),
    "minute-means": (MinuteMeans, "sensor_readings"),
    "latest-readings": (LatestReadings, "sensor_readings"),
    "distinct-readings": (DistinctReadings, "sensor_readings"),
    "sessions": (Sessions, "sensor_readings"),
    "bucket-state": (BucketState, "storage_requests"),
    "request-metrics": (RequestMetrics, "storage_requests"),
}


def _make_landing_folder(
    spark: SparkSession, path: str, by_minute: bool
) -> LandingFolder:
    return MinuteFolder(spark, path) if by_minute else LandingFolder(spark, path)


def ingest(
    spark: SparkSession,
    data_dir: str,
    store: str,
    topic: str = SENSOR_TOPIC,
    every_seconds: int = 10,
) -> None:
    """Ingest a topic's messages into STORE/raw. With an interval of 0, stop when caught up."""
    RawIngest(spark, store, topic).run(
        stream_table(spark, data_dir, "broker_messages"), every_seconds
    )


def load(
    spark: SparkSession,
    landing: str,
    store: str,
    refresh_seconds: int = REFRESH_SECONDS,
    buffer_minutes: float = BUFFER_MINUTES,
    by_minute: bool = False,
    late: LatePolicy = "freeze",
    on_error: ErrorPolicy = "file",
) -> DataFrame:
    """Poll for stable raw files and load them into bronze, silver and gold. With a refresh interval of 0, run once."""
    folder = _make_landing_folder(spark, landing, by_minute)
    etl = SensorEtl(spark, store, late, on_error)
    while True:
        etl.run_cycle(folder, buffer_minutes=buffer_minutes)
        if not refresh_seconds:
            return etl.report()
        time.sleep(refresh_seconds)


def load_stream(
    spark: SparkSession,
    landing: str,
    store: str,
    every_seconds: int = REFRESH_SECONDS,
    late: LatePolicy = "correct",
) -> None:
    """Stream fully written raw files into the sensor layers. With an interval of 0, stop when caught up."""
    EtlStream(spark, store, late).run(
        LandingFolder(spark, landing).listing_stream(), every_seconds
    )


def load_sensors(spark: SparkSession, lists: str, store: str) -> DataFrame:
    """Merge a JSON sensor list, or a folder of them, into the sensor table and its version history."""
    registry = SensorRegistry(spark, store)
    registry.load(read_sensor_lists(spark, lists))
    SensorVersions(spark, store).follow(registry)
    return registry.sensors()


def report(
    spark: SparkSession, store: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Show the stored one-minute means for a time range, ordered by time. Safe to run during a load."""
    return SensorEtl(spark, store).report(start, end)


def readings(
    spark: SparkSession,
    store: str,
    sensor_ids: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Show the stored readings for a time range, optionally filtered by sensor. Safe to run during a load."""
    return SensorEtl(spark, store).history(sensor_ids, start, end)


def history(spark: SparkSession, store: str) -> DataFrame:
    """Return the bronze readings with their load timestamps, using the sensor_readings schema."""
    return Bronze(spark, store).history()


def compact(spark: SparkSession, store: str) -> None:
    """Compact small batches in the sensor layers. Must not run during a load on the same store."""
    SensorEtl(spark, store).compact()


def upkeep(
    spark: SparkSession,
    store: str,
    keep_minutes: float,
    archive: str | None = None,
    at: str | None = None,
) -> DataFrame:
    """Archive expired silver readings and show the retention log. Must not run during a load on the same store."""
    retention = Retention(spark, store, archive)
    retention.upkeep(keep_minutes, at)
    return retention.log.read()


def quarantine(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Copy landing files rejected by the load to quarantine, along with their error details."""
    rejected_df = LandingFolder(spark, landing).files(
        Bronze(spark, store).rejected.read()
    )
    return quarantine_files(
        rejected_df.withColumn("content", col("content").cast("string")), store
    ).drop("content")


def replay(spark: SparkSession, store: str) -> DataFrame:
    """Load the valid lines from quarantined files and show the corrected minutes."""
    return replay_quarantine(spark, store)


def refine(
    spark: SparkSession, data_dir: str, store: str, late: LatePolicy = "freeze"
) -> DataFrame:
    """Add what is new in a bronze table that is kept elsewhere, sensor_readings, to silver and gold."""
    bronze_df = read_table(spark, data_dir, "sensor_readings")
    gold = LATE_POLICIES[late](spark, store)
    Silver(spark, store).load(bronze_df)
    gold.load(filter_valid_readings(bronze_df))
    return gold.means()


def put_buckets(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Upsert the PUT requests in storage_requests into the key-value snapshot and show each outcome."""
    return BucketSnapshot(spark, store).upsert(
        read_table(spark, data_dir, "storage_requests").filter("method = 'PUT'")
    )


def delete_buckets(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Apply the DELETE requests in storage_requests to the key-value snapshot and show each outcome."""
    deletes_df = read_table(spark, data_dir, "storage_requests").filter(
        "method = 'DELETE'"
    )
    return BucketSnapshot(spark, store).delete(deletes_df)


def merge_flows(spark: SparkSession, data_dir: str, store: str) -> None:
    """Upsert unprocessed flow_records into the stored hourly flows. Redelivered hours replace earlier versions."""
    FlowStore(spark, store).merge(read_table(spark, data_dir, "flow_records"))


def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    data_dir: str,
    store: str,
    every_seconds: int = 10,
) -> None:
    """Run a streaming job. With an interval of 0, stop when caught up."""
    job_class, source_table = STREAMS[job]
    job_class(spark, store).run(
        stream_table(spark, data_dir, source_table), every_seconds
    )


def archive(
    spark: SparkSession, landing: str, store: str, by_minute: bool = False
) -> None:
    """Archive and verify the files in a landing folder. The folder is not modified."""
    RawArchive(spark, store).add(
        _make_landing_folder(spark, landing, by_minute).files()
    )


def restore(
    spark: SparkSession, store: str, folder: str, hour: str | None = None
) -> None:
    """Restore the latest archived version of each file to a folder, optionally for a single hour.

    Existing files are not overwritten.
    """
    write_files(RawArchive(spark, store).latest(hour), folder)


def flows_report(
    spark: SparkSession,
    csv: str,
    store: str,
    zone: str = LOCAL_TIMEZONE,
    by_area: bool = True,
) -> DataFrame:
    """Publish the daily balance of hourly flow CSV files. Use --no-by-area for the ten-column layout."""
    return report_daily_flows(spark, csv, store, zone, by_area)


def import_grid(
    spark: SparkSession, assets: str, signals: str, measurements: str, store: str
) -> DataFrame:
    """Import the JSON dumps of assets and signals and the Parquet dump of measurements."""
    measurements_df = spark.read.schema(SCHEMAS["signal_measurements"]).parquet(
        measurements
    )
    return import_dumps(spark, assets, signals, measurements_df, store)


def grid_assets(spark: SparkSession, store: str) -> DataFrame:
    """List the imported assets."""
    return GridStore(spark, store).assets()


def grid_signals(
    spark: SparkSession, store: str, asset_ids: Sequence[int] = ()
) -> DataFrame:
    """List the imported signals, optionally filtered by asset."""
    return GridStore(spark, store).signals(asset_ids)


def grid_measurements(
    spark: SparkSession,
    store: str,
    asset_ids: Sequence[int] = (),
    signal_ids: Sequence[int] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Show the imported measurements for the given assets, signals and time range, ordered by signal and time."""
    return (
        GridStore(spark, store)
        .lookup(asset_ids, signal_ids, start, end)
        .orderBy("signal_id", "ts")
    )
