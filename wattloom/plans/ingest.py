"""Plans for ingesting broker messages and raw files.

A line is valid if it is a single JSON object whose ``dt`` and ``value`` are parseable or absent. Raw files
with a ``.json`` extension are treated as sensor reading files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.json_text import json_type
from wattloom.jobs import raw_zone
from wattloom.jobs.quarantine_replay import replay_quarantine
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.operators import messages, sensors
from wattloom.operators.messages import SENSOR_TOPIC
from wattloom.operators.raw_lines import BUFFER_MINUTES
from wattloom.session import materialize, new_scratch_path, spread
from wattloom.sources.datasets import read_table, stream_table
from wattloom.streaming.ingest import (
    RangeAlerts,
    RawIngest,
    TopicHealth,
    ingest_and_load,
)


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw-zone line for every message on every topic. ``line`` is null for non-UTF-8 payloads."""
    lines = messages.normalize_payloads(
        spread(read_table(spark, data_dir, "broker_messages"))
    )
    return lines.select(
        "topic", "received_at", json_type(col("line")).alias("json_type"), "line"
    )


def ingest_messages_to_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Write a topic's messages to the raw zone as JSON Lines by arrival minute, and read them back.

    The raw zone is the low-cost, complete record from which all downstream data can be rebuilt, so non-JSON
    text is kept as a JSON string. Returns one row per ingested line. A rerun on the same store ingests only
    new messages.
    """
    ingest = RawIngest(spark, store or new_scratch_path(spark), topic)
    ingested_lines = ingest.catch_up(stream_table(spark, data_dir, "broker_messages"))
    return ingested_lines.select(
        "minute_key", json_type(col("line")).alias("json_type"), "line"
    )


def messages_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Ingest all messages, then load the raw zone through bronze and silver into one-minute means.

    Each arrival minute is loaded as one file, so a single malformed message rejects the whole minute.
    Returns the mean and count per sensor and event-time minute.
    """
    return ingest_and_load(
        stream_table(spark, data_dir, "broker_messages"),
        store or new_scratch_path(spark),
        topic,
    )


def stream_topic_health(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Monitor message volume and malformed payloads per topic and minute.

    A payload is ``undecodable`` if it is not UTF-8, and ``not_object`` if it is text but not a single JSON
    object. An increase in either indicates a faulty producer.
    """
    return TopicHealth(spark, store or new_scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "broker_messages")
    )


def stream_range_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    topic: str = SENSOR_TOPIC,
) -> DataFrame:
    """Emit an alert for each message whose value is outside its sensor's current range.

    Alerts do not wait for the batch load and include negative values, which silver drops. Malformed messages
    and unknown sensors are ignored. ``excess`` is the distance from the violated bound.
    """
    current_sensors = materialize(
        sensors.get_current_sensors(read_table(spark, data_dir, "sensor_lists"))
    )
    alerts = RangeAlerts(
        spark, store or new_scratch_path(spark), lambda: current_sensors, topic
    )
    return alerts.catch_up(stream_table(spark, data_dir, "broker_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and types to detect fields that the load would drop.

    Returns one row per topic, top-level key and JSON type, with its share of the topic's objects and when it
    was first and last seen.
    """
    return messages.profile_fields(
        spread(read_table(spark, data_dir, "broker_messages"))
    )


def settled_file_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cycles: Sequence[str] = ("2024-12-01T04:02", "2024-12-01T04:06"),
    buffer_minutes: float = BUFFER_MINUTES,
) -> DataFrame:
    """List the raw files picked up by each load cycle, in processing order.

    A file is eligible once it has been unmodified for ``buffer_minutes``, because its collector may still be
    writing before that. Each file is listed by only one cycle.
    """
    listing = raw_zone.FileListing(spark, store or new_scratch_path(spark))
    for cycle_at in cycles:
        listing.add_settled(
            read_table(spark, data_dir, "raw_files"), cycle_at, buffer_minutes
        )
    return listing.log.read()


def raw_line_parse(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Parse each raw line into a reading or an error, and quarantine malformed lines with their raw text.

    Unlike the load, this keeps the valid lines of corrupt files. Blank lines are skipped; ``error`` is null,
    ``not_object``, ``bad_time`` or ``bad_value``.
    """
    return raw_zone.parse_and_quarantine_lines(
        spread(read_table(spark, data_dir, "raw_files")),
        store or new_scratch_path(spark),
    )


def raw_file_quarantine(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Quarantine raw files that cannot be loaded and report the reason for each.

    Returns one row per reading file that is empty or has a malformed line, with the number of the first such
    line so that it can be repaired.
    """
    files = spread(read_table(spark, data_dir, "raw_files"))
    return raw_zone.quarantine_files(files, store or new_scratch_path(spark)).drop(
        "modified_at", "content"
    )


def raw_quarantine_replay(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the raw files, quarantine the rejected ones, then replay their valid lines from quarantine.

    Returns the minutes changed by the replay. The resulting gold table matches a load without the malformed lines.
    """
    store = store or new_scratch_path(spark)
    files = spread(read_table(spark, data_dir, "raw_files"))
    etl = SensorEtl(spark, store, late="correct")
    etl.load_contents(files)
    raw_zone.quarantine_files(
        files.join(etl.bronze.rejected.read(), raw_zone.FILE_VERSION_KEY, "left_semi"),
        store,
    )
    return replay_quarantine(spark, store)


def raw_archive_compaction(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compact all raw files into the archive, then restore and list them with their checksums.

    Small files are compacted into a few large compressed files per hour. Every copy is verified against its
    source, which is left unchanged.
    """
    archive = raw_zone.RawArchive(spark, store or new_scratch_path(spark))
    archive.add(read_table(spark, data_dir, "raw_files"))
    return raw_zone.compute_checksums(archive.restore())
