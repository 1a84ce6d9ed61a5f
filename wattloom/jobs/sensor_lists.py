"""Maintain the sensor table from the sensor lists that sites publish."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import sensors
from wattloom.operators.keyed import semi_join_null_safe
from wattloom.sources.datasets import SCHEMAS
from wattloom.sources.tables import KeyedTable, Table

_ATTRIBUTES_SCHEMA = "lat DOUBLE, lng DOUBLE, unit STRING, sensor_type STRING, range_min DOUBLE, range_max DOUBLE, description STRING"
SENSORS_SCHEMA = f"sensor_id STRING, {_ATTRIBUTES_SCHEMA}, list_id BIGINT, published_at TIMESTAMP, position INT"
VERSIONS_SCHEMA = f"sensor_id STRING, version INT, valid_from TIMESTAMP, valid_to TIMESTAMP, {_ATTRIBUTES_SCHEMA}, list_id BIGINT"


class SensorRegistry:
    """Tables for the raw sensor lists, the quarantined malformed lists and the latest entry per sensor."""

    def __init__(self, spark: SparkSession, store: str):
        self.raw = Table(spark, f"{store}/sensor_lists", SCHEMAS["sensor_lists"])
        self.quarantine = Table(
            spark, f"{store}/quarantined_lists", SCHEMAS["sensor_lists"]
        )
        self.entries = KeyedTable(
            spark,
            f"{store}/sensors",
            SENSORS_SCHEMA,
            ["sensor_id"],
            sensors.latest_entries,
        )

    def load(self, lists_df: DataFrame) -> None:
        """Append new lists and upsert their entries. Lists may arrive out of order or more than once."""
        self.raw.append_unseen(lists_df, ["list_id"])
        for batch_id in self.entries.behind(self.raw):
            batch_df = self.raw.read_batch(batch_id)
            self.quarantine.append(sensors.filter_malformed_lists(batch_df), batch_id)
            self.entries.upsert(sensors.parse_list_entries(batch_df), batch_id)

    def sensors(self) -> DataFrame:
        """Return each sensor's current attributes and the ID of their source list."""
        return self.entries.read().drop("published_at", "position")


class SensorVersions:
    """Tables for all of a registry's list entries and the sensor attribute history (SCD Type 2) derived from them."""

    KEY = ["sensor_id", "version"]

    def __init__(self, spark: SparkSession, store: str):
        self.entries = Table(
            spark, f"{store}/sensor_entries", SENSORS_SCHEMA, sort_by=["sensor_id"]
        )
        self.table = KeyedTable(
            spark, f"{store}/sensor_versions", VERSIONS_SCHEMA, self.KEY
        )

    def follow(self, registry: SensorRegistry) -> None:
        """Rebuild the history of sensors in new lists. Versions that a late list removes get a null ``valid_from``."""
        for batch_id in self.table.behind(registry.raw):
            self.entries.append(
                sensors.parse_list_entries(registry.raw.read_batch(batch_id)), batch_id
            )
            batch_df = self.entries.read_batch(batch_id)
            versions_df = sensors.build_attribute_history(
                semi_join_null_safe(self.entries.read(), batch_df, ["sensor_id"])
            )
            existing_keys_df = self.table.lookup(batch_df, ["sensor_id"]).select(
                *self.KEY
            )
            self.table.upsert(
                versions_df.join(existing_keys_df, self.KEY, "full"), batch_id
            )

    def read(self) -> DataFrame:
        """Return one row per sensor and version, excluding soft-deleted versions."""
        return self.table.read().filter("valid_from IS NOT NULL")
