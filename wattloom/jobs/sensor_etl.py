"""Sensor ETL from raw files through bronze and silver to one-minute averages, and queries on the stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wattloom.functions.time import Instant, now
from wattloom.jobs.layers import (
    Bronze,
    CorrectedGold,
    ErrorPolicy,
    FrozenGold,
    LatePolicy,
    Silver,
    read_late_policy,
)
from wattloom.jobs.sensor_lists import SensorRegistry
from wattloom.operators import raw_lines, readings
from wattloom.operators.raw_lines import BUFFER_MINUTES
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize
from wattloom.sources import files
from wattloom.sources.landing import LandingFolder, read_lines
from wattloom.sources.tables import Table

log = logging.getLogger(__name__)

REFRESH_SECONDS = 120
REPORT_VIEW = "sensor_minute_report"
LATE_POLICIES = {"freeze": FrozenGold, "correct": CorrectedGold}


class SensorEtl:
    """Bronze, silver and gold pipeline for one store. All progress is kept in the tables, so any instance can resume.

    ``late`` sets how a late-arriving reading affects a published minute: ``freeze`` ignores it and ``correct``
    updates the average. A store keeps the policy of its first load, which defaults to ``freeze``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        late: LatePolicy | None = None,
        on_error: ErrorPolicy = "file",
        min_value: float = 0.0,
    ):
        stored_policy = read_late_policy(spark, store)
        self.spark = spark
        self.store = store
        self.late = late or stored_policy or "freeze"
        if self.late not in LATE_POLICIES:
            raise ValueError(
                f"late must be one of {', '.join(LATE_POLICIES)}, not {late!r}"
            )
        if stored_policy not in (None, self.late):
            raise ValueError(f"{store} is loaded with late={stored_policy}, not {late}")
        self.bronze = Bronze(spark, store, on_error)
        self.silver = Silver(spark, store, min_value)
        self.gold = LATE_POLICIES[self.late](spark, store)

    def run_cycle(
        self,
        landing: LandingFolder,
        as_of: Instant | None = None,
        buffer_minutes: float | None = BUFFER_MINUTES,
    ) -> None:
        """Load the files that are ready at ``as_of`` (default: now) through all layers."""
        self.load_listed(landing.listing(), as_of, buffer_minutes)

    def load_listed(
        self,
        listing_df: DataFrame,
        as_of: Instant | None = None,
        buffer_minutes: float | None = None,
    ) -> None:
        """Run a load cycle on a folder listing, skipping files that were already processed."""
        as_of = as_of or now()
        self._claim()
        load_settled_files(self.bronze, listing_df, as_of, buffer_minutes)
        self.catch_up(as_of)

    def load_contents(
        self, raw_files_df: DataFrame, as_of: Instant | None = None
    ) -> None:
        """Run a load cycle on complete files given as rows of ``file_name``, ``modified_at`` and ``content``."""
        as_of = as_of or now()
        self._claim()
        self.bronze.complete_log(as_of)
        new_files_df = raw_lines.exclude_logged_files(
            raw_lines.filter_reading_files(raw_files_df), self.bronze.log.read()
        )
        pending_df = self.bronze.not_rejected(
            new_files_df.withColumn("unit", col("file_name"))
        )
        self.bronze.load(raw_lines.split_lines(pending_df), as_of)
        self.catch_up(as_of)

    def catch_up(self, as_of: Instant | None = None) -> None:
        """Propagate pending bronze batches to silver and gold, compact small batches and refresh the report view."""
        as_of = as_of or now()
        self._claim()
        self.bronze.complete_log(as_of)
        self.silver.follow(self.bronze, as_of)
        self.gold.follow(self.silver.rows, as_of)
        for table in self._tables():
            table.compact_recent()
        self.publish_report()

    def report(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the averages for minutes starting in ``[start, end)``, in time order. Other hours are not scanned."""
        return readings.to_report_view(self.gold.means(start, end))

    def publish_report(self) -> DataFrame:
        """Register the full report as the temp view ``sensor_minute_report``. Every load cycle calls this."""
        self.report().createOrReplaceTempView(REPORT_VIEW)
        return self.spark.table(REPORT_VIEW)

    def history(
        self,
        sensor_ids: Sequence[str] = (),
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Return silver readings in ``[start, end)`` for ``sensor_ids`` (default: all), with type and unit if known."""
        readings_df = self.silver.readings(start, end).select(
            "sensor_id", "ts", "value"
        )
        sensors_df = (
            SensorRegistry(self.spark, self.store)
            .sensors()
            .select("sensor_id", "sensor_type", "unit")
        )
        sensor_filter = col("sensor_id").isin(*sensor_ids) if sensor_ids else lit(True)
        return join_lookup(
            readings_df.filter(sensor_filter),
            sensors_df.filter(sensor_filter),
            ["sensor_id"],
            "left",
        )

    def audit(self, raw_files_df: DataFrame) -> DataFrame:
        """Count the stored rows and log entries per file, to verify that no file was lost or loaded twice."""
        tables = {
            "bronze_rows": self.bronze.rows,
            "silver_rows": self.silver.rows,
            "bronze_log_entries": self.bronze.log,
            "silver_log_entries": self.silver.log,
        }
        counts_df = raw_files_df.select("file_name")
        for name, table in tables.items():
            counts_df = counts_df.join(
                table.read().groupBy("file_name").agg(count("*").alias(name)),
                "file_name",
                "left",
            )
        return counts_df.fillna(0)

    def compact(self) -> None:
        """Compact every table into a single batch. Run this between load cycles, which only compact recent batches."""
        if read_late_policy(self.spark, self.store):
            self.catch_up()
        for table in self._tables():
            table.compact()

    def _claim(self) -> None:
        """Persist the late-data policy on the first cycle, when layers that use bronze's batch IDs must be empty."""
        if not read_late_policy(self.spark, self.store):
            if self.silver.rows.batches() or (
                self.late == "freeze" and self.gold.rows.batches()
            ):
                raise ValueError(
                    f"the layers of {self.store} were built from readings that are kept elsewhere"
                )
            files.ensure_folder(self.spark, f"{self.store}/late={self.late}")

    def _tables(self) -> list[Table]:
        return [
            table
            for layer in (self.gold, self.silver, self.bronze)
            for table in layer.tables
        ]


def load_settled_files(
    bronze: Bronze,
    listing_df: DataFrame,
    as_of: Instant,
    buffer_minutes: float | None = BUFFER_MINUTES,
) -> None:
    """Load new files past the buffer period into bronze. The folder is listed once, and no other file is opened."""
    bronze.complete_log(as_of)
    pending_df = materialize(
        bronze.not_rejected(
            raw_lines.filter_ready_files(
                listing_df, bronze.log.read(), as_of, buffer_minutes
            )
        )
    )
    num_files = pending_df.count()
    log.info("%d new files have settled", num_files)
    if num_files:
        bronze.load(read_lines(pending_df), as_of)
