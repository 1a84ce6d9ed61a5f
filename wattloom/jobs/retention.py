"""Move expired silver readings to long-term storage."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, unix_micros

from wattloom.functions.time import (
    HOUR,
    Instant,
    as_datetime,
    floor_time,
    from_micros,
    hour_key,
    instant,
    now,
)
from wattloom.jobs.layers import (
    READINGS_SCHEMA,
    Silver,
    event_hour_partitioning,
    read_late_policy,
    read_period,
)
from wattloom.jobs.sensor_etl import SensorEtl
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize
from wattloom.sources.tables import Table


class _ArchivedBatch(NamedTuple):
    """Metadata for the batch archived by the current run. Recovery after an interruption reads the archive instead."""

    cutoff: datetime
    log_entry: DataFrame
    kept_size: int


class Retention:
    """Manage a store's silver layer, the archive of its expired readings and the log of archive moves.

    A run archives the expired readings, writes a new compacted version of silver without them, then logs the move,
    so the next run can complete an interrupted one. Silver's file log is retained, so archived readings are never
    reloaded. The previous version is not deleted here: ``tables.list_superseded_folders`` lists it for a lifecycle rule.
    """

    def __init__(self, spark: SparkSession, store: str, archive: str | None = None):
        self.spark = spark
        self.store = store
        self.silver = Silver(spark, store)
        path = archive or f"{store}/silver_archive"
        schema = f"{READINGS_SCHEMA}, moved_at TIMESTAMP"
        self.archive = Table(
            spark,
            f"{path}/readings",
            schema,
            event_hour_partitioning("ts"),
            ["sensor_id", "ts"],
        )
        self.log = Table(spark, f"{path}/moves", "moved_at TIMESTAMP, readings BIGINT")

    def upkeep(self, keep_minutes: float, run_at: Instant | None = None) -> None:
        """Archive readings with an event time more than ``keep_minutes`` before ``run_at``. Run only between loads."""
        run_at = as_datetime(run_at or now())
        if read_late_policy(self.spark, self.store):
            SensorEtl(self.spark, self.store).catch_up(run_at)
        if self.silver.log.behind(self.silver.rows):
            raise ValueError(
                f"the last load into {self.store} was stopped, and must be run again first"
            )
        self._finish_moves()
        cutoff = run_at - timedelta(minutes=keep_minutes)
        expired_rows = self.silver.readings(end=cutoff)
        if expired_rows.isEmpty():
            self.silver.rows.compact()
        else:
            expired_count, expired_size, retained_size = self._measure(cutoff)
            self.archive.append(
                expired_rows.withColumn("moved_at", instant(run_at)), size=expired_size
            )
            log_entry = self.spark.range(0, 1, 1, 1).select(
                instant(run_at).alias("moved_at"), lit(expired_count).alias("readings")
            )
            self._finish_moves(_ArchivedBatch(cutoff, log_entry, retained_size))

    def archived(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the archived readings with an event time in ``[start, end)``."""
        return read_period(self.archive, "ts", start, end)

    def inventory(self) -> DataFrame:
        """Return the count and mean of readings, grouped by ``tier``, ``moved_at``, sensor and hour."""
        silver_rows = self.silver.readings().withColumn("tier", lit("silver"))
        return (
            silver_rows.unionByName(
                self.archived().withColumn("tier", lit("archive")),
                allowMissingColumns=True,
            )
            .groupBy(
                "tier",
                "moved_at",
                "sensor_id",
                floor_time("ts", HOUR).alias("hour_start"),
            )
            .agg(count("*").alias("readings"), avg("value").alias("mean_value"))
        )

    def _measure(self, cutoff: datetime) -> Row:
        """Return the count and size of silver readings before ``cutoff``, and the size of the rest, in a single scan."""
        is_expired = col("ts") < instant(cutoff)
        size_exprs = self.archive.size_of(is_expired), self.silver.rows.size_of(
            ~is_expired
        )
        return self.silver.readings().agg(count_if(is_expired), *size_exprs).first()

    def _finish_moves(self, current_batch: _ArchivedBatch | None = None) -> None:
        for batch_id in self.log.behind(self.archive):
            archived_rows = self.archive.read_batch(batch_id)
            self.silver.rows.replace(
                self._silver_without(archived_rows, current_batch),
                size=current_batch.kept_size if current_batch else None,
            )
            log_entry = (
                current_batch.log_entry
                if current_batch
                else archived_rows.groupBy("moved_at").agg(count("*").alias("readings"))
            )
            self.log.append(log_entry, batch_id)
        for table in (self.log, self.archive):
            table.compact_recent()

    def _silver_without(
        self, archived_rows: DataFrame, current_batch: _ArchivedBatch | None
    ) -> DataFrame:
        """Return the silver readings, excluding ``archived_rows``.

        Each file is loaded into silver in full, so any unarchived readings at or before the latest archived
        timestamp belong to files loaded after archiving. There are no such files when ``current_batch`` is given.
        """
        if current_batch:
            return self.silver.readings(start=current_batch.cutoff)
        (max_micros,) = archived_rows.agg(F.max(unix_micros("ts"))).first()
        if max_micros is None:
            return self.silver.readings()
        max_ts = from_micros(max_micros)
        newer_rows = self.silver.rows.read(
            col("event_hour") >= hour_key(max_ts)
        ).filter(col("ts") > max_ts)
        older_rows = self.silver.rows.read(
            col("event_hour") <= hour_key(max_ts)
        ).filter(col("ts") <= max_ts)
        older_files, archived_files = (
            df.select("file_name").distinct() for df in (older_rows, archived_rows)
        )
        late_files = materialize(
            older_files.join(archived_files, "file_name", "left_anti")
        )
        if late_files.isEmpty():
            return newer_rows
        return newer_rows.unionByName(
            join_lookup(older_rows, late_files, ["file_name"], sized=True)
        )
