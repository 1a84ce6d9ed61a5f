"""Bronze, silver and gold storage layers for sensor readings.

Each layer writes its data first and its log second, under the same batch ID. If a run is interrupted
between the two, the missing log entries are backfilled from the stored rows before new data is processed.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from wattloom.functions.time import (
    Instant,
    hour_key,
    in_period,
    instant,
    partition_in_period,
    now,
)
from wattloom.operators import raw_lines, readings
from wattloom.operators.readings import MINUTE_KEY
from wattloom.operators.skew import join_lookup
from wattloom.session import cached
from wattloom.sources.files import find
from wattloom.sources.tables import Table

READINGS_SCHEMA = "sensor_id STRING, ts TIMESTAMP, value DOUBLE, file_name STRING"
FILE_LOG_SCHEMA = "file_name STRING, row_count BIGINT, processed_at TIMESTAMP"
REJECTED_FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP, reason STRING, good_lines BIGINT, bad_lines BIGINT"
MINUTES_SCHEMA = "sensor_id STRING, minute_window TIMESTAMP"
ErrorPolicy = Literal["file", "row"]
LatePolicy = Literal["freeze", "correct"]


def read_late_policy(spark: SparkSession, store: str) -> LatePolicy | None:
    """Return the late-data policy of the store's raw file load cycles, or ``None`` if no cycle has run."""
    return next(iter(find(spark, f"{store}/late=*", r"/late=(\w+)")), None)


def _require_no_load_cycles(spark: SparkSession, store: str) -> None:
    if read_late_policy(spark, store):
        raise ValueError(
            f"the layers of {store} follow its own bronze, and take no readings from elsewhere"
        )


def event_hour_partitioning(ts: str = "minute_window") -> dict[str, Column]:
    """Return the event-hour partition spec for silver and gold, which lets loads and queries prune by hour."""
    return {"event_hour": hour_key(ts)}


def read_period(
    table: Table, ts: str, start: Instant | None, end: Instant | None
) -> DataFrame:
    """Read the rows in ``[start, end)`` from a table partitioned by event hour."""
    return table.read(partition_in_period("event_hour", hour_key, start, end)).filter(
        in_period(ts, start, end)
    )


class Bronze:
    """Unfiltered readings from the raw files, plus a table of malformed and empty files.

    Files are logged individually, but validated and rejected per ``unit``: a single file, or all part files of
    an arrival minute. ``on_error`` controls whether a malformed line rejects the whole ``file`` or only its ``row``.
    """

    def __init__(self, spark: SparkSession, store: str, on_error: ErrorPolicy = "file"):
        if on_error not in get_args(ErrorPolicy):
            raise ValueError(f"on_error must be file or row, not {on_error!r}")
        self.on_error = on_error
        self.rows = Table(spark, f"{store}/bronze", READINGS_SCHEMA)
        self.log = Table(spark, f"{store}/bronze_log", FILE_LOG_SCHEMA)
        self.rejected = Table(spark, f"{store}/rejected_files", REJECTED_FILES_SCHEMA)
        self.tables = [self.rows, self.log, self.rejected]

    def load(self, lines: DataFrame, processed_at: Instant) -> None:
        """Load the lines of complete files that are not yet logged. Rows are written without a shuffle."""
        with cached(raw_lines.parse_lines(lines).drop("line")) as parsed_lines:
            rejections = raw_lines.rejected_files(
                parsed_lines.withColumn("file_name", col("unit"))
            )
            rejected_units = self.rejected.read_batch(self.rejected.append(rejections))
            valid_lines = parsed_lines.filter(raw_lines.is_valid_line())
            if self.on_error == "file":
                valid_lines = valid_lines.join(
                    rejected_units.selectExpr("file_name AS unit"), "unit", "left_anti"
                )
            self.rows.append(valid_lines)
        self.complete_log(processed_at)

    def history(self) -> DataFrame:
        """Return all readings with their ``loaded_at``, matching the schema of the ``sensor_readings`` input table."""
        load_times = self.log.read().selectExpr(
            "file_name", "processed_at AS loaded_at"
        )
        rows = self.rows.read()
        return join_lookup(rows, load_times, ["file_name"]).select(
            *rows.columns, "loaded_at"
        )

    def not_rejected(self, files: DataFrame) -> DataFrame:
        """Exclude units that were rejected and have not changed since. Modified units are retried."""
        rejected_units = self.rejected.read().withColumnRenamed("file_name", "unit")
        if self.on_error == "row":
            rejected_units = rejected_units.filter(col("good_lines") == 0)
        return files.join(rejected_units, ["unit", "modified_at"], "left_anti")

    def complete_log(self, processed_at: Instant) -> None:
        """Log the files of all stored batches that have no log entry yet."""
        for batch_id in self.log.behind(self.rows):
            self.log.append(
                readings.build_file_log(self.rows.read_batch(batch_id), processed_at),
                batch_id,
            )


class Silver:
    """Valid readings, loaded once per bronze file, partitioned by event hour and sorted by sensor and time."""

    def __init__(self, spark: SparkSession, store: str, min_value: float = 0.0):
        self.rows = Table(
            spark,
            f"{store}/silver",
            READINGS_SCHEMA,
            event_hour_partitioning("ts"),
            ["sensor_id", "ts"],
        )
        self.log = Table(spark, f"{store}/silver_log", FILE_LOG_SCHEMA)
        self.tables = [self.rows, self.log]
        self.store, self.min_value = store, min_value

    def follow(self, bronze: Bronze, processed_at: Instant) -> None:
        """Incrementally load new bronze batches, without reading earlier ones."""
        for batch_id in self.log.behind(bronze.log):
            log_entries = bronze.log.read_batch(batch_id).withColumn(
                "processed_at", instant(processed_at)
            )
            self._take(bronze.rows.read_batch(batch_id), log_entries, batch_id)

    def load(self, bronze: DataFrame, processed_at: Instant | None = None) -> None:
        """Take on the unlogged files of a bronze table that is kept elsewhere.

        Only the file names are read in full. They sort by arrival, so the span of the new ones lets
        the scan of the other columns skip the history. A first load has no history to skip, and
        measures its readings while it lists their files.
        """
        _require_no_load_cycles(bronze.sparkSession, self.store)
        processed_at = processed_at or now()
        for batch_id in self.log.behind(self.rows):
            loaded_files = self.rows.read_batch(batch_id).select("file_name").distinct()
            self.log.append(
                readings.build_file_log(bronze, processed_at).join(
                    loaded_files, "file_name"
                ),
                batch_id,
            )
        size_expr = (
            lit(None).cast("long")
            if self.log.batches()
            else self.rows.size_of(readings.is_valid(self.min_value))
        )
        with cached(
            raw_lines.exclude_logged_files(
                readings.build_file_log(bronze, processed_at, size_expr.alias("size")),
                self.log.read(),
            )
        ) as new_files:
            min_name, max_name, size = new_files.agg(
                F.min("file_name"), F.max("file_name"), F.sum("size")
            ).first()
            if min_name is not None:
                rows_in_range = bronze.filter(
                    col("file_name").between(min_name, max_name)
                )
                new_rows = join_lookup(
                    rows_in_range,
                    new_files.select("file_name"),
                    ["file_name"],
                    sized=True,
                )
                self._take(new_rows, new_files, self.log.next_batch(), size)

    def readings(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the readings with an event time in ``[start, end)``."""
        return read_period(self.rows, "ts", start, end)

    def _take(
        self,
        bronze: DataFrame,
        log_entries: DataFrame,
        batch_id: int,
        size: int | None = None,
    ) -> None:
        self.rows.append(
            readings.filter_valid_readings(bronze, self.min_value), batch_id, size
        )
        self.log.append(log_entries, batch_id)


class FrozenGold:
    """One-minute means that are immutable once published. Late readings for a published minute are dropped."""

    def __init__(self, spark: SparkSession, store: str):
        schema = f"{MINUTES_SCHEMA}, avg_temperature DOUBLE, records_per_minute INT, written_at TIMESTAMP"
        self.rows = Table(spark, f"{store}/gold", schema, event_hour_partitioning())
        self.log = Table(
            spark, f"{store}/minute_log", MINUTES_SCHEMA, event_hour_partitioning()
        )
        self.tables = [self.rows, self.log]
        self.store = store

    def follow(self, silver: Table, processed_at: Instant) -> None:
        """Process each new batch of a stored silver table as one load cycle."""
        for batch_id in self.log.behind(silver):
            means = readings.minute_means(silver.read_batch(batch_id))
            self._extend(
                means.withColumn("written_at", instant(processed_at)), batch_id
            )

    def load(self, silver: DataFrame) -> None:
        """Process any number of complete load cycles, identified by ``loaded_at``, in a single batch."""
        _require_no_load_cycles(silver.sparkSession, self.store)
        self._complete_log()
        self._extend(readings.compute_first_cycle_means(silver), self.log.next_batch())

    def means(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the published means for the minute windows that start in ``[start, end)``."""
        return read_period(self.rows, "minute_window", start, end).drop("written_at")

    def _extend(self, means: DataFrame, batch_id: int) -> None:
        self.rows.append_unseen(means, MINUTE_KEY, batch_id, log=self.log)
        self._complete_log()

    def _complete_log(self) -> None:
        for batch_id in self.log.behind(self.rows):
            self.log.append(self.rows.read_batch(batch_id), batch_id)


class CorrectedGold:
    """One-minute means that are updated by late readings, plus a log of the processed load cycles.

    Each load cycle appends partial aggregates for the affected minutes, which are merged on read. A load therefore
    scans neither earlier silver nor earlier gold data. Load cycles, merges and rebuilds can alternate on the same
    store: the high 32 bits of a batch ID count the batches consumed from the store's silver table, and the low
    32 bits count all other writes since the last of those.
    """

    _STRIDE = 2**32

    def __init__(self, spark: SparkSession, store: str):
        schema = f"{MINUTES_SCHEMA}, loaded_at TIMESTAMP, total DOUBLE, readings BIGINT"
        self.rows = Table(
            spark, f"{store}/gold_totals", schema, event_hour_partitioning()
        )
        self.log = Table(spark, f"{store}/gold_cycles", "loaded_at TIMESTAMP")
        self.tables = [self.rows, self.log]

    def follow(self, silver: Table, processed_at: Instant) -> None:
        """Append per-minute totals for each new batch of a stored silver table."""
        self._complete_log()
        next_silver_batch_id = self.rows.next_batch() // self._STRIDE
        for batch_id in (
            batch_id
            for batch_id in silver.batches()
            if batch_id >= next_silver_batch_id
        ):
            cycle_readings = silver.read_batch(batch_id).withColumn(
                "loaded_at", instant(processed_at)
            )
            self.rows.append(
                readings.compute_minute_totals(cycle_readings, "loaded_at"),
                (batch_id + 1) * self._STRIDE,
            )
            self._complete_log()

    def load(self, silver: DataFrame) -> None:
        """Merge complete load cycles, identified by ``loaded_at``, that are not yet logged, regardless of age."""
        self._complete_log()
        self.rows.compact_recent()
        new_readings = silver.join(self.log.read(), "loaded_at", "left_anti")
        self.rows.append(readings.compute_minute_totals(new_readings, "loaded_at"))
        self._complete_log()

    def rebuild(self, silver: DataFrame) -> None:
        """Overwrite the table with totals from the full history. Later cycles and merges resume from that state."""
        self.rows.replace(
            readings.compute_minute_totals(silver, "loaded_at"), self.rows.next_batch()
        )
        self._complete_log()

    def means(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the current means for the minute windows that start in ``[start, end)``."""
        return readings.totals_to_means(
            readings.merge_load_totals(
                read_period(self.rows, "minute_window", start, end)
            )
        )

    def changes_after(self, cutoff: Instant) -> DataFrame:
        """Return the current means with the changes made by loads after ``cutoff``.

        Each row includes the ``action`` taken, the previous mean and the number of readings ``added``.
        """
        loaded_by_cutoff = col("loaded_at") <= instant(cutoff)
        previous_count = zeroifnull(F.sum(when(loaded_by_cutoff, col("readings"))))
        added_count = F.sum("readings") - previous_count
        change_columns = {
            "action": when(previous_count == 0, "inserted")
            .when(added_count > 0, "updated")
            .otherwise("kept"),
            "previous_avg": try_divide(
                F.sum(when(loaded_by_cutoff, col("total"))), previous_count
            ),
            "added": added_count,
        }
        minute_totals = readings.merge_load_totals(
            self.rows.read(),
            *(expr.alias(name) for name, expr in change_columns.items()),
        )
        return readings.totals_to_means(minute_totals, *change_columns)

    def _complete_log(self) -> None:
        for batch_id in self.log.behind(self.rows):
            cycles = self.rows.read_batch(batch_id).select("loaded_at").distinct()
            is_only_batch = self.rows.batches() == [batch_id]
            (self.log.replace if is_only_batch else self.log.append)(cycles, batch_id)
