"""Plans that transform the bronze reading history into silver and gold tables.

A reading is valid if it has an ID, a timestamp and a non-negative value. Readings are not deduplicated by
default. Rows with the same ``loaded_at`` belong to the same load cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.functions.time import DAY, HOUR
from wattloom.jobs.layers import CorrectedGold, FrozenGold, Silver
from wattloom.operators import readings
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table, stream_table
from wattloom.sources.tables import publish
from wattloom.streaming.readings import DistinctReadings, LatestReadings, MinuteMeans


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_valid_readings(
        read_table(spark, data_dir, "sensor_readings")
    )


def silver_file_log(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load silver and return its log: one entry per bronze file with its row count, even if no row was valid."""
    silver = Silver(spark, store or new_scratch_path(spark))
    silver.load(read_table(spark, data_dir, "sensor_readings"))
    return silver.log.read().drop("processed_at")


def gold_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's one-minute means directly from the reading history, ordered by time."""
    return readings.to_report_view(readings.minute_means(_read_silver(spark, data_dir)))


def gold_minute_backfill(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rebuild the stored one-minute means from the full history.

    Returns one row per sensor and minute with readings, including late arrivals. Subsequent loads can be
    merged into the same store, and a load that corrects for late readings resumes from the backfilled state.
    """
    gold = CorrectedGold(spark, store or new_scratch_path(spark))
    gold.rebuild(_read_silver(spark, data_dir))
    return gold.means()


def gold_minute_log(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load write-once gold and list the finalized sensor minutes, which no longer accept late readings."""
    gold = FrozenGold(spark, store or new_scratch_path(spark))
    gold.load(_read_silver(spark, data_dir))
    return gold.log.read()


def gold_hour_day_rollup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write hourly rollups from the minute aggregates, and daily rollups from the stored hourly table.

    This reduces the rows scanned by long-range queries. Returns one row per sensor, ``grain`` and UTC period.
    Means are weighted by reading count, not a simple average of minute means.
    """
    store = store or new_scratch_path(spark)
    minute_stats = readings.summarize_by_minute(_read_silver(spark, data_dir))
    hourly_stats = publish(readings.roll_up(minute_stats, HOUR), f"{store}/gold_hourly")
    daily_stats = publish(readings.roll_up(hourly_stats, DAY), f"{store}/gold_daily")
    return (
        hourly_stats.withColumn("grain", lit("hour"))
        .unionByName(daily_stats.withColumn("grain", lit("day")))
        .select(
            "sensor_id",
            "grain",
            "period_start",
            "readings",
            "minutes",
            "mean_value",
            "min_value",
            "max_value",
        )
    )


def gold_gap_fill(
    spark: SparkSession, data_dir: str, *, max_missing: int = 5
) -> DataFrame:
    """Fill short gaps in the one-minute means by linear interpolation.

    Gaps of up to ``max_missing`` consecutive minutes are interpolated and flagged as ``filled``. Longer gaps
    are left unfilled, and series are not extrapolated at either end.
    """
    return readings.interpolate_gaps(
        readings.minute_means(_read_silver(spark, data_dir)), max_missing
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze, silver and gold row counts for each load cycle.

    Each bronze row is either invalid, included in write-once gold, or ``frozen_out`` because an earlier cycle
    had already published its minute. Returns one row per cycle.
    """
    return readings.reconcile_cycles(read_table(spark, data_dir, "sensor_readings"))


def gold_waiting_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    waits_minutes: Sequence[int] = (0, 2, 4, 10, 30, 60),
) -> DataFrame:
    """Measure how allowed lateness affects the readings dropped from write-once gold, to help size the buffer.

    Lateness is measured from a minute's first load. Returns one row per value in ``waits_minutes``, with counts
    of included readings, dropped readings and incomplete minutes, and the minute means' average and maximum error.
    """
    return readings.evaluate_allowed_lateness(
        _read_silver(spark, data_dir), waits_minutes
    )


def stream_minute_mean(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    delay: str = "2 minutes",
) -> DataFrame:
    """Emit each one-minute mean once, when the watermark (max event time minus ``delay``) closes its window.

    Open windows are not emitted, and readings that arrive after their window has closed are dropped. This
    keeps the streaming state small.
    """
    job = MinuteMeans(spark, store or new_scratch_path(spark), delay)
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings"))


def stream_latest_reading(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain the latest reading for each sensor.

    Readings are ordered by event time, so a late reading never replaces a newer one. Ties are broken by the
    higher value.
    """
    job = LatestReadings(spark, store or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings"))


def stream_reading_dedup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Deduplicate the stream of valid readings.

    Readings are duplicates if they have the same sensor, timestamp and value, regardless of source file or
    arrival time.
    """
    job = DistinctReadings(spark, store or new_scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings"))
