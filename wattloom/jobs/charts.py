"""Pre-aggregated zoom levels and CSV exports for signal charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.time import (
    HOUR,
    Instant,
    as_datetime,
    floor_time,
    instant,
    month_key,
)
from wattloom.operators import series
from wattloom.sources import dumps
from wattloom.sources.tables import Table

BUCKETS_SCHEMA = (
    "signal_id STRING, bucket_seconds INT, bucket_start TIMESTAMP, "
    "min_value DOUBLE, mean_value DOUBLE, max_value DOUBLE, measurements BIGINT"
)


class ZoomLevels:
    """Signals downsampled to several resolutions, partitioned by level and month and sorted by signal and time."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        levels: Sequence[int] = series.ZOOM_SECONDS,
    ):
        partitions = {
            "level": col("bucket_seconds"),
            "month": month_key("bucket_start"),
        }
        self.table = Table(
            spark,
            f"{store}/zoom_levels",
            BUCKETS_SCHEMA,
            partitions,
            sort_by=["signal_id", "bucket_start"],
        )
        self.levels = sorted(levels)

    def rebuild(self, measurements: DataFrame) -> None:
        """Recompute all zoom levels from the valid measurements and overwrite the table."""
        self.table.replace(
            series.zoom_levels(
                series.filter_valid_measurements(measurements), self.levels
            )
        )

    def window(
        self,
        start: Instant,
        end: Instant,
        max_points: int,
        signal_ids: Sequence[str] = (),
    ) -> DataFrame:
        """Return the buckets that overlap ``[start, end)`` for the given signals (all signals by default).

        Uses the finest level that spans the period in at most ``max_points`` buckets, falling back to the coarsest.
        """
        period_seconds = (as_datetime(end) - as_datetime(start)).total_seconds()
        level = next(
            (level for level in self.levels if level * max_points >= period_seconds),
            self.levels[-1],
        )
        aligned_start = floor_time(instant(start), level)
        end = instant(end)
        buckets = (
            self.table.scan()
            .filter(
                (col("level") == level)
                & col("month").between(month_key(aligned_start), month_key(end))
            )
            .filter(
                (col("bucket_start") >= aligned_start) & (col("bucket_start") < end)
            )
            .drop("batch", "level", "month")
        )
        return (
            buckets.filter(col("signal_id").isin(*signal_ids))
            if signal_ids
            else buckets
        )


def export_series(
    measurements: DataFrame,
    folder: str,
    signal_ids: Sequence[str],
    start: Instant | None = None,
    end: Instant | None = None,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Write the signals' bucket means to a new CSV directory in time order, then read back and return the export."""
    valid_measurements = series.filter_valid_measurements(
        series.filter_measurements(measurements, signal_ids, start, end)
    )
    pivoted = series.pivot_signals(valid_measurements, signal_ids, bucket_seconds)
    dumps.write_csv(pivoted, folder)
    return dumps.read_csv(measurements.sparkSession, folder, pivoted.schema)
