"""Plans for grid assets, signals and measurements.

IDs are compared as strings. Plans that compute on values skip measurements without a signal ID, a timestamp
or a finite value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.time import HOUR
from wattloom.jobs.charts import ZoomLevels, export_series
from wattloom.jobs.grid_dumps import GridStore
from wattloom.operators import grid, series, thresholds
from wattloom.session import materialize, new_scratch_path
from wattloom.sources.datasets import read_table


def _read_dumps(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("grid_assets", "grid_signals", "signal_measurements")
    ]


def _read_valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.filter_valid_measurements(
        read_table(spark, data_dir, "signal_measurements")
    )


def _read_signal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        grid.build_signal_lookup(read_table(spark, data_dir, "grid_signals"))
    )


def grid_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows and duplicate keys in assets, signals and measurements.

    Parquet does not enforce key constraints, so they are checked here. Returns one row per ``problem`` and
    offending ID, with the number of rows affected.
    """
    return grid.build_integrity_report(*_read_dumps(spark, data_dir))


def asset_signal_listing(
    spark: SparkSession, data_dir: str, *, asset_ids: Sequence[str] = ()
) -> DataFrame:
    """List the signals of the given assets (all by default) with their measurement count and time range.

    Returns one row per ``grid_signals`` row whose asset exists, including signals with no measurements.
    """
    return grid.list_signals(*_read_dumps(spark, data_dir), asset_ids or None)


def grid_store_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    start: str | None = "2024-10-01T00:00",
    end: str | None = "2024-11-01T00:00",
) -> DataFrame:
    """Import the dumps, then query the store for all assets, their signals and the measurements in a time range.

    Quarantined rows are excluded. Assets without signals and signals without measurements each produce one row.
    """
    grid_store = GridStore(spark, store or new_scratch_path(spark))
    grid_store.replace(*_read_dumps(spark, data_dir))
    return grid_store.lookup(start=start, end=end)


def signal_measurement_range(
    spark: SparkSession,
    data_dir: str,
    *,
    signal_id: str = "700001",
    start: str | None = "2024-10-01T00:00",
    end: str | None = "2024-11-01T00:00",
) -> DataFrame:
    """Return one signal's measurements in ``[start, end)``, ordered by timestamp.

    Rows are returned as stored, including missing values. Either bound may be ``None`` for an open-ended range.
    """
    return series.filter_measurements(
        read_table(spark, data_dir, "signal_measurements"), [signal_id], start, end
    ).orderBy("ts")


def series_export_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    signal_ids: Sequence[str] = ("700000", "700001", "1000000", "1000001"),
    start: str | None = None,
    end: str | None = None,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Export the selected signals' means per time bucket to a new CSV directory, with one column per signal.

    Returns the export as read back: one row per bucket in which at least one signal has a measurement.
    """
    measurements = read_table(spark, data_dir, "signal_measurements")
    return export_series(
        measurements,
        folder or new_scratch_path(spark),
        signal_ids,
        start,
        end,
        bucket_seconds,
    )


def series_zoom_levels(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish pre-aggregated chart zoom levels, partitioned by level and month and sorted by signal.

    Returns the minimum, mean, maximum and count per signal for buckets of 15 minutes, 1 hour, 6 hours and 1
    day.
    """
    levels = ZoomLevels(spark, store or new_scratch_path(spark))
    levels.rebuild(read_table(spark, data_dir, "signal_measurements"))
    return levels.table.read()


def series_zoom(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    signal_ids: Sequence[str] = (),
    start: str = "2024-08-01T00:00",
    end: str = "2025-01-01T00:00",
    max_points: int = 1_000,
) -> DataFrame:
    """Query a time range at the finest zoom level that fits ``max_points``. Missing levels are built first."""
    levels = ZoomLevels(spark, store or new_scratch_path(spark))
    if not levels.table.batches():
        levels.rebuild(read_table(spark, data_dir, "signal_measurements"))
    return levels.window(start, end, max_points, signal_ids)


def series_chart_thinning(
    spark: SparkSession, data_dir: str, *, tolerance: float = 4.0
) -> DataFrame:
    """Downsample each signal for a line chart while preserving spikes.

    The line through the retained points passes within ``tolerance`` of every dropped point. The first and
    last point of each day are always retained.
    """
    return series.downsample_for_chart(
        _read_valid_measurements(spark, data_dir), tolerance
    )


def threshold_outliers(
    spark: SparkSession, data_dir: str, *, threshold: int = 80
) -> DataFrame:
    """List the values above the threshold, with their date and the amount by which they exceed it.

    A value equal to the threshold is not an outlier. The threshold must be an integer from 0 to 100.
    """
    return thresholds.outliers(_read_valid_measurements(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each signal's outliers at every allowed threshold.

    Returns 101 rows per signal, with the outlier rate and the outliers' mean distance from the threshold.
    """
    return thresholds.sweep_thresholds(_read_valid_measurements(spark, data_dir))


def threshold_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = 80.0
) -> DataFrame:
    """Group each signal's consecutive outliers into episodes with a start, an end and a peak.

    Duplicate timestamps use the maximum value. ``ended_at`` is the timestamp of the next non-outlier, or
    null if the episode is ongoing.
    """
    return thresholds.detect_episodes(
        _read_valid_measurements(spark, data_dir), threshold
    )


def signal_clipped_thresholds(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Derive each signal's outlier threshold from its own values by sigma clipping.

    Values more than ``sigmas`` standard deviations from the mean are dropped until convergence, so spikes
    do not inflate the threshold. Returns one row per signal.
    """
    return thresholds.compute_sigma_clipped_thresholds(
        _read_valid_measurements(spark, data_dir), sigmas
    )


def asset_power_voltage_align(
    spark: SparkSession, data_dir: str, *, max_age_seconds: int = 900
) -> DataFrame:
    """As-of join each power measurement to the most recent voltage measurement on the same asset.

    If that voltage is older than ``max_age_seconds``, both voltage columns are null.
    """
    return grid.align_power_voltage(
        _read_valid_measurements(spark, data_dir),
        _read_signal_lookup(spark, data_dir),
        max_age_seconds,
    )


def asset_daily_energy(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = 1800
) -> DataFrame:
    """Integrate irregularly sampled power measurements into daily energy per asset.

    Applies the trapezoidal rule between measurements at most ``max_gap_seconds`` apart. ``signal_hours``
    is the total duration of the intervals included for the UTC day.
    """
    return grid.compute_daily_energy(
        _read_valid_measurements(spark, data_dir),
        _read_signal_lookup(spark, data_dir),
        max_gap_seconds,
    )


def signal_pair_correlation(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """Compute pairwise correlations between signals of the same asset.

    Returns the correlation of hourly means for each signal pair with at least ``min_hours`` overlapping
    hours.
    """
    return grid.correlate_signal_pairs(
        _read_valid_measurements(spark, data_dir),
        _read_signal_lookup(spark, data_dir),
        min_hours,
    )
