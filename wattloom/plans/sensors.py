"""Plans that query, profile and validate sensor data.

Unless stated otherwise, plans use only valid readings and take each sensor's attributes from
the latest sensor list that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.jobs.sensor_lists import SensorRegistry, SensorVersions
from wattloom.models import sensor_faults
from wattloom.operators import load_stats, readings, sensor_health, sensors
from wattloom.session import materialize, new_scratch_path
from wattloom.sources.datasets import read_table, stream_table
from wattloom.sources.tables import publish
from wattloom.streaming.readings import Sessions


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_valid_readings(
        read_table(spark, data_dir, "sensor_readings")
    )


def _read_current_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        sensors.get_current_sensors(read_table(spark, data_dir, "sensor_lists"))
    )


def sensor_list_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store the raw published sensor lists, and merge them into the sensor table.

    Returns the latest entry for every sensor ever listed. A missing range defaults to 0 to 100, and lists that
    are not a single JSON object are quarantined.
    """
    registry = SensorRegistry(spark, store or new_scratch_path(spark))
    registry.load(read_table(spark, data_dir, "sensor_lists"))
    return registry.sensors()


def sensor_list_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of sensor attributes for point-in-time joins with readings.

    An entry that differs from the previous one starts a new version, which is valid until the next one starts.
    Lists may be loaded in any order.
    """
    store = store or new_scratch_path(spark)
    registry = SensorRegistry(spark, store)
    versions = SensorVersions(spark, store)
    registry.load(read_table(spark, data_dir, "sensor_lists"))
    versions.follow(registry)
    return versions.read()


def sensor_history(
    spark: SparkSession,
    data_dir: str,
    *,
    sensor_type: str = "temperature",
    sensor_ids: Sequence[str] = (),
    start: str = "2024-11-30T23:00",
    end: str = "2024-12-01T01:00",
    known_at: str | None = None,
) -> DataFrame:
    """Return the readings for ``sensor_ids``, or else ``sensor_type``, as of ``known_at`` (default: ``end``).

    Readings loaded after ``known_at`` are excluded, so past reports are reproducible.
    ``start`` is inclusive and ``end`` is exclusive.
    """
    sensor_filter = (
        col("sensor_id").isin(*sensor_ids)
        if sensor_ids
        else col("sensor_type") == sensor_type
    )
    selected_sensors = _read_current_sensors(spark, data_dir).filter(sensor_filter)
    return sensors.history(
        _read_silver(spark, data_dir), selected_sensors, start, end, known_at or end
    )


def sensor_catalogue(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish attributes and reading statistics for every sensor, including silent and unknown ones.

    A sensor is ``active`` if it is listed and has readings, ``silent`` if it is listed but has none, and
    ``unknown`` if it has readings but is not listed.
    """
    catalogue = sensors.build_catalogue(
        _read_silver(spark, data_dir), _read_current_sensors(spark, data_dir)
    )
    return publish(catalogue, f"{store or new_scratch_path(spark)}/sensor_catalogue")


def sensor_quality_indicator(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    interval_seconds: float = 1.0,
) -> DataFrame:
    """Publish hourly data quality and completeness metrics for each sensor.

    Includes all bronze rows; those with a null id or timestamp form separate groups. ``completeness`` is the
    ratio of received to expected rows, at one every ``interval_seconds``, and can exceed 1.
    """
    bronze = read_table(spark, data_dir, "sensor_readings")
    metrics = sensors.compute_quality_metrics(
        bronze,
        _read_current_sensors(spark, data_dir),
        interval_seconds=interval_seconds,
    )
    hourly_metrics = metrics.withColumnRenamed("period_start", "hour_start")
    return publish(hourly_metrics, f"{store or new_scratch_path(spark)}/sensor_quality")


def readings_range_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings outside their sensor's range as of the reading's timestamp.

    A list never affects readings taken before it was published, and readings from before a sensor's first
    list are not checked.
    """
    entries = sensors.parse_list_entries(read_table(spark, data_dir, "sensor_lists"))
    return sensors.find_out_of_range_as_of(_read_silver(spark, data_dir), entries)


def sensor_outages(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 60
) -> DataFrame:
    """List the periods in which a sensor sent no valid reading, including ongoing outages.

    Returns one row per gap longer than ``min_seconds``. An ongoing outage has a null ``back_at`` and is
    measured up to the latest reading across all sensors.
    """
    return sensor_health.detect_outages(_read_silver(spark, data_dir), min_seconds)


def sensor_stuck_runs(
    spark: SparkSession, data_dir: str, *, min_readings: int = 20
) -> DataFrame:
    """Find sensors stuck at a constant value.

    Returns one row per run of at least ``min_readings`` distinct readings with that value. Only a change in
    value ends a run; a time gap does not.
    """
    return sensor_health.detect_stuck_runs(_read_silver(spark, data_dir), min_readings)


def sensor_spikes(
    spark: SparkSession, data_dir: str, *, limit: float = 4.0
) -> DataFrame:
    """Flag readings that are outliers against their sensor's rolling ten-minute baseline.

    ``score`` is the z-score relative to the previous ten full minutes. A reading is not scored if its
    baseline has fewer than ten readings or zero variance.
    """
    return sensor_health.detect_spikes(_read_silver(spark, data_dir), limit=limit)


def sensor_fault_model(
    spark: SparkSession, data_dir: str, *, store: str | None = None, limit: float = 4.0
) -> DataFrame:
    """Fit and store baselines for each sensor type, and score every sensor hour against them.

    Includes all bronze rows with an id and a timestamp. Each hour reports its most anomalous feature as
    ``symptom``, and is a ``likely_fault`` if that deviates from the baseline by over ``limit`` times its spread.
    """
    bronze = read_table(spark, data_dir, "sensor_readings")
    features = materialize(
        sensor_faults.compute_hourly_features(
            bronze, _read_current_sensors(spark, data_dir)
        )
    )
    baselines = publish(
        sensor_faults.fit_baselines(features),
        f"{store or new_scratch_path(spark)}/sensor_norms",
    )
    return sensor_faults.score(features, baselines, limit)


def stream_sensor_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    gap_seconds: int = 300,
) -> DataFrame:
    """Incrementally sessionize each sensor's readings for uptime reports.

    A session ends at a gap longer than ``gap_seconds``. Late readings are never dropped: they can extend a
    session or merge two.
    """
    job = Sessions(spark, store or new_scratch_path(spark), gap_seconds)
    return job.catch_up(stream_table(spark, data_dir, "sensor_readings"))


def load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ingestion latency, from event time to load time.

    Includes all bronze rows with a timestamp. Returns one row per load hour; the quantiles have a rank error
    of at most 0.05%, and the count and maximum are exact.
    """
    return load_stats.compute_load_latency(
        read_table(spark, data_dir, "sensor_readings")
    )


def active_sensors_approx(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store per-minute sketches of sensor ids, and use them to estimate active sensors per period.

    Hourly and daily counts are rolled up from the sketches without rescanning the readings. They are exact up
    to about 8,000 sensors, with a standard error of 1.1% above that.
    """
    sketches = load_stats.activity_sketches(_read_silver(spark, data_dir))
    return load_stats.estimate_active_sensors(
        publish(sketches, f"{store or new_scratch_path(spark)}/activity_sketches")
    )


def chatty_sensors(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the sensors that produce the most readings (heavy hitters).

    Returns each sensor with at least ``min_share`` of all bronze rows that have an id. Such an id is often
    shared by many unconfigured devices.
    """
    return load_stats.find_heavy_hitters(
        read_table(spark, data_dir, "sensor_readings"), min_share
    )
