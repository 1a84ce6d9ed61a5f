"""Validation, joins and aggregations for grid assets, signals and measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wattloom.functions.numbers import parse_plain_decimal, pearson, stable_mean
from wattloom.functions.time import (
    HOUR,
    MINUTE,
    local_date,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from wattloom.operators.keyed import get_earliest_by_key, filter_to_key_range
from wattloom.operators.ordered import with_recent_value
from wattloom.operators.series import CHUNK_SECONDS, average_by_timestamp
from wattloom.operators.skew import has_hot_key, join_lookup
from wattloom.session import materialize

POWER, VOLTAGE = "kW", "kV"


def is_valid_id(col_name: str) -> Column:
    """Check that an id is a canonical positive integer of at most 18 digits, so it fits a BIGINT. Never null."""
    return coalesce(col(col_name).rlike(r"\A[1-9]\d{0,17}\z"), lit(False))


def cast_assets(assets: DataFrame) -> DataFrame:
    """Cast the id and coordinates of raw asset rows to numeric types."""
    return assets.select(
        col("asset_id").try_cast("long").alias("asset_id"),
        parse_plain_decimal(col("latitude")).alias("latitude"),
        parse_plain_decimal(col("longitude")).alias("longitude"),
        col("descri").alias("description"),
    )


def validate_assets(assets: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid assets. Only one row per id is accepted."""
    attributes = struct("latitude", "longitude", "descri")
    first_rows = assets.groupBy("asset_id").agg(F.min(attributes).alias("first_row"))
    reason = when(~is_valid_id("asset_id"), "bad_id").when(
        attributes != col("first_row"), "repeated_id"
    )
    return (
        assets.distinct()
        .join(first_rows, "asset_id", "left")
        .select(*assets.columns, reason.alias("reason"))
    )


def validate_signals(signals: DataFrame, imported_assets: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid signals. For duplicate ids, the lowest ``signal_gid`` is accepted."""
    flagged = _flag_known_keys(signals, imported_assets, "asset_id").withColumn(
        "reason",
        when(~is_valid_id("signal_id"), "bad_id").when(
            isnull("known"), "unknown_asset"
        ),
    )
    first_gids = (
        flagged.filter(isnull("reason"))
        .groupBy("signal_id")
        .agg(F.min("signal_gid").alias("first_gid"))
    )
    reason = coalesce(
        "reason", when(col("signal_gid") != col("first_gid"), "repeated_id")
    )
    joined = join_lookup(flagged, materialize(first_gids), ["signal_id"], "left")
    return joined.select(*signals.columns, reason.alias("reason"))


def validate_measurements(
    measurements: DataFrame, imported_signals: DataFrame
) -> DataFrame:
    """Add a rejection ``reason``, null for valid measurements. The measured value is not validated."""
    reason = when(isnull("known"), "unknown_signal").when(isnull("ts"), "no_time")
    flagged = _flag_known_keys(measurements, imported_signals, "signal_id")
    return flagged.select(*measurements.columns, reason.alias("reason"))


def _flag_known_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    return join_lookup(
        df,
        reference_df.select(col(key).cast("string"), lit(True).alias("known")),
        [key],
        "left",
    )


def build_asset_overview(
    assets: DataFrame, signals: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return every imported asset with its signal and measurement counts."""
    counts = (
        signals.join(measurements.groupBy("signal_id").count(), "signal_id", "left")
        .groupBy("asset_id")
        .agg(F.count("*").alias("signals"), F.sum("count").alias("measurements"))
    )
    return assets.join(counts, "asset_id", "left").fillna(
        0, ["signals", "measurements"]
    )


def build_integrity_report(
    assets: DataFrame, signals: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Report referential integrity violations and duplicate keys in the dumps, one row per problem and id."""

    def unpivot_problems(df: DataFrame, key: str, **counts: Column) -> DataFrame:
        columns = [
            count.cast("long").alias(problem) for problem, count in counts.items()
        ]
        return df.select(col(key).alias("id"), *columns).unpivot(
            "id", list(counts), "problem", "row_count"
        )

    measurement_counts = (
        measurements.groupBy("signal_id", "ts")
        .count()
        .groupBy("signal_id")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(isnotnull("ts"), col("count") - 1)).alias("repeats"),
        )
    )
    signal_count = col("count")
    known_assets = assets.select("asset_id", lit(True).alias("known"))
    asset_problems = unpivot_problems(
        known_assets.join(signals.groupBy("asset_id").count(), "asset_id", "full"),
        "asset_id",
        unknown_asset=when(isnull("known"), signal_count),
        asset_without_signal=when(signal_count.isNull(), 1),
    )
    signal_problems = unpivot_problems(
        measurement_counts.join(
            signals.filter(isnotnull("signal_id")).groupBy("signal_id").count(),
            "signal_id",
            "full",
        ),
        "signal_id",
        unknown_signal=when(signal_count.isNull(), col("rows")),
        repeated_signal=signal_count - 1,
        repeated_measurement=when(isnotnull("signal_id"), col("repeats")),
    )
    problems = asset_problems.unionByName(signal_problems).filter(col("row_count") > 0)
    return problems.select("problem", "id", "row_count")


def list_signals(
    assets: DataFrame,
    signals: DataFrame,
    measurements: DataFrame,
    asset_ids: Sequence[str] | None = None,
) -> DataFrame:
    """List signals with their measurement count and time range, optionally filtered to ``asset_ids``."""
    if asset_ids is not None:
        assets = assets.filter(col("asset_id").isin(*asset_ids))
    asset_signals = signals.join(assets, "asset_id").selectExpr(
        "signal_gid",
        "asset_id",
        "descri AS description",
        "signal_id",
        "signal_name",
        "unit",
    )
    if asset_ids is not None:
        measurements = filter_to_key_range(
            measurements, asset_signals, "signal_id"
        ).join(asset_signals, "signal_id", "left_semi")
    measurement_stats = measurements.groupBy("signal_id").agg(
        F.count("ts").alias("measurements"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        asset_signals.join(measurement_stats, "signal_id", "left")
        .select(*asset_signals.columns, "measurements", "first_ts", "last_ts")
        .fillna(0, "measurements")
    )


def build_signal_lookup(signals: DataFrame) -> DataFrame:
    """Map each signal to the asset and unit of its lowest ``signal_gid`` row, omitting it if that row has no asset."""
    first_rows = get_earliest_by_key(
        signals.select("signal_id", "signal_gid", "asset_id", "unit"),
        ["signal_id"],
        ["signal_gid"],
    )
    return first_rows.filter(col("asset_id") != "").drop("signal_gid")


def compute_daily_load(
    measurements: DataFrame, signals: DataFrame, zone: str
) -> DataFrame:
    """Average all power measurements per local day, returning a ``(day, factor)`` series."""
    signal_stats = measurements.groupBy(
        "signal_id", local_date("ts", zone).alias("day")
    ).agg(
        F.sum("value").alias("total"),
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    power_signals = signals.filter(col("unit") == POWER).select("signal_id").distinct()
    mean = when(F.min("low") == F.max("high"), F.min("low")).otherwise(
        F.sum("total") / F.sum("n")
    )
    return (
        signal_stats.join(power_signals, "signal_id")
        .groupBy("day")
        .agg(mean.alias("factor"))
    )


def align_power_voltage(
    measurements: DataFrame,
    signal_lookup: DataFrame,
    max_age_seconds: int = 15 * MINUTE,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """As-of join each power measurement to its asset's latest voltage within ``max_age_seconds``.

    Power and voltage share one timeline per asset. Chunking by time cannot split a hot ``(asset_id, ts)``
    key, so each hot key is aggregated to one placeholder row, whose voltage is joined back to its power rows.
    """
    join_keys = ["asset_id", "ts"]
    is_power = isnotnull("power_kw")
    asset_measurements = join_lookup(
        measurements,
        signal_lookup.filter(col("unit").isin(POWER, VOLTAGE)),
        ["signal_id"],
    ).select(
        *join_keys,
        "signal_id",
        when(col("unit") == POWER, col("value")).alias("power_kw"),
        when(col("unit") == VOLTAGE, col("value")).alias("value"),
    )
    is_hot_key = has_hot_key(asset_measurements, join_keys)
    placeholders = (
        asset_measurements.filter(is_hot_key)
        .groupBy(*join_keys)
        .agg(F.max("value").alias("value"))
    )
    timeline = asset_measurements.filter(~is_hot_key).unionByName(
        placeholders, allowMissingColumns=True
    )
    aligned = with_recent_value(
        timeline, "asset_id", col("value"), "voltage", max_age_seconds, chunk_seconds
    )

    latest_voltage = when(isnotnull("value"), struct("ts", "value")).otherwise(
        col("voltage")
    )
    # Safe to broadcast: there is one placeholder per hot key, and at most skew.MAX_SHARES hot keys.
    hot_key_voltages = broadcast(
        aligned.filter(is_hot_key).select(*join_keys, latest_voltage.alias("voltage"))
    )
    return (
        aligned.filter(is_power)
        .unionByName(
            asset_measurements.filter(is_hot_key & is_power).join(
                hot_key_voltages, join_keys
            )
        )
        .withColumns(
            {"voltage_ts": col("voltage.ts"), "voltage_kv": col("voltage.value")}
        )
        .select("asset_id", "signal_id", "ts", "power_kw", "voltage_ts", "voltage_kv")
    )


def compute_daily_energy(
    measurements: DataFrame,
    signal_lookup: DataFrame,
    max_gap_seconds: int = 30 * MINUTE,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Compute energy per asset and UTC day with the trapezoidal rule, skipping gaps over ``max_gap_seconds``."""
    power_signals = signal_lookup.filter(col("unit") == POWER)
    points = average_by_timestamp(
        join_lookup(measurements, power_signals.select("signal_id"), ["signal_id"])
    )
    interval_seconds = seconds_between("start.ts", "ts")
    signal_energy = (
        with_recent_value(
            points, "signal_id", col("value"), "start", max_gap_seconds, chunk_seconds
        )
        .filter(isnotnull("start"))
        .groupBy("signal_id", utc_date("start.ts").alias("day"))
        .agg(
            F.sum(
                (col("start.value") + col("value")) / 2 * interval_seconds / HOUR
            ).alias("kwh"),
            F.sum(interval_seconds / HOUR).alias("hours"),
        )
    )
    return (
        signal_energy.join(power_signals, "signal_id")
        .groupBy("asset_id", "day")
        .agg(
            F.sum("kwh").alias("energy_kwh"),
            F.sum("hours").alias("signal_hours"),
            F.count("*").alias("signals"),
        )
    )


def correlate_signal_pairs(
    measurements: DataFrame, signal_lookup: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of each pair of an asset's signals over their overlapping hours.

    Signals are aggregated to hourly means and self-joined on asset and hour, so long histories and
    high-frequency signals do not cause skew, and signals with no overlapping hours are never paired.
    """
    hourly_means = (
        measurements.groupBy("signal_id", time_bucket_index("ts", HOUR).alias("hour"))
        .agg(stable_mean("value").alias("mean"))
        .join(signal_lookup, "signal_id")
    )
    left, right = (
        hourly_means.selectExpr(
            "asset_id", "hour", f"signal_id AS signal_{s}", f"mean AS mean_{s}"
        )
        for s in "ab"
    )
    return (
        left.join(right, ["asset_id", "hour"])
        .filter(col("signal_a") < col("signal_b"))
        .groupBy("asset_id", "signal_a", "signal_b")
        .agg(
            F.count("*").alias("hours"),
            pearson("mean_a", "mean_b").alias("correlation"),
        )
        .filter(col("hours") >= min_hours)
    )
