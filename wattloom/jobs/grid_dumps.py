"""Import and query dumps of the asset and signal registries and their measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from wattloom.functions.time import Instant, in_period, partition_in_period, month_key
from wattloom.operators import grid
from wattloom.operators.keyed import filter_to_key_range
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize
from wattloom.sources import dumps
from wattloom.sources.tables import Table, publish


class GridStore:
    """Typed asset, signal and measurement tables.

    Measurements are partitioned by month and signal hash bucket, and sorted by signal and time.
    In lookups, an empty ID list matches all IDs.
    """

    SIGNAL_GROUPS = 8

    def __init__(self, spark: SparkSession, store: str):
        asset_schema = (
            "asset_id BIGINT, latitude DOUBLE, longitude DOUBLE, description STRING"
        )
        signal_schema = "signal_gid STRING, signal_id BIGINT, signal_name STRING, asset_id BIGINT, unit STRING"
        measurement_schema = "signal_id BIGINT, ts TIMESTAMP, value DOUBLE"
        self.store, self.group = store, pmod(xxhash64("signal_id"), self.SIGNAL_GROUPS)
        partitions = {"month": month_key("ts"), "signal_group": self.group}
        self.asset_table = Table(
            spark, f"{store}/assets", asset_schema, sort_by=["asset_id"]
        )
        self.signal_table = Table(
            spark, f"{store}/signals", signal_schema, sort_by=["asset_id", "signal_id"]
        )
        self.measurement_table = Table(
            spark,
            f"{store}/measurements",
            measurement_schema,
            partitions,
            ["signal_id", "ts"],
        )

    def replace(
        self, assets: DataFrame, signals: DataFrame, measurements: DataFrame
    ) -> None:
        """Overwrite the tables with the three dumps.

        Rows with an invalid ID, a duplicate ID or an unmatched foreign key are quarantined with a rejection reason.
        """
        self.asset_table.replace(
            grid.cast_assets(self._accepted(grid.validate_assets(assets), "assets"))
        )
        self.signal_table.replace(
            self._accepted(grid.validate_signals(signals, self.assets()), "signals")
        )
        validated_measurements = grid.validate_measurements(
            measurements, self.signals()
        )
        self.measurement_table.replace(
            self._accepted(validated_measurements, "measurements")
        )

    def assets(self, asset_ids: Sequence[int] = ()) -> DataFrame:
        """Return the assets with the given IDs."""
        return self.asset_table.read().filter(_id_filter("asset_id", asset_ids))

    def signals(
        self, asset_ids: Sequence[int] = (), signal_ids: Sequence[int] = ()
    ) -> DataFrame:
        """Return the signals that match both ``asset_ids`` and ``signal_ids``."""
        return self.signal_table.read().filter(
            _id_filter("asset_id", asset_ids) & _id_filter("signal_id", signal_ids)
        )

    def measurements(
        self, signal_id: int, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return a signal's measurements in ``[start, end)``, ordered by timestamp."""
        measurements = self._measured(start, end, self.signals(signal_ids=[signal_id]))
        return measurements.filter(col("signal_id") == signal_id).orderBy("ts")

    def lookup(
        self,
        asset_ids: Sequence[int] = (),
        signal_ids: Sequence[int] = (),
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Join assets to their signals and those signals' measurements in ``[start, end)``.

        Assets without signals and signals without measurements in the period each produce one row.
        """
        asset_signals = materialize(
            self.assets(asset_ids)
            .join(
                self.signals(asset_ids, signal_ids),
                "asset_id",
                "inner" if signal_ids else "left",
            )
            .select("asset_id", "description", "signal_id", "signal_name", "unit")
        )
        measurements = self._measured(
            start, end, asset_signals if asset_ids or signal_ids else None
        )
        unmatched = asset_signals.join(
            measurements.select("signal_id").distinct(), "signal_id", "left_anti"
        )
        joined = join_lookup(measurements, asset_signals, ["signal_id"]).unionByName(
            unmatched, allowMissingColumns=True
        )
        return joined.select(*asset_signals.columns, "ts", "value")

    def _measured(
        self, start: Instant | None, end: Instant | None, signals: DataFrame | None
    ) -> DataFrame:
        """Read the measurements in a period, pruning partitions and row groups that cannot contain ``signals``."""
        month_filter = partition_in_period("month", month_key, start, end)
        if signals is None:
            return self.measurement_table.read(month_filter).filter(
                in_period("ts", start, end)
            )
        group_filter = array_contains(
            signals.agg(collect_set(self.group)).scalar(), col("signal_group")
        )
        measurements = self.measurement_table.read(month_filter & group_filter).filter(
            in_period("ts", start, end)
        )
        return filter_to_key_range(measurements, signals, "signal_id")

    def _accepted(self, validated_rows: DataFrame, table_name: str) -> DataFrame:
        publish(
            validated_rows.filter(isnotnull("reason")),
            f"{self.store}/quarantined_{table_name}",
        )
        return validated_rows.filter(isnull("reason"))


def import_dumps(
    spark: SparkSession,
    assets_path: str,
    signals_path: str,
    measurement_dump: DataFrame,
    store: str,
) -> DataFrame:
    """Overwrite the store's tables with the JSON registry dumps and their measurements, and return an asset overview."""
    # Parse both dumps before overwriting anything, so a malformed dump leaves the tables unchanged.
    asset_dump = materialize(dumps.read_json_dump(spark, assets_path, dumps.ASSET_KEYS))
    signal_dump = materialize(
        dumps.read_json_dump(spark, signals_path, dumps.SIGNAL_KEYS)
    )
    grid_store = GridStore(spark, store)
    grid_store.replace(asset_dump, signal_dump, measurement_dump)
    return grid.build_asset_overview(
        grid_store.assets(), grid_store.signals(), grid_store.measurement_table.read()
    )


def _id_filter(col_name: str, ids: Sequence[int]) -> Column:
    return col(col_name).isin(*ids) if ids else lit(True)
