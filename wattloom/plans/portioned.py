"""Plans that replay historical data through an incremental job in batches, to show the effect of each load.

These are not exposed as commands: ``wattloom.commands`` runs the same jobs on the data available at run time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.time import instant
from wattloom.jobs.bucket_snapshot import BucketSnapshot
from wattloom.jobs.flow_deliveries import FlowStore
from wattloom.jobs.layers import CorrectedGold, FrozenGold, Silver
from wattloom.jobs.retention import Retention
from wattloom.operators import readings
from wattloom.session import new_scratch_path
from wattloom.sources.datasets import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_valid_readings(
        read_table(spark, data_dir, "sensor_readings")
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storage_requests")


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_run_before: str = "msgs_20241201",
) -> DataFrame:
    """Load unprocessed files into silver in three runs: the initial files, the rest, then a no-op rerun.

    The first run loads the files whose names sort before ``first_run_before``. Returns every valid reading as
    many times as it occurs in bronze, regardless of how the runs are split.
    """
    bronze = read_table(spark, data_dir, "sensor_readings")
    silver = Silver(spark, store or new_scratch_path(spark))
    for batch in (bronze.filter(col("file_name") < first_run_before), bronze, bronze):
        silver.load(batch)
    return silver.rows.read().drop("file_name")


def gold_write_once(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_run_until: str = "2024-12-01T00:00",
) -> DataFrame:
    """Load gold in two runs that append only new minutes, so that a published mean never changes.

    Each minute's mean covers the readings from the first load cycle containing it, recorded in ``written_at``.
    A new minute is accepted no matter how late it arrives.
    """
    silver = _read_silver(spark, data_dir)
    in_first_batch = col("loaded_at") <= instant(first_run_until)
    gold = FrozenGold(spark, store or new_scratch_path(spark))
    gold.load(silver.filter(in_first_batch))
    gold.load(silver.filter(~in_first_batch))
    return gold.rows.read()


def gold_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_load_until: str = "2024-12-01T00:00",
) -> DataFrame:
    """Build gold from the initial loads, merge in the rest and report the change to each minute.

    The means match a full rebuild. ``action`` is ``kept``, ``inserted`` or ``updated``, and
    ``previous_avg`` is the mean before the merge.
    """
    silver = _read_silver(spark, data_dir)
    gold = CorrectedGold(spark, store or new_scratch_path(spark))
    gold.load(silver.filter(col("loaded_at") <= instant(first_load_until)))
    gold.load(silver)
    return gold.changes_after(first_load_until).drop("added")


def flows_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_load_before: str = "2024-11-25T00:00",
) -> DataFrame:
    """Load the initial deliveries, then upsert the rest so that redelivered hours replace earlier records.

    Returns one row per area and instant, regardless of UTC offset notation, with the last delivered record
    and the number of ``versions`` received.
    """
    records = read_table(spark, data_dir, "flow_records")
    in_first_batch = col("delivered_at") < instant(first_load_before)
    flow_store = FlowStore(spark, store or new_scratch_path(spark))
    flow_store.merge(records.filter(in_first_batch))
    flow_store.merge(records.filter(~in_first_batch))
    return flow_store.current.read().drop("delivered_at")


def bucket_bulk_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    snapshot_at: str = "2024-12-02T10:00",
) -> DataFrame:
    """Snapshot the writes before ``snapshot_at``, bulk upsert the rest and report the changes.

    Returns the latest write for each id, ordered by ``seq``. ``action`` is ``inserted``, ``replaced`` or
    ``kept``.
    """
    puts = _read_requests(spark, data_dir).filter(col("method") == "PUT")
    is_before_snapshot = col("ts") < instant(snapshot_at)
    snapshot = BucketSnapshot(spark, store or new_scratch_path(spark))
    snapshot.apply(puts.filter(is_before_snapshot))
    return snapshot.upsert(puts.filter(~is_before_snapshot))


def bucket_bulk_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    snapshot_at: str = "2024-12-02T10:00",
) -> DataFrame:
    """Store a snapshot, apply all subsequent deletes in bulk and report the outcome for each id.

    The ``outcome`` is ``deleted``, ``bad request`` for an id missing from the snapshot, or ``kept`` for an id
    with no delete request.
    """
    requests = _read_requests(spark, data_dir)
    is_before_snapshot = col("ts") < instant(snapshot_at)
    snapshot = BucketSnapshot(spark, store or new_scratch_path(spark))
    snapshot.apply(requests.filter(is_before_snapshot))
    return snapshot.delete(
        requests.filter(~is_before_snapshot & (col("method") == "DELETE"))
    )


def sensor_store_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_run_at: str = "2024-12-01T00:00",
    last_run_at: str = "2024-12-01T03:00",
    retention_minutes: float = 90,
) -> DataFrame:
    """Load silver in two batches, apply retention after each, and list the contents of each storage tier.

    Each run archives readings older than ``retention_minutes``. Late arrivals stay in silver until the next run.
    """
    bronze = read_table(spark, data_dir, "sensor_readings")
    in_first_batch = col("loaded_at") <= instant(first_run_at)
    retention = Retention(spark, store or new_scratch_path(spark))
    for batch, run_at in (
        (bronze.filter(in_first_batch), first_run_at),
        (bronze.filter(~in_first_batch), last_run_at),
    ):
        retention.silver.load(batch, run_at)
        retention.upkeep(retention_minutes, run_at)
    return retention.inventory()
