"""Spark session configuration, shared scratch space and lineage truncation."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.files import get_fs_and_path

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load cycle overflows the default codegen cache of 100 classes, so every cycle would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With per-session class loaders, every class lookup during code generation costs a remote call.
    "spark.sql.artifact.isolation.enabled": "false",
}
STATE_SETTINGS = {
    # Keep streaming state off-heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE adjust the partition count of a cached result to its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **STATE_SETTINGS,
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream over many small files would otherwise start one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The default open cost of 4 MiB per file splits a few MiB of raw files into hundreds of tasks.
    "spark.sql.files.openCostInBytes": "256k",
}
SCRATCH_DIR_ENV_VAR = "WATTLOOM_SCRATCH_DIR"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_materialized_paths: ContextVar[list[str]] = ContextVar("working_copies")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``SETTINGS`` apply unless the caller or cluster sets them, and do not affect results."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def new_scratch_path(spark: SparkSession) -> str:
    """Name a fresh folder inside the shared folder that ``spark.checkpoint.dir`` points to.

    Where a session has none, the warehouse serves. A session on one machine may name a folder of that machine in
    ``WATTLOOM_SCRATCH_DIR`` instead, which a cluster ignores.
    """
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or (is_local and os.environ.get(SCRATCH_DIR_ENV_VAR))
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    return f"{root.rstrip('/')}/wattloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared scratch space and reading them back.

    The files survive executor loss, and their sizes let Spark decide whether to broadcast the result. Upstream
    shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    build: Callable[[], DataFrame], save: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Save the result of ``build``, then delete the intermediate results that it materialized.

    ``save`` writes the DataFrame and reads it back, using scratch space by default.
    """
    intermediate_paths: list[str] = []
    token = _materialized_paths.set(intermediate_paths)
    try:
        df = build()
    finally:
        _materialized_paths.reset(token)
    result = save(df)
    for path in intermediate_paths:
        fs, hadoop_path = get_fs_and_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)
    return result


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan if it has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Streams started in the block keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
