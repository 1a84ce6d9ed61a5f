"""Input tables, each a single Parquet file or directory read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "broker_messages": "topic STRING, payload BINARY, received_at TIMESTAMP",
    "raw_files": "file_name STRING, modified_at TIMESTAMP, content STRING",
    "sensor_readings": "sensor_id STRING, ts TIMESTAMP, value DOUBLE, file_name STRING, loaded_at TIMESTAMP",
    "sensor_lists": "list_id BIGINT, published_at TIMESTAMP, doc STRING",
    "flow_records": (
        "record_id BIGINT, area_id BIGINT, datetime STRING, "
        "at_ch_mwh DOUBLE, de_ch_mwh DOUBLE, fr_ch_mwh DOUBLE, it_ch_mwh DOUBLE, "
        "ch_at_mwh DOUBLE, ch_de_mwh DOUBLE, ch_fr_mwh DOUBLE, ch_it_mwh DOUBLE, "
        "nettoimport DOUBLE, delivered_at TIMESTAMP"
    ),
    "grid_assets": "asset_id STRING, latitude STRING, longitude STRING, descri STRING",
    "grid_signals": "signal_gid STRING, signal_id STRING, signal_name STRING, asset_id STRING, unit STRING",
    "signal_measurements": "signal_id STRING, ts TIMESTAMP, value DOUBLE",
    "map_features": (
        "feature_id BIGINT, layer STRING, restriction_id STRING, ring ARRAY<STRUCT<x DOUBLE, y DOUBLE>>, "
        "cell_x BIGINT, cell_y BIGINT, density DOUBLE"
    ),
    "zone_responses": "response_id BIGINT, asset_id STRING, fetched_at TIMESTAMP, body STRING",
    "community_members": (
        "member_id BIGINT, community STRING, email STRING, phone STRING, "
        "full_name STRING, street STRING, zip STRING, updated_at TIMESTAMP"
    ),
    "storage_requests": (
        "seq BIGINT, ts TIMESTAMP, method STRING, path STRING, bucket_id STRING, payload BINARY, duration_s DOUBLE"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
