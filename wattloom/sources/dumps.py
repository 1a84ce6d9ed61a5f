"""Readers and writers for CSV and JSON files exchanged with external systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.operators.flows import METRIC_COLUMNS
from wattloom.sources.datasets import SCHEMAS

CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Map JSON keys in the registry dumps to column names. The two dumps capitalize the asset id key differently.
ASSET_KEYS = {
    "AssetID": "asset_id",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "descri": "descri",
}
SIGNAL_KEYS = {
    "SignalGId": "signal_gid",
    "SignalId": "signal_id",
    "SignalName": "signal_name",
    "AssetId": "asset_id",
    "Unit": "unit",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. File name order preserves the input's sort order."""
    df.write.options(**CSV_FORMAT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files, validating their headers against ``schema`` case-insensitively."""
    return (
        spark.read.options(**CSV_FORMAT, **options, enforceSchema="false")
        .schema(schema)
        .csv(path)
    )


def read_flow_csv(spark: SparkSession, path: str, by_area: bool = True) -> DataFrame:
    """Read hourly flow files: deliveries per grid area, or the ten-column national series as area 0.

    Quoted fields may span lines, so each file is read by a single task. ``damaged_row`` holds the raw text of
    any record that does not match the schema.
    """
    national_schema = ", ".join(
        ["datetime STRING", *(f"{name} DOUBLE" for name in METRIC_COLUMNS)]
    )
    schema = (
        f"{SCHEMAS['flow_records'] if by_area else national_schema}, damaged_row STRING"
    )
    records = read_csv(
        spark, path, schema, multiLine="true", columnNameOfCorruptRecord="damaged_row"
    )
    return records if by_area else records.selectExpr("0L AS area_id", "*")


def read_json_dump(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read files that each contain one JSON array of objects, failing on malformed input."""
    schema = ", ".join(f"{key} STRING" for key in column_mapping)
    return (
        spark.read.schema(schema)
        .json(path, multiLine=True, mode="FAILFAST")
        .toDF(*column_mapping.values())
    )
