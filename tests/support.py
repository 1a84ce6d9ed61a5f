"""Helpers for building rows and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.sources.datasets import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def _arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_arrow_table(name, rows)).coalesce(2)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append the rows to each named input table in ``folder`` as a new Parquet file."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(name, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
        )
    return str(folder)


def corrupt_parquet_files(folder: str, pattern: str) -> None:
    """Overwrite the Parquet files in matching directories with invalid bytes so that reading them fails."""
    files = list(Path(folder).glob(f"**/{pattern}/**/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def readings(
    spark: SparkSession, rows: list[tuple], loaded_at: datetime = START
) -> DataFrame:
    """Create a bronze sensor readings DataFrame from ``(sensor_id, ts, value)`` tuples."""
    return table(
        spark, "sensor_readings", [(*row, "a.json", loaded_at) for row in rows]
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in arrow_table.select(
            list(columns) or arrow_table.column_names
        ).columns
    ]
    return sorted(zip(*column_values), key=_order)


def _order(row: tuple) -> list:
    """Return a sort key that compares non-float values first, so that rounding error cannot reorder rows."""
    exact_key = [
        (True, 0) if value is None or isinstance(value, float) else (False, value)
        for value in row
    ]
    return [
        exact_key,
        [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row],
    ]


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that a result has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual_rows, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def _approx_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of the DuckDB query."""
    expected = run_sql(folder, sql)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
