"""Check that every deterministic plan matches its reference SQL on the sample tables."""

import inspect
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, data_dir, physical_plan

SUBJECTS = [
    "ingest",
    "layers",
    "sensors",
    "flows",
    "grid",
    "members",
    "drones",
    "storage",
]
FORBIDDEN_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plans_with_sql():
    statements = {}
    for subject in SUBJECTS:
        statements |= vars(import_module(f"wattloom.plans.{subject}_sql"))
    for module in (
        import_module(f"wattloom.plans.{subject}")
        for subject in [*SUBJECTS, "portioned"]
    ):
        for name, plan in inspect.getmembers(module, inspect.isfunction):
            if (
                plan.__module__ == module.__name__
                and not name.startswith("_")
                and name.upper() in statements
            ):
                yield pytest.param(plan, statements[name.upper()], id=name)


@pytest.mark.parametrize("plan, sql", list(plans_with_sql()))
def test_plan_matches_sql_without_cross_joins_or_row_wise_python_udfs(
    spark, monkeypatch, plan, sql
):
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        physical_plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result_df = plan(spark, data_dir("sf0.01"))
    physical_plans.append(physical_plan(result_df))
    assert not [
        operator for operator in FORBIDDEN_STEPS if operator in "".join(physical_plans)
    ]
    assert_matches_sql(result_df, data_dir("sf0.01"), sql)
