"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once for ``body``, even in a conditional branch, where Spark would otherwise re-evaluate it."""
    return transform(array(expr), body)[0]


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column through a single-row ``explode`` so that predicate pushdown does not re-evaluate ``expr``."""
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))
