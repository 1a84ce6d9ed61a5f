"""Numeric checks and statistics that tolerate NaN, infinities and constant input."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    isnan,
    isnull,
    lit,
    nanvl,
    percentile_approx,
    stddev_pop,
    try_divide,
    try_multiply,
    when,
)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def is_missing(col_name: str) -> Column:
    """Check whether a value is null or NaN."""
    return isnull(col_name) | isnan(col_name)


def zero_if_missing(value: Column | str) -> Column:
    """Replace null and NaN with zero."""
    return coalesce(nanvl(value, lit(0.0)), lit(0.0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part; return null for anything else."""
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent; return null for other text, such as ``NaN``."""
    return when(
        text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"), text.try_cast("double")
    )


def stable_mean(value: Column | str) -> Column:
    """Compute a group's mean, avoiding floating-point summation error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation, returning null instead of failing if either input is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(try_multiply(part, lit(100.0)), total)


def latency_percentiles(value: Column | str) -> list[Column]:
    """Return the ``p50_s``, ``p95_s`` and ``p99_s`` aggregates, computed from one mergeable quantile sketch."""
    percentiles = percentile_approx(value, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return [
        percentiles[index].alias(name)
        for index, name in enumerate(["p50_s", "p95_s", "p99_s"])
    ]
