"""Numeric expressions that treat NaN as missing and handle division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    equal_null,
    exp,
    isnan,
    lit,
    try_divide,
    when,
)

from tillwise.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    value = as_column(value)
    return when(~isnan(value), value)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, returning null for null or NaN."""
    value = nan_to_null(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def indicator(value: ColumnOrName, expected: object) -> Column:
    """Return 1 if the value equals ``expected`` and 0 otherwise, using null-safe equality."""
    return equal_null(as_column(value), lit(expected)).cast("int")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logistic_score(terms: Iterable[tuple[float, ColumnOrName]], bias: float) -> Column:
    """Return ``sigmoid(sum(weight * value) + bias)``, or null if any value is null or NaN."""
    log_odds = sum((weight * nan_to_null(value) for weight, value in terms), lit(0.0))
    return sigmoid(log_odds + bias)
