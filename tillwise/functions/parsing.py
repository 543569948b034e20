"""Strict string parsers that return null for invalid input.

Spark's built-in casts are too lenient for validation: they accept ``85d`` and ``0x1p3`` as numbers
and ``2024`` as a date, so each value is checked against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import count, every, lit, rlike, when

from tillwise.functions.columns import ColumnOrName, as_column

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
PRECISE_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)?\z"


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_timestamp(text: ColumnOrName, precise: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd[ HH:mm:ss]`` string as ``timestamp_ntz``, defaulting to midnight.

    ``precise`` also accepts the fractional seconds and ISO ``T`` separator found in system exports.
    """
    return _cast_if_matches(
        text,
        PRECISE_TIMESTAMP_PATTERN if precise else TIMESTAMP_PATTERN,
        "timestamp_ntz",
    )


def inferred_type(text: ColumnOrName) -> Column:
    """Aggregate non-null values to infer a column's type: empty, integer, float, boolean or text."""
    type_expr = when(count(text) == 0, "empty")
    for type_name, pattern in (
        ("integer", INTEGER_PATTERN),
        ("float", DECIMAL_PATTERN),
        ("boolean", BOOLEAN_PATTERN),
    ):
        type_expr = type_expr.when(every(rlike(text, lit(pattern))), type_name)
    return type_expr.otherwise("text")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))
