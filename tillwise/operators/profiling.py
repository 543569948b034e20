"""A first look at any table: its first rows, column types, gaps and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillwise.functions.columns import (
    ColumnOrName,
    aggregate_rows,
    as_column,
    filter_not_null,
)
from tillwise.functions.numbers import nan_to_null
from tillwise.operators.joins import with_share

PREVIEW_ROWS = 5

_TYPE_NAMES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def numeric_columns(df: DataFrame) -> list[str]:
    """The names of the integer, floating and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """The names of the text and boolean columns."""
    kinds = (StringType, BooleanType)
    return [field.name for field in df.schema if isinstance(field.dataType, kinds)]


def preview(
    df: DataFrame, order: Sequence[ColumnOrName], n: int = PREVIEW_ROWS
) -> DataFrame:
    """The first ``n`` rows. A distributed table has no order of its own, so one must be named."""
    return df.orderBy(*order).limit(n)


def profile(df: DataFrame) -> DataFrame:
    """Each column's position, type and counts of filled and missing (null or NaN) values."""
    rows = []
    for number, field in enumerate(df.schema, start=1):
        may_be_nan = isinstance(field.dataType, (FloatType, DoubleType))
        filled = count(nan_to_null(field.name) if may_be_nan else as_column(field.name))
        rows.append(
            {
                "column_name": field.name,
                "column_no": number,
                "data_type": _type_name(field.dataType),
                "row_count": count("*"),
                "non_null": filled,
            }
        )
    return aggregate_rows(df, rows).withColumn(
        "missing", col("row_count") - col("non_null")
    )


def _type_name(data_type: DataType) -> str:
    names = (name for kinds, name in _TYPE_NAMES if isinstance(data_type, kinds))
    return next(names, data_type.simpleString())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each non-null ``category`` occurs in each of the columns, from a single scan."""
    texts = [as_column(name).cast("string").alias(name) for name in columns]
    values = filter_not_null(
        df.unpivot([], texts, "column_name", "category"), "category"
    )
    return values.groupBy("column_name", "category").agg(count("*").alias("n"))


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``value_counts`` with each value's ``share`` of its column's non-null rows."""
    return with_share(value_counts(df, columns), "n", by=["column_name"])
