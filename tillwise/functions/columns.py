"""Helpers for column references, required-column checks, null filtering and aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

ColumnOrName = Column | str


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def as_column(column: ColumnOrName) -> Column:
    """Return a Column as is, or resolve a name to a top-level column, treating dots literally."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def require_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` if any column is missing (case-sensitive)."""
    missing = set(column_names) - set(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def filter_not_null(df: DataFrame, *column_names: str) -> DataFrame:
    """Drop rows with a null in any given column, using filters that allow predicate pushdown."""
    for name in column_names:
        df = df.filter(isnotnull(as_column(name)))
    return df


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row of named aggregates and literals per spec, in a single scan of ``df``."""
    structs = (
        struct(*(lit(expr).alias(name) for name, expr in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
