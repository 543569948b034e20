"""Filters for the sales dashboard."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillwise.functions.columns import aggregate_rows
from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.functions.money import line_cents, total_revenue

# The drop-down option that selects every region or segment.
ALL = "ALL"
NO_FILTER_VALUES = ("", ALL)


def in_date_range(
    column: str, start: str | date | None, end: str | date | None
) -> Column:
    """Build a range predicate with optional, inclusive bounds. Date-only bounds mean midnight."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= col(column) <= timestamp_ntz_literal(end)
    return condition


def optional_isin(column: str, values: Sequence[str] | None) -> Column:
    """Build an ``isin`` predicate that matches all rows if ``values`` is None or empty."""
    return col(column).isin(*values) if values else lit(True)


def optional_equals(column: str, value: str | None) -> Column:
    """Build an equality predicate that matches all rows if ``value`` is None, empty or ``ALL``."""
    return (
        lit(True)
        if value is None or value in NO_FILTER_VALUES
        else col(column) == value
    )


@dataclass(frozen=True)
class FilterSelection:
    """A dashboard user's selected filters. Nulls are excluded only where a filter is active."""

    start: str | date | None = None
    end: str | date | None = None
    products: Sequence[str] | None = None
    region: str | None = None
    segment: str | None = None

    def condition(self) -> Column:
        """Build a predicate that is true for order lines matching all filters."""
        return (
            in_date_range("order_date", self.start, self.end)
            & optional_isin("product_id", self.products)
            & optional_equals("region", self.region)
            & optional_equals("segment", self.segment)
        )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Return the order lines that match all filters."""
        return lines.filter(self.condition())


def selection_totals(
    lines: DataFrame, selections: Mapping[str, FilterSelection]
) -> DataFrame:
    """Compute line count and revenue per selection in one scan, including those with no matches."""
    conditions = {name: selection.condition() for name, selection in selections.items()}
    row_specs = (
        {
            "selection": name,
            "line_count": count_if(condition),
            "revenue": total_revenue(when(condition, col("cents"))),
        }
        for name, condition in conditions.items()
    )
    return aggregate_rows(lines.withColumn("cents", line_cents()), row_specs)
