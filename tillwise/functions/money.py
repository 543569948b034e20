"""Revenue arithmetic and currency formatting.

Totals are summed in cents stored as doubles. Integers below 2**53 add exactly, so totals are
independent of partitioning and cost no more than a floating-point sum. Above that limit (an amount
of about 90 trillion), doubles lose cent precision and totals have ordinary rounding error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, rint, when

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.numbers import nan_to_null

CURRENCY_SYMBOL = "₹"


def line_revenue(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Return quantity times price, or null if either is null or NaN."""
    return nan_to_null(as_column(quantity) * as_column(price))


def line_cents(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Return an order line's revenue in cents, for aggregation.

    Prices with at most two decimal places convert to whole cents. Higher-precision prices keep
    their fractional cents, so rounding is deferred until after aggregation.
    """
    price = as_column(price).cast("double")
    cents = price * 100
    rounded_cents = rint(cents)
    return line_revenue(
        quantity, when(rounded_cents / 100 == price, rounded_cents).otherwise(cents)
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount rounded to two decimal places, treating null as 0."""
    return F.round(coalesce(cents, lit(0.0))) / 100


def total_revenue(cents: ColumnOrName | None = None) -> Column:
    """Sum revenue from order lines or a cents column, returning 0 if there are no non-null values."""
    return from_cents(F.sum(line_cents() if cents is None else cents))


def round_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places in double precision, using half-even rounding."""
    return rint(as_column(amount) * 100) / 100


def format_money(amount: ColumnOrName, symbol: str = CURRENCY_SYMBOL) -> Column:
    """Text such as ``₹1,234,567.80`` or ``₹-950.00``, whatever the machine's locale."""
    return concat(lit(symbol), format_number(amount, 2))
