"""Sales reports precomputed for every combination of the dashboard's region and segment filters.

An order line matches up to four combinations: its region or ``ALL``, with its segment or ``ALL``.
To avoid multiplying the work, lines are pre-aggregated before being exploded by combination.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    count,
    desc,
    explode,
    lit,
    to_date,
    when,
)

from tillwise.functions.columns import filter_not_null
from tillwise.functions.money import line_cents, total_revenue
from tillwise.functions.numbers import sum_or_zero
from tillwise.operators import sales
from tillwise.operators.joins import broadcast_if_small, union_tables
from tillwise.operators.ordering import with_global_row_number, get_top_n
from tillwise.operators.selection import ALL, NO_FILTER_VALUES
from tillwise.sources.scratch import checkpoint

FILTER_COLUMNS = list(sales.DIMENSIONS)

# The maximum number of top products that the dashboard can show.
MAX_TOP_PRODUCTS = 20


def kpis(lines: DataFrame) -> DataFrame:
    """Compute revenue, orders and average order value per filter combination."""
    return sales.with_avg_order_value(revenue_and_orders(lines))


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue, orders and the moving average per filter combination and calendar day."""
    dated_lines = filter_not_null(lines, "order_date").withColumn(
        "order_day", to_date("order_date")
    )
    return sales.with_daily_moving_average(
        revenue_and_orders(dated_lines, ["order_day"]), FILTER_COLUMNS
    )


def top_products(lines: DataFrame, n: int = MAX_TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by revenue per filter combination."""
    grouped = _normalize_filter_values(lines).groupBy(
        *FILTER_COLUMNS, *sales.PRODUCT_KEYS
    )
    subtotals = grouped.agg(
        F.sum(line_cents()).alias("cents"), F.sum("quantity").alias("quantity")
    )
    totals = sales.aggregate_product_totals(
        _expand_filter_combinations(subtotals), FILTER_COLUMNS
    )
    ranked = get_top_n(totals, sales.product_sort_order(), n, FILTER_COLUMNS)
    return ranked.select(
        *FILTER_COLUMNS, "place", *sales.PRODUCT_KEYS, "revenue", "quantity"
    )


def revenue_and_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``revenue`` and the exact distinct ``orders`` count per filter combination and group."""
    lines = _normalize_filter_values(lines)
    measures = F.sum(line_cents()).alias("cents"), count("*").alias("lines")
    subtotals = _expand_filter_combinations(
        checkpoint(lines.groupBy(*FILTER_COLUMNS, *by).agg(*measures))
    )
    line_counts = subtotals.groupBy(FILTER_COLUMNS).agg(F.sum("lines").alias("lines"))
    return (
        union_tables([subtotals, _count_orders(lines, line_counts, by)])
        .groupBy(*FILTER_COLUMNS, *by)
        .agg(
            total_revenue("cents").alias("revenue"),
            sum_or_zero("orders").alias("orders"),
        )
    )


def _count_orders(
    lines: DataFrame, line_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return partial ``orders`` counts that sum to each filter combination's distinct order count.

    Each combination is assigned a bit in a 64-bit word, with those matching the most lines in the
    first word. An order is then shuffled once per word as a bitmask, instead of once per combination.
    """
    filter_bits = with_global_row_number(
        line_counts, [desc("lines"), *FILTER_COLUMNS], "number"
    ).selectExpr(
        *FILTER_COLUMNS,
        "number div 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bit",
    )
    aliases = {f"own_{name}": name for name in FILTER_COLUMNS}
    masks = (
        _expand_filter_combinations(
            filter_bits.selectExpr(
                *FILTER_COLUMNS,
                *(f"{name} AS {alias}" for alias, name in aliases.items()),
            )
        )
        .join(filter_bits, FILTER_COLUMNS)
        .groupBy(*aliases, "word")
        .agg(bit_or("bit").alias("mask"))
        .withColumnsRenamed(aliases)
    )
    orders_per_mask = (
        filter_not_null(lines, "order_id")
        .join(broadcast_if_small(checkpoint(masks)), FILTER_COLUMNS)
        .groupBy(*by, "word", "order_id")
        .agg(bit_or("mask").alias("mask"))
        .groupBy(*by, "word", "mask")
        .agg(count("*").alias("orders"))
    )
    matched = orders_per_mask.join(filter_bits, "word").filter("mask & bit <> 0")
    return matched.select(*FILTER_COLUMNS, *by, "orders")


def _normalize_filter_values(lines: DataFrame) -> DataFrame:
    """Replace region and segment values that are null or in ``NO_FILTER_VALUES`` with ``ALL``."""
    return lines.withColumns(
        {
            name: when(~col(name).isin(*NO_FILTER_VALUES), col(name)).otherwise(ALL)
            for name in FILTER_COLUMNS
        }
    )


def _expand_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into every filter combination it matches, including the ``ALL`` rollups."""
    for name in FILTER_COLUMNS:
        df = df.withColumn(name, explode(array_distinct(array(name, lit(ALL)))))
    return df
