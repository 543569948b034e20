"""Sales reports over order lines.

Returns and duplicate lines are included, NaN prices are treated as null, and lines with a null
grouping key are excluded from that aggregation. Distinct counts are exact: Spark first groups by
both the key and the counted value, which spreads a skewed day, region or customer across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count_distinct,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from tillwise.functions.columns import filter_not_null
from tillwise.functions.money import (
    format_money,
    line_cents,
    line_revenue,
    total_revenue,
)
from tillwise.functions.numbers import ratio_or_zero, sum_or_zero
from tillwise.functions.text import first_word, has_word, option_label
from tillwise.operators.ordering import (
    with_group_row_number,
    get_top_n,
    with_moving_average,
)
from tillwise.sources.scratch import checkpoint

PRODUCT_KEYS = ("product_id", "product_name")
DIMENSIONS = ("region", "segment")
HIERARCHY = ("region", "segment", "category")
MOVING_AVERAGE_POINTS = 7
TOP_PRODUCTS = 8


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add a ``revenue`` column, overwriting any existing one."""
    return lines.withColumn("revenue", line_revenue())


def with_catalog_names(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up ``product_name`` in the catalog and flag matched products as ``listed``.

    No join hint is used: Spark broadcasts the catalog if it is small enough and shuffles otherwise.
    """
    name_lookup = catalog.select(*PRODUCT_KEYS, lit(True).alias("listed"))
    joined = lines.drop("product_name").join(name_lookup, "product_id", "left")
    return joined.withColumn("listed", isnotnull("listed"))


def date_sort_order(tiebreaker: str) -> list[Column | str]:
    """Return the sort order for stored lines: date ascending, nulls last."""
    return [asc_nulls_last("order_date"), tiebreaker]


def label_of_max(value_col: str, label_col: str, tiebreakers: Sequence[str]) -> Column:
    """Aggregate to the label of the row with the largest value, breaking ties in ascending order."""
    sort_key = when(isnotnull(value_col), struct(negative(value_col), *tiebreakers))
    return min_by(label_col, sort_key)


def aggregate_revenue_and_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total ``revenue`` and the distinct count of ``orders`` per group."""
    return (
        filter_not_null(lines, *by)
        .groupBy(*by)
        .agg(
            total_revenue().alias("revenue"), count_distinct("order_id").alias("orders")
        )
    )


def kpis(lines: DataFrame) -> DataFrame:
    """Return a single row with revenue, order count and average order value."""
    return with_avg_order_value(aggregate_revenue_and_orders(lines))


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    """Add ``avg_order_value``, defaulting to 0 when there are no orders."""
    return totals.withColumn("avg_order_value", ratio_or_zero("revenue", "orders"))


def compute_kpis(lines: DataFrame) -> DataFrame:
    """Return the dashboard's KPI row, including formatted revenue and average order value."""
    return kpis(lines).select(
        col("revenue").alias("total_revenue"),
        "orders",
        "avg_order_value",
        format_money("revenue").alias("revenue_text"),
        format_money("avg_order_value").alias("avg_order_text"),
    )


def trend(lines: DataFrame, points: int = MOVING_AVERAGE_POINTS) -> DataFrame:
    """Return revenue and orders per ``order_date``, with a moving average over ``points`` rows.

    Each distinct timestamp gets its own row, so the series can be as large as the input. The
    moving average is therefore computed in blocks rather than in a single window.
    """
    series = aggregate_revenue_and_orders(lines, ["order_date"])
    return with_moving_average(series, ["order_date"], "revenue", points, f"ma{points}")


def with_daily_moving_average(
    daily_totals: DataFrame, by: Sequence[str], points: int = MOVING_AVERAGE_POINTS
) -> DataFrame:
    """Add a moving average of revenue over each group's last ``points`` days with sales.

    ``daily_totals`` has one row per group and ``order_day``, so the size of each window partition
    is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*by).orderBy("order_day").rowsBetween(1 - points, 0)
    return daily_totals.withColumn(f"ma{points}", avg("revenue").over(window))


def product_totals(lines: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by the product id and name recorded on the order lines."""
    return aggregate_product_totals(lines.withColumn("cents", line_cents()))


def product_sort_order() -> list[Column | str]:
    """Return the sort order for all product rankings: revenue descending, then id and name."""
    return [desc("revenue"), *PRODUCT_KEYS]


def top_products(lines: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    ranked = get_top_n(product_totals(lines), product_sort_order(), n)
    return ranked.select("place", *PRODUCT_KEYS, "revenue", "quantity")


def aggregate_product_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``cents`` and ``quantity`` into product totals per group."""
    return (
        filter_not_null(df, *PRODUCT_KEYS)
        .groupBy(*by, *PRODUCT_KEYS)
        .agg(
            total_revenue("cents").alias("revenue"),
            sum_or_zero("quantity").alias("quantity"),
        )
    )


def filter_complete_hierarchy(lines: DataFrame) -> DataFrame:
    """Keep lines with a region, segment and product name; add its first word as ``category``."""
    complete_lines = filter_not_null(lines, *DIMENSIONS).filter(
        has_word("product_name")
    )
    return complete_lines.withColumn("category", first_word("product_name"))


def segment_breakdown(lines: DataFrame) -> DataFrame:
    """Compute revenue and distinct customers per region, segment and category."""
    return (
        filter_complete_hierarchy(lines)
        .groupBy(*HIERARCHY)
        .agg(*_revenue_and_customer_aggregates(line_cents()))
    )


def segment_rollup(lines: DataFrame) -> DataFrame:
    """Return ``segment_breakdown`` with subtotals, recomputed as distinct counts are not additive."""
    lines_with_cents = filter_complete_hierarchy(lines).withColumn(
        "cents", line_cents()
    )
    return roll_up_hierarchy(
        lines_with_cents, *_revenue_and_customer_aggregates(col("cents"))
    )


def _revenue_and_customer_aggregates(cents: Column) -> list[Column]:
    customer_count = count_distinct("customer_id")
    return [
        total_revenue(cents).alias("revenue"),
        customer_count.alias("unique_customers"),
    ]


def roll_up_hierarchy(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate at every ``depth`` from 3 (category) to 0 (grand total, always present)."""
    depth = lit(len(HIERARCHY)) - bit_count(grouping_id())
    rollup_df = df.rollup(*HIERARCHY).agg(depth.alias("depth"), *measures)
    measure_names = rollup_df.columns[-len(measures) :]
    # A rollup over empty input has no grand total row, so union in a placeholder.
    placeholder_total = df.sparkSession.sql("SELECT 0 AS depth")
    return (
        rollup_df.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("depth", *HIERARCHY)
        .agg(*(sum_or_zero(name).alias(name) for name in measure_names))
    )


def product_options(lines: DataFrame) -> DataFrame:
    """Return the product filter options: distinct id and name pairs, each with a ``label``."""
    products = filter_not_null(lines, *PRODUCT_KEYS).select(*PRODUCT_KEYS).distinct()
    return products.withColumn("label", option_label("product_name", "product_id"))


def dimension_values(
    lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct ``choice`` values with their sorted ``position``."""
    unpivoted = lines.unpivot([], list(dimensions), "dimension", "choice")
    return with_group_row_number(
        filter_not_null(unpivoted, "choice").distinct(),
        "dimension",
        "choice",
        "position",
    )


def date_bounds(lines: DataFrame) -> DataFrame:
    """Return the earliest and latest order dates."""
    return lines.agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )


def build_filter_options(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the dashboard's filter option tables in a single scan, keyed by table name."""
    min_max_dates = array(F.min("order_date"), F.max("order_date")).alias("order_date")
    combinations = lines.groupBy(*PRODUCT_KEYS, *DIMENSIONS).agg(min_max_dates)
    filter_values = checkpoint(
        combinations.withColumn("order_date", explode("order_date"))
    )
    return {
        "date_bounds": date_bounds(filter_values),
        "product_options": product_options(filter_values),
        "dimension_values": dimension_values(filter_values),
    }
