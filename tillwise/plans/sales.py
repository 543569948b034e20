"""Sales dashboard queries over ``order_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions import dates
from tillwise.functions.columns import filter_not_null
from tillwise.functions.numbers import nan_to_null
from tillwise.jobs import daily_sales, order_dataset, sales_dashboard
from tillwise.operators import (
    choices,
    profiling,
    sales,
    selection,
    sketches,
    summary,
    warehouse,
)
from tillwise.operators.selection import ALL, FilterSelection
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_as_stored, read_table

NORTHERN_CONSUMERS = FilterSelection(
    start="2024-04-01",
    end="2025-09-30",
    products=("P001", "P002", "P003", "P004", "P007", "P012"),
    region="North",
    segment="Consumer",
)
DASHBOARD_VIEW = FilterSelection(
    start="2024-04-01",
    end="2025-09-30",
    products=("P001", "P004", "P007"),
    region="North",
    segment="Consumer",
)
SAVED_SELECTIONS = {
    "everything": FilterSelection(products=(), region=ALL, segment=""),
    "since": FilterSelection(start="2025-01-01"),
    "until": FilterSelection(end="2024-12-31"),
    "products": FilterSelection(products=("P002", "P012")),
    "region": FilterSelection(region="West"),
    "segment": FilterSelection(segment="Home Office"),
    "combined": FilterSelection(region="Central", segment="Consumer"),
}


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _read_dated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines with a non-null date, matching the dashboard's default date range."""
    return filter_not_null(_read_order_lines(spark, data_dir), "order_date")


def preview_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five order lines, unmodified."""
    return profiling.preview(_read_order_lines(spark, data_dir), ["line_id"])


def profile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and each column's type, non-null count and missing count."""
    return profiling.profile(read_as_stored(spark, data_dir, "order_lines"))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order line's product name in the catalog and flag whether it matched."""
    catalog = read_table(spark, data_dir, "product_catalog")
    enriched = sales.with_catalog_names(_read_order_lines(spark, data_dir), catalog)
    return enriched.select("line_id", "product_id", "product_name", "listed")


def order_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive epoch seconds, start of day and a month key from each line's order date."""
    return _read_order_lines(spark, data_dir).select(
        "line_id",
        dates.epoch_seconds("order_date").alias("epoch_seconds"),
        dates.day_start("order_date").alias("day_start"),
        dates.month_key("order_date").alias("month_key"),
    )


def filter_sales(
    spark: SparkSession, data_dir: str, filters: FilterSelection = NORTHERN_CONSUMERS
) -> DataFrame:
    """Filter order lines by date range, products, region and segment, and add revenue."""
    filtered = filters.apply(_read_order_lines(spark, data_dir))
    return sales.with_revenue(
        filtered.withColumn("unit_price", nan_to_null("unit_price"))
    )


def filter_selection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per saved selection, ignoring unset, empty and ALL filters."""
    return selection.selection_totals(
        _read_order_lines(spark, data_dir), SAVED_SELECTIONS
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and distinct orders per order date, with a seven-point moving average."""
    return sales.trend(_read_order_lines(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: total revenue, distinct orders and average order value."""
    return sales.compute_kpis(_read_dated_order_lines(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and quantity per product, including lines with a null order date."""
    return sales.product_totals(_read_order_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue, with their quantities."""
    return sales.top_products(_read_dated_order_lines(spark, data_dir))


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct customers by region, segment and category, with all subtotals."""
    return sales.segment_rollup(_read_dated_order_lines(spark, data_dir))


def product_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the product filter."""
    return sales.product_options(_read_order_lines(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the region and segment filters."""
    return sales.dimension_values(_read_order_lines(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates, used as the date filter's default range."""
    return sales.date_bounds(_read_order_lines(spark, data_dir))


def kpis_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every region and segment filter combination."""
    return choices.kpis(_read_dated_order_lines(spark, data_dir))


def trend_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the daily trend for every region and segment filter combination."""
    return choices.daily_trend(_read_order_lines(spark, data_dir))


def top_products_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top 20 products by revenue for every region and segment filter combination."""
    return choices.top_products(_read_dated_order_lines(spark, data_dir))


def sales_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for one filter selection and return the union of its five panels."""
    lines = read_as_stored(spark, data_dir, "order_lines")
    version = sales_dashboard.run(
        lines, new_scratch_path(spark, "sales-dashboard"), DASHBOARD_VIEW
    )
    return sales_dashboard.union_panels(
        {name: version.read(name) for name in sales_dashboard.PANELS}
    )


def write_sorted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset sorted by date and return each line's position and revenue."""
    version = order_dataset.store_sorted(
        _read_order_lines(spark, data_dir), new_scratch_path(spark, "orders")
    )
    return version.read("orders").select("line_id", "position", "order_date", "revenue")


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily sales table in incremental batches and return it."""
    output_dir = new_scratch_path(spark, "daily-sales")
    daily_sales.backfill(_read_order_lines(spark, data_dir), output_dir)
    return daily_sales.read(spark, output_dir)


def warehouse_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trend per region from six normalised warehouse tables."""
    table_names = ("lineitem", "orders", "customer", "nation", "region", "part")
    return warehouse.compute_regional_trend(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quantity, price and revenue in one scan, with approximate quartiles."""
    lines = sales.with_revenue(_read_order_lines(spark, data_dir))
    return summary.describe(lines, ["quantity", "unit_price", "revenue"], exact=False)


def approx_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at every rollup level of region, segment and category."""
    return sketches.estimate_segment_customers(_read_dated_order_lines(spark, data_dir))


def approx_date_range_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly summaries, then use them to estimate the KPIs for every date range."""
    monthly_summaries = sketches.build_monthly_summaries(
        _read_order_lines(spark, data_dir)
    )
    version = OutputFolder(spark, new_scratch_path(spark, "monthly")).publish(
        {"months": monthly_summaries}
    )
    return sketches.estimate_all_range_kpis(version.read("months"))
