"""Customer queries: spend from ``purchases`` and RFM metrics from ``order_lines``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from tillwise.functions.money import total_revenue
from tillwise.jobs import customer_dashboard
from tillwise.operators import customers, purchases, summary
from tillwise.sources.scratch import checkpoint, new_scratch_path
from tillwise.sources.tables import read_table

# The eight quarter start dates from April 2024 to January 2026.
QUARTER_STARTS = [
    date(2024 + quarter // 4, 1 + quarter % 4 * 3, 1) for quarter in range(1, 9)
]


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def customer_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dashboard and return top customers, monthly sales and product shares."""
    output_dir = new_scratch_path(spark, "customer-dashboard")
    version = customer_dashboard.run(_read_purchases(spark, data_dir), output_dir)
    return customer_dashboard.union_panels(version)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer names by total spend."""
    return purchases.rank_customers(_read_purchases(spark, data_dir))


def purchase_pattern_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, amount, customer and product of every purchase."""
    return purchases.purchase_points(_read_purchases(spark, data_dir))


def customer_statement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's formatted code and formatted total."""
    return purchases.format_statement_labels(_read_purchases(spark, data_dir))


def monthly_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales, share and top customer per month."""
    return purchases.monthly_product_shares(_read_purchases(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and most frequent segment."""
    return customers.rfm_with_segment(_read_order_lines(spark, data_dir))


def rfm_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers by recency (7-day bins) and frequency, with count and revenue per cell."""
    revenue = total_revenue(rint(col("monetary") * 100)).alias("monetary")
    rfm = customers.rfm(_read_order_lines(spark, data_dir))
    return summary.bin_scatter_points(rfm, {"recency": 7, "frequency": 1}, revenue)


def quarterly_rfm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as of each quarter start."""
    return customers.rfm_history(_read_order_lines(spark, data_dir), QUARTER_STARTS)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts based on first order month."""
    return customers.cohort_retention(_read_order_lines(spark, data_dir))


def customer_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of total revenue per customer within each segment."""
    customer_values = checkpoint(
        customers.customer_values(_read_order_lines(spark, data_dir)).drop(
            "customer_id"
        )
    )
    return summary.describe(customer_values, ["monetary"], by=["segment"]).drop(
        "column_name"
    )
