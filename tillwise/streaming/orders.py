"""Incrementally update sales reports from a stream of order lines.

Each ``start_*`` function starts or resumes a query, and the matching ``read_*`` function returns
the current report. Results are independent of micro-batch boundaries and arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import filter_not_null
from tillwise.functions.money import line_cents, total_revenue
from tillwise.operators import sales
from tillwise.operators.customers import recency_days
from tillwise.operators.ordering import with_global_row_number
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming.sinks import KeyedTable, get_latest_rows, start_stream
from tillwise.streaming.state import deduplicate_stream


def start_trend(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily revenue, order count and moving average by region."""
    key_columns = ["region", "order_day"]
    folder = OutputFolder(lines.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Late data affects later moving averages, so recompute them all. The daily table is small.
        previous_version = folder.latest()
        merged_df = (
            get_latest_rows([previous_version.read("trend"), batch_df], key_columns)
            if previous_version
            else batch_df
        )
        folder.publish(
            {"trend": sales.with_daily_moving_average(merged_df, ["region"])}, batch_id
        )

    valid_df = filter_not_null(lines, "region", "order_date")
    daily_totals_df = _compute_running_totals(
        valid_df.withColumn("order_day", to_date("order_date")), key_columns
    )
    return start_stream(daily_totals_df, output_dir, write_batch, every=every)


def read_trend(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current daily sales trend by region."""
    return OutputFolder(spark, output_dir).read("trend")


def start_customers(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each customer's last order date, order count and revenue.

    Lines with a null customer ID also get a row because they can advance the latest order date.
    """
    totals_df = _compute_running_totals(
        lines, ["customer_id"], F.max("order_date").alias("last_order")
    )
    table = _get_customer_table(lines.sparkSession, output_dir)
    return start_stream(totals_df, output_dir, table.upsert, every=every)


def read_customers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each customer's current recency, frequency and monetary value (RFM).

    Recency is computed at read time because a new latest date would otherwise change every row.
    """
    totals_df = _get_customer_table(spark, output_dir).read()
    return filter_not_null(totals_df, "customer_id").select(
        "customer_id",
        "last_order",
        recency_days(totals_df, "last_order").alias("recency"),
        col("orders").alias("frequency"),
        col("revenue").alias("monetary"),
    )


def start_products(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each product's total revenue and quantity."""
    table = _get_product_table(lines.sparkSession, output_dir)
    return start_stream(
        sales.product_totals(lines), output_dir, table.upsert, every=every
    )


def read_products(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each product's current totals, with its revenue rank in ``place``."""
    return with_global_row_number(
        _get_product_table(spark, output_dir).read(),
        sales.product_sort_order(),
        "place",
    )


def _get_customer_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(OutputFolder(spark, output_dir), ["customer_id"])


def _get_product_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(OutputFolder(spark, output_dir), sales.PRODUCT_KEYS)


def _compute_running_totals(
    lines: DataFrame, key_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute revenue and the exact distinct order count per key.

    Streaming does not support distinct aggregations, and a set per key would grow without bound
    for hot keys. Instead, each (key, order ID) pair is a separate deduplication state entry, which
    distributes state across tasks, and only the first occurrence of each pair is counted.
    """
    dedup_columns = [*key_columns, "order_id"]
    distinct_orders_df = deduplicate_stream(
        filter_not_null(lines, "order_id").select(dedup_columns), dedup_columns
    )
    amounts_df = lines.select(*key_columns, "order_date", line_cents().alias("cents"))
    return (
        amounts_df.unionByName(distinct_orders_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            total_revenue("cents").alias("revenue"),
            count("order_id").alias("orders"),
            *extra_aggs
        )
    )
