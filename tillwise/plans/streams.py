"""Queries that run a streaming job over all available data in a table and return its report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.plans.churn import save_quick_model
from tillwise.plans.ingest import RECORD_COLUMNS
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_stream
from tillwise.streaming import churn, grades, orders, uploads


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[..., StreamingQuery],
) -> str:
    """Run a streaming job over all available data in the table and return its output directory."""
    output_dir = new_scratch_path(spark, "stream")
    start_query(read_stream(spark, data_dir, table), output_dir).awaitTermination()
    return output_dir


def stream_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily revenue, order count and moving average."""
    return orders.read_trend(
        spark,
        _run_stream_to_completion(spark, data_dir, "order_lines", orders.start_trend),
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last order date, recency, frequency and monetary value."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, "order_lines", orders.start_customers
    )
    return orders.read_customers(spark, output_dir)


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue, quantity and rank."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, "order_lines", orders.start_products
    )
    return orders.read_products(spark, output_dir)


def stream_upload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the latest valid upload."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, "order_uploads", uploads.start
    )
    return uploads.read_dataset(spark, output_dir).select(*RECORD_COLUMNS)


def stream_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of entries per grade or error type."""
    return grades.read_counts(
        spark, _run_stream_to_completion(spark, data_dir, "mark_entries", grades.start)
    )


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, score the stream and return each customer's latest churn probability."""
    start_query = partial(churn.start, model_dir=save_quick_model(spark, data_dir))
    return churn.read(
        spark,
        _run_stream_to_completion(spark, data_dir, "subscriber_intake", start_query),
    )
