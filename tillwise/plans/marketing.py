"""Queries that relate marketing spend to sales, over ``marketing_months``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import marketing_report
from tillwise.jobs.marketing_report import SALES, SPEND
from tillwise.operators import inference, summary
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_table


def _read_marketing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_months")


def marketing_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marketing report and return its t-test, correlation, regression and forecast."""
    version = marketing_report.run(
        _read_marketing_months(spark, data_dir), new_scratch_path(spark, "marketing")
    )
    return version.read("statistics")


def marketing_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary statistics for sales and spend across outlets."""
    return summary.describe(
        _read_marketing_months(spark, data_dir), [SALES, SPEND], by=["sales_month"]
    )


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of monthly sales with six equal-width bins."""
    return summary.histogram(_read_marketing_months(spark, data_dir), SALES)


def marketing_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on spend across all rows and return each row with its fitted sales."""
    months = _read_marketing_months(spark, data_dir)
    return marketing_report.trend_line(
        months, inference.fit_linear_regressions(months, SPEND, SALES)
    )


def outlet_sales_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-sample t-test of each outlet's monthly sales against the benchmark."""
    return marketing_report.run_sales_t_tests(
        _read_marketing_months(spark, data_dir), by=["outlet_id"]
    )


def outlet_spend_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on spend per outlet and forecast sales at the planned spend."""
    fits = inference.fit_linear_regressions(
        _read_marketing_months(spark, data_dir), SPEND, SALES, by=["outlet_id"]
    )
    return marketing_report.with_forecast(fits)
