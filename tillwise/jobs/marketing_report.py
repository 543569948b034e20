"""Analyse marketing spend and sales: correlation, t-test, linear regression and forecast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillwise.operators import inference
from tillwise.operators.summary import describe, histogram
from tillwise.sources.outputs import OutputFolder, OutputVersion

SPEND, SALES = "marketing_spend", "sales_amount"

# Hypothesised mean monthly sales for the t-test, and the spend used for the sales forecast.
SALES_BENCHMARK = 60_000
PLANNED_SPEND = 30_000


def run(
    months: DataFrame,
    output_dir: str,
    benchmark: float = SALES_BENCHMARK,
    planned_spend: float = PLANNED_SPEND,
) -> OutputVersion:
    """Write the ``statistics``, ``summary``, ``trend_line`` and ``histogram`` tables."""
    t_tests_df = run_sales_t_tests(
        months, benchmark, alongside=inference.regression_aggregates(SPEND, SALES)
    )
    with OutputFolder(months.sparkSession, output_dir).new_version() as version:
        statistics_df = version.write(
            "statistics", with_forecast(t_tests_df, planned_spend)
        )
        version.write_all(
            {
                "summary": describe(months, [SALES, SPEND]),
                "trend_line": trend_line(months, statistics_df),
                "histogram": histogram(months, SALES),
            }
        )
    return version


def run_sales_t_tests(
    months: DataFrame,
    benchmark: float = SALES_BENCHMARK,
    by: Sequence[str] = (),
    alongside: Sequence[Column] = (),
) -> DataFrame:
    """Test whether each group's mean sales differ from the benchmark."""
    t_tests_df = inference.run_t_tests(
        months, SALES, benchmark, by, alongside=alongside
    )
    return t_tests_df.withColumnRenamed("mean", "mean_sales")


def with_forecast(
    regression_df: DataFrame, planned_spend: float = PLANNED_SPEND
) -> DataFrame:
    """Add ``predicted_sales`` at the planned spend for each fitted regression."""
    return regression_df.withColumn(
        "predicted_sales", inference.predict_linear(lit(planned_spend))
    )


def trend_line(months: DataFrame, regression_df: DataFrame) -> DataFrame:
    """Return each row's actual sales and the ``fitted_sales`` for its spend."""
    actual_df = months.select("outlet_id", "sales_month", SPEND, SALES)
    return inference.with_fitted_values(actual_df, regression_df, SPEND, "fitted_sales")
