"""Report total sales and the best-selling product from shop sheets or CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillwise.functions.columns import require_columns
from tillwise.functions.money import line_cents, line_revenue, total_revenue
from tillwise.functions.numbers import sum_or_zero
from tillwise.functions.parsing import parse_decimal
from tillwise.operators.ordering import with_global_row_number
from tillwise.operators.profiling import numeric_columns, preview, profile
from tillwise.operators.sales import label_of_max
from tillwise.sources.csv_files import FILE_ORDER, scan_csv
from tillwise.sources.outputs import OutputFolder, OutputVersion
from tillwise.sources.sheets import RECORD_ORDER, SHEET_COLUMNS, parse_sheet_records


def run(sheets: DataFrame, output_dir: str) -> OutputVersion:
    """Write all ``records`` with their sales, ``first_records``, ``columns`` and ``summary``."""
    return _write_report(parse_sheet_records(sheets), RECORD_ORDER, output_dir)


def run_from_path(spark: SparkSession, path: str, output_dir: str) -> OutputVersion:
    """Write the sales report for a CSV file or folder of any size, with records in file order.

    Requires ``product``, ``units_sold`` and ``price`` columns. Every column keeps its inferred
    type, and ``sales`` is null where the units or price is not numeric.
    """
    raw_df = require_columns(scan_csv(spark, path, with_order=True), SHEET_COLUMNS)
    records = with_global_row_number(raw_df, [FILE_ORDER], "record_no").drop(FILE_ORDER)
    sales = line_revenue(*_units_and_price(records))
    return _write_report(records.withColumn("sales", sales), ["record_no"], output_dir)


def with_totals(records: DataFrame) -> DataFrame:
    """Add ``total_sales`` to ``run_from_path`` records and flag the highest sale as ``best``."""
    total = total_revenue(line_cents(*_units_and_price(records))).alias("total")
    best_record_no = label_of_max("sales", "record_no", ["record_no"]).alias("best")
    global_stats = records.agg(struct(total, best_record_no)).scalar()
    is_best = col("record_no").eqNullSafe(global_stats["best"])
    return records.withColumns({"total_sales": global_stats["total"], "best": is_best})


def summary(records: DataFrame, order_by: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Return one row of totals. ``best_product`` comes from the record with the highest sales."""
    return records.agg(
        count("*").alias("records"),
        count("sales").alias("priced_records"),
        (sum_or_zero(line_cents(*_units_and_price(records))) / 100).alias(
            "total_sales"
        ),
        label_of_max("sales", "product", order_by).alias("best_product"),
        F.max("sales").alias("best_line_sales"),
    )


def _write_report(
    records: DataFrame, order_by: Sequence[str], output_dir: str
) -> OutputVersion:
    with OutputFolder(records.sparkSession, output_dir).new_version() as version:
        records = version.write("records", records)
        version.write_all(
            {
                "first_records": preview(records, order_by),
                "columns": profile(records.drop(*order_by, "sales")),
                "summary": summary(records, order_by),
            }
        )
    return version


def _units_and_price(records: DataFrame) -> list[Column]:
    numeric_cols = numeric_columns(records)
    return [
        col(name) if name in numeric_cols else parse_decimal(col(name).cast("string"))
        for name in ("units_sold", "price")
    ]
