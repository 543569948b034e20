"""Parse shop sales sheets stored one per row, with the full CSV content in ``csv_text``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, get, lit, posexplode

from tillwise.functions import csv_text
from tillwise.functions.money import line_revenue
from tillwise.functions.parsing import inferred_type, parse_decimal

SHEET_COLUMNS = ("product", "units_sold", "price")
RECORD_ORDER = ("sheet_id", "record_no")


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Parse each sheet's records using its own header and compute ``sales``.

    No records are rejected: missing columns and unparseable numbers become null.
    """
    positions = csv_text.header_positions("header", lit(list(SHEET_COLUMNS)))
    positions_df = csv_text.with_header(sheets).withColumn("at", positions)
    records = posexplode(csv_text.data_records("csv_text")).alias("index", "record")
    records_df = positions_df.select("sheet_id", "at", records).withColumn(
        "fields", csv_text.fields("record")
    )
    product, units_sold, price = (
        csv_text.field_at("fields", get("at", i)) for i in range(3)
    )
    return records_df.select(
        "sheet_id",
        (col("index") + 1).cast("bigint").alias("record_no"),
        product.alias("product"),
        parse_decimal(units_sold).alias("units_sold"),
        parse_decimal(price).alias("price"),
    ).withColumn("sales", line_revenue("units_sold", "price"))


def infer_schemas(sheets: DataFrame) -> DataFrame:
    """Return the inferred type, record count and non-null count of each column in each sheet."""
    records = explode_outer(csv_text.data_records("csv_text")).alias("record")
    cells_df = (
        csv_text.with_header(sheets)
        .select("sheet_id", "header", records)
        .withColumn("fields", csv_text.fields("record"))
        .select(
            "sheet_id", "fields", posexplode("header").alias("index", "column_name")
        )
        .withColumn("value", csv_text.field_at("fields", col("index")))
    )
    return cells_df.groupBy(
        "sheet_id", (col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        inferred_type("value").alias("inferred_type"),
        count("fields").alias("records"),
        count("value").alias("non_null"),
    )
