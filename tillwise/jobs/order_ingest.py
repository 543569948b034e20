"""Ingest uploaded order files into a typed table and report rejected files and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillwise.functions.money import total_revenue
from tillwise.sources.outputs import OutputFolder, OutputVersion
from tillwise.sources.uploads import (
    STATUS_ACCEPTED,
    bad_records,
    parse_order_records,
    parse_and_validate_uploads,
)


def run(uploads: DataFrame, output_dir: str) -> OutputVersion:
    """Write the accepted files' ``orders``, and all ``files`` with their status and reason."""
    orders_df, files_df = parse_and_validate_uploads(uploads)
    folder = OutputFolder(uploads.sparkSession, output_dir)
    return folder.publish({"orders": orders_df, "files": files_df})


def quarantine(uploads: DataFrame, output_dir: str) -> OutputVersion:
    """Write the records that fail validation to ``quarantine``, with file name and reason."""
    return OutputFolder(uploads.sparkSession, output_dir).publish(
        {"quarantine": bad_records(uploads)}
    )


def try_start_up(
    uploads: DataFrame, fallback: DataFrame, output_dir: str
) -> OutputVersion:
    """Dry-run dashboard startup per file, writing the chosen dataset and reason to ``start_ups``."""
    return OutputFolder(uploads.sparkSession, output_dir).publish(
        {"start_ups": summarize_startup_loads(uploads, fallback)}
    )


def summarize_startup_loads(uploads: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return row count, revenue and date range per file, using the fallback for invalid files."""
    file_stats_df = (
        parse_order_records(uploads, keep_empty=True)
        .groupBy("upload_id", "file_name", "status", "reason")
        .agg(_summary_struct(count("record_no")).alias("own"))
    )
    is_valid = col("status") == STATUS_ACCEPTED
    fallback_stats = fallback.agg(_summary_struct(count("*"))).scalar()
    return file_stats_df.withColumn(
        "dataset", when(is_valid, col("own")).otherwise(fallback_stats)
    ).select(
        "upload_id",
        when(is_valid, "file").otherwise("fallback").alias("source"),
        "dataset.*",
        "file_name",
        "reason",
    )


def _summary_struct(row_count: Column) -> Column:
    return struct(
        row_count.alias("row_count"),
        total_revenue().alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
