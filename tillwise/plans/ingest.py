"""Queries that ingest the CSV files stored in ``order_uploads`` and ``shop_sheets``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.jobs import order_dataset, order_ingest, sheet_report
from tillwise.jobs.dashboard_session import DashboardSession
from tillwise.operators.joins import union_tables
from tillwise.session import repartition_across_cores
from tillwise.sources import sheets, uploads
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import ORDER_COLUMNS, read_table, table_path

RECORD_COLUMNS = ("upload_id", "record_no", *ORDER_COLUMNS, "revenue")

# The file that the dashboard looks for on startup.
STARTUP_FILE_NAME = "sales_data.csv"


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_table(spark, data_dir, "order_uploads"), "upload_id"
    )


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_table(spark, data_dir, "shop_sheets"), "sheet_id"
    )


def sheet_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales across all shop sheets and the product with the largest single sale."""
    version = sheet_report.run(
        _read_sheets(spark, data_dir), new_scratch_path(spark, "sheet-report")
    )
    return version.read("summary")


def infer_sheet_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's columns with their inferred types and non-empty value counts."""
    return sheets.infer_schemas(_read_sheets(spark, data_dir))


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the nine required order columns."""
    return uploads.check_headers(read_table(spark, data_dir, "order_uploads"))


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and return typed records from the valid ones."""
    version = order_ingest.run(
        _read_uploads(spark, data_dir), new_scratch_path(spark, "order-ingest")
    )
    return version.read("orders").select(*RECORD_COLUMNS)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that cause uploads to fail and return each with its failure reason."""
    version = order_ingest.quarantine(
        _read_uploads(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return version.read("quarantine").select(
        "upload_id", "record_no", "reason", "bad_value"
    )


def load_orders_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the startup dataset for each upload: its own data or the ``order_lines`` fallback."""
    fallback = read_table(spark, data_dir, "order_lines")
    output_dir = new_scratch_path(spark, "start-up")
    version = order_ingest.try_start_up(
        _read_uploads(spark, data_dir), fallback, output_dir
    )
    return version.read("start_ups").drop("file_name", "reason")


def upload_replace_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dataset with each valid upload and return every upload's status and outcome."""
    output_dir = new_scratch_path(spark, "dataset")
    version = order_dataset.replace_from_uploads(
        _read_uploads(spark, data_dir), output_dir
    )
    return version.read("status").select(
        "upload_id", "status", "row_count", "active_upload_id"
    )


def upsert_uploaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid uploads into the stored lines by order and return the resulting order totals."""
    lines = read_table(spark, data_dir, "order_lines")
    output_dir = new_scratch_path(spark, "dataset")
    version = order_dataset.merge_uploads(
        lines, _read_uploads(spark, data_dir), output_dir
    )
    return order_dataset.order_totals(version.read("orders"))


def sales_dashboard_session(
    spark: SparkSession, data_dir: str, startup_file_name: str = STARTUP_FILE_NAME
) -> DataFrame:
    """Return the full dashboard output for each ``stage``: on startup and after all uploads.

    The session starts from the earliest upload named ``startup_file_name``, falling back to
    ``order_lines`` if that file is missing or invalid.
    """
    uploads_df = _read_uploads(spark, data_dir)
    fallback_path = table_path(data_dir, "order_lines")
    startup_uploads = uploads_df.filter(col("file_name") == startup_file_name).orderBy(
        *uploads.ARRIVAL_ORDER
    )
    session = DashboardSession(spark, new_scratch_path(spark, "dashboard-session"))
    stages = {"start_up": session.start(startup_uploads.limit(1), fallback_path)}
    session.upload(uploads_df)
    stages["after_uploads"] = session.current()
    return union_tables(
        dataset.screen().select(lit(stage).alias("stage"), "*")
        for stage, dataset in stages.items()
    )
