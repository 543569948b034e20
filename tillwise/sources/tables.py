"""Schemas and readers for the source tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Required columns for every order dataset.
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "region",
    "segment",
)

_SUBSCRIBER_ATTRIBUTES = """
    gender string, senior_citizen bigint, partner string, dependents string, tenure_months bigint,
    phone_service string, multiple_lines string, internet_service string, online_security string,
    online_backup string, device_protection string, tech_support string, streaming_tv string,
    streaming_movies string, contract string, paperless_billing string, payment_method string,
    monthly_charges double, total_charges double"""

SCHEMAS = {
    "order_lines": """
        line_id bigint, order_id string, order_date timestamp_ntz, customer_id string,
        product_id string, product_name string, quantity bigint, unit_price double,
        region string, segment string""",
    "product_catalog": "product_id string, product_name string",
    "order_uploads": """
        upload_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string""",
    "shop_sheets": "sheet_id bigint, file_name string, csv_text string",
    "purchases": """
        customer_id bigint, customer_name string, product string, quantity bigint,
        unit_price bigint, purchase_date timestamp_ntz""",
    "marketing_months": """
        outlet_id bigint, sales_month string, sales_amount bigint, marketing_spend bigint""",
    "students": "student_id bigint, math_score double, science_score double, study_hours double",
    "mark_entries": "entry_id bigint, student_id bigint, marks string",
    "subscribers": f"customer_id string, {_SUBSCRIBER_ATTRIBUTES}, churn string",
    "subscriber_intake": f"""
        intake_id bigint, received_at timestamp_ntz, customer_id string,
        {_SUBSCRIBER_ATTRIBUTES}""",
    "outcome_log": "outcome_id bigint, model_run string, churned bigint, score double",
    # Normalised warehouse tables, limited to the columns needed to build order lines.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey bigint",
    "nation": "n_nationkey bigint, n_regionkey bigint",
    "region": "r_regionkey bigint, r_name string",
    "part": "p_partkey bigint, p_retailprice double",
}

# Limit micro-batch size so a backlog is processed in bounded batches. Files are read whole.
BYTES_PER_BATCH = 8 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for inspection or validation."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and new files using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark skips files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
