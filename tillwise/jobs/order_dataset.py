"""Maintain the dashboard's order dataset: sort it, replace it or upsert uploads into it.

Every job atomically publishes a full new version of the ``orders`` table, so readers never see a
mix of old and new data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, struct, when

from tillwise.functions.columns import require_columns, filter_not_null
from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.functions.money import total_revenue
from tillwise.operators import sales
from tillwise.operators.joins import broadcast_if_small, union_tables
from tillwise.operators.ordering import (
    SLICE,
    with_global_row_number,
    assign_range_slices,
    with_running_max,
)
from tillwise.session import apply_concurrently, create_small_dataframe
from tillwise.sources.csv_files import FILE_ORDER, validate_orders
from tillwise.sources.outputs import OutputFolder, OutputVersion
from tillwise.sources.scratch import checkpoint
from tillwise.sources.tables import ORDER_COLUMNS
from tillwise.sources.uploads import (
    STATUS_ACCEPTED,
    ARRIVAL_ORDER,
    parse_order_records,
    validate_uploads,
)


def store_sorted(lines: DataFrame, output_dir: str) -> OutputVersion:
    """Write all lines sorted by date, adding revenue and a 1-based ``position``."""
    revenue_df = sales.with_revenue(require_columns(lines, ORDER_COLUMNS))
    sorted_df = with_global_row_number(
        revenue_df, sales.date_sort_order("line_id"), "position"
    )
    return OutputFolder(lines.sparkSession, output_dir).publish({"orders": sorted_df})


def replace_from_uploads(
    uploads: DataFrame, output_dir: str, number: int | None = None
) -> OutputVersion:
    """Replace the dataset with the latest valid upload. Invalid uploads leave it unchanged.

    Each valid upload supersedes earlier ones, so all are validated in parallel and only the latest
    valid one is written, with refreshed filter options, unless a newer upload is already active.
    The ``status`` table records which upload was active after each arrival.
    """
    folder = OutputFolder(uploads.sparkSession, output_dir)
    current_arrival = _current_upload_time(folder)
    validation_df = checkpoint(validate_uploads(uploads))
    accepted_arrival = when(col("status") == STATUS_ACCEPTED, struct(*ARRIVAL_ORDER))
    is_newer = isnull(current_arrival) | (accepted_arrival > current_arrival)

    def write_status(version: OutputVersion, validation_df: DataFrame) -> None:
        history_df = with_running_max(
            assign_range_slices(validation_df, ARRIVAL_ORDER),
            ARRIVAL_ORDER,
            accepted_arrival,
            "in_force",
        )
        active_upload_id = greatest("in_force", current_arrival)["upload_id"]
        status_df = history_df.withColumn("active_upload_id", active_upload_id)
        version.write("status", status_df.drop("in_force", SLICE))

    def write_latest_upload(version: OutputVersion, uploads: DataFrame) -> None:
        if latest := validation_df.agg(F.max(when(is_newer, accepted_arrival))).first()[
            0
        ]:
            latest_upload_df = uploads.filter(col("upload_id") == latest["upload_id"])
            origin = {
                "upload_id": latest["upload_id"],
                "uploaded_at": str(latest["uploaded_at"]),
            }
            _write_dataset(
                version, checkpoint(parse_order_records(latest_upload_df)), "record_no"
            )
            version.write_note("origin", {"source": "upload", **origin})

    with folder.new_version(number) as version:
        steps = (write_status, validation_df), (write_latest_upload, uploads)
        apply_concurrently([(partial(step, version), df) for step, df in steps])
    return version


def replace_from_path(spark: SparkSession, path: str, output_dir: str) -> OutputVersion:
    """Replace the dataset with a CSV file or folder of any size if all its records are valid.

    The ``status`` table contains ``path``, ``status`` and either ``row_count`` or the rejection
    reason. A rejected export leaves the dataset unchanged.
    """
    validation = validate_orders(spark, path)
    row_count = None
    with OutputFolder(spark, output_dir).new_version() as version:
        if validation.status == STATUS_ACCEPTED:
            _write_dataset(version, validation.lines, FILE_ORDER)
            version.write_note("origin", {"source": "file", "path": path})
            row_count = version.read("orders").count()
        status_rows = [(path, validation.status, row_count, validation.reason)]
        schema = "path string, status string, row_count bigint, reason string"
        version.write("status", create_small_dataframe(spark, status_rows, schema))
    return version


def write_choices(version: OutputVersion, lines: DataFrame) -> None:
    """Write the dashboard's filter options for the given order lines."""
    version.write_all(sales.build_filter_options(lines))


def _write_dataset(
    version: OutputVersion, stored_df: DataFrame, tiebreak_col: str
) -> None:
    sorted_df = stored_df.orderBy(*sales.date_sort_order(tiebreak_col)).drop(FILE_ORDER)
    apply_concurrently(
        [
            (partial(version.write, "orders"), sorted_df),
            (partial(write_choices, version), stored_df),
        ]
    )


def _current_upload_time(folder: OutputFolder) -> Column:
    """Return a struct of the active upload's arrival time and id, or null if none is active."""
    current_version = folder.latest(having="origin.json")
    origin = current_version.read_note("origin") if current_version else {}
    if "upload_id" not in origin:
        return lit(None).cast("struct<uploaded_at: timestamp_ntz, upload_id: bigint>")
    return struct(
        timestamp_ntz_literal(origin["uploaded_at"]).alias("uploaded_at"),
        lit(origin["upload_id"]).cast("bigint").alias("upload_id"),
    )


def merge_uploads(
    lines: DataFrame, uploads: DataFrame, output_dir: str
) -> OutputVersion:
    """Upsert each order from its latest valid upload into ``lines`` and write the result."""
    require_columns(lines, ORDER_COLUMNS)
    with OutputFolder(lines.sparkSession, output_dir).new_version() as version:
        updates_df = version.write("uploaded_lines", parse_order_records(uploads))
        version.write("orders", upsert_orders(lines, updates_df))
    return version


def upsert_orders(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert whole orders by ``order_id``, skipping uploaded lines where it is null.

    Merged lines retain their upload metadata, so the result can be the target of later merges:
    replaying the same or older uploads is a no-op.
    """
    target_df = sales.with_revenue(target_df)
    order_versions_df = union_tables(
        [
            target_df.withColumn("is_new", lit(False)),
            updates_df.withColumn("is_new", lit(True)),
        ]
    )
    upsert_keys_df = checkpoint(
        filter_not_null(order_versions_df, "order_id", "upload_id")
        .groupBy("order_id")
        .agg(F.max(struct(*ARRIVAL_ORDER, "is_new")).alias("latest"))
        .filter("latest.is_new")
        .select("order_id", "latest.upload_id")
    )
    # Lines with a null join key are always retained, so they bypass the join to avoid skew.
    keyed_df = filter_not_null(target_df, "order_id")
    null_key_df = target_df.filter(isnull("order_id"))
    unchanged_df = keyed_df.join(
        broadcast_if_small(upsert_keys_df.select("order_id")), "order_id", "left_anti"
    )
    upserted_df = updates_df.join(
        broadcast_if_small(upsert_keys_df), ["order_id", "upload_id"], "left_semi"
    )
    return union_tables([null_key_df, unchanged_df, upserted_df])


def order_totals(merged_df: DataFrame) -> DataFrame:
    """Return the source upload, line count and revenue for each order in a merged dataset."""
    return (
        filter_not_null(merged_df, "order_id")
        .groupBy("order_id", "upload_id")
        .agg(count("*").alias("line_count"), total_revenue().alias("revenue"))
    )
