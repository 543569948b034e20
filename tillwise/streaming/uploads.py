"""Process a stream of uploaded order files and serve the latest valid upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.jobs.order_dataset import replace_from_uploads
from tillwise.session import create_small_dataframe
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.uploads import parse_order_records
from tillwise.streaming.sinks import start_stream


def start(
    uploads: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Validate uploads and atomically publish each batch's statuses, dataset and filter options."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_from_uploads(batch_df, output_dir, batch_id)

    return start_stream(uploads, output_dir, write_batch, "append", every)


def read_dataset(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest valid upload's records, or an empty DataFrame if there is none yet."""
    latest_version = OutputFolder(spark, output_dir).latest(having="orders")
    if latest_version is None:
        return parse_order_records(
            create_small_dataframe(spark, [], SCHEMAS["order_uploads"])
        )
    return latest_version.read("orders")


def read_statuses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the validation status and row count of every processed upload."""
    return OutputFolder(spark, output_dir).read_log("status")
