"""Grade a stream of mark entries and maintain counts by grade and error type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.grading import grade_entries, outcome, with_entry_share
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming.sinks import start_stream
from tillwise.streaming.state import deduplicate_stream


def start(
    entries: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write grades and running counts, deduplicating entries regardless of how late they arrive."""
    folder = OutputFolder(entries.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_version = folder.latest()
        with folder.new_version(batch_id) as version:
            counts_df = version.write("grades", batch_df).select(
                outcome(), lit(1).alias("entries")
            )
            if previous_version:
                counts_df = counts_df.unionByName(previous_version.read("counts"))
            version.write(
                "counts",
                counts_df.groupBy("outcome").agg(F.sum("entries").alias("entries")),
            )

    deduplicated_df = deduplicate_stream(entries, ["entry_id"])
    return start_stream(
        grade_entries(deduplicated_df), output_dir, write_batch, "append", every
    )


def read_grades(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all graded entries."""
    return OutputFolder(spark, output_dir).read_log("grades")


def read_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current entry count and share of all entries for each outcome."""
    return with_entry_share(OutputFolder(spark, output_dir).read("counts"))
