"""Grade manually entered marks, quarantining invalid entries instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.operators.grading import STATUS_VALID, deduplicate_entries, grade_entries
from tillwise.sources.outputs import OutputFolder, OutputVersion


def run(entries: DataFrame, output_dir: str) -> OutputVersion:
    """Write deduplicated ``grades``, plus ``invalid_entries`` with their raw text and reason."""
    with OutputFolder(entries.sparkSession, output_dir).new_version() as version:
        grades_df = version.write("grades", grade_entries(deduplicate_entries(entries)))
        invalid_df = grades_df.filter(col("status") != STATUS_VALID).withColumnRenamed(
            "status", "reason"
        )
        version.write("invalid_entries", invalid_df.drop("mark", "grade", "message"))
    return version
