"""Summarise student scores and study hours."""

from pyspark.sql import DataFrame

from tillwise.operators.profiling import preview
from tillwise.operators.summary import column_means, describe
from tillwise.sources.outputs import OutputFolder, OutputVersion

SUBJECTS = ("math_score", "science_score")


def run(students: DataFrame, output_dir: str) -> OutputVersion:
    """Write the ``summary``, ``first_students``, ``subject_means`` and ``study_points`` tables."""
    return OutputFolder(students.sparkSession, output_dir).publish(
        {
            "summary": describe(students),
            "first_students": preview(students, ["student_id"]),
            "subject_means": column_means(students, SUBJECTS),
            "study_points": study_points(students),
        }
    )


def study_points(students: DataFrame) -> DataFrame:
    """Return the data points for plotting math score against study hours."""
    return students.select("student_id", "study_hours", "math_score")
