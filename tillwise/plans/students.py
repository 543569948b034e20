"""Queries over the ``students`` and ``mark_entries`` tables."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import grade_report, student_report
from tillwise.operators import grading, inference, sampling, summary
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_table

SCATTER_SAMPLE_SIZE = 1_000


def _read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def grade_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entered mark and assign a grade and message to the valid ones."""
    entries = read_table(spark, data_dir, "mark_entries")
    return (
        grade_report.run(entries, new_scratch_path(spark, "grades"))
        .read("grades")
        .drop("marks")
    )


def grade_study_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade distribution and mean study hours per grade."""
    entries = grading.deduplicate_entries(read_table(spark, data_dir, "mark_entries"))
    return grading.summarize_study_by_grade(
        grading.grade_entries(entries), _read_students(spark, data_dir)
    )


def student_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student report and return its summary statistics."""
    version = student_report.run(
        _read_students(spark, data_dir), new_scratch_path(spark, "students")
    )
    return version.read("summary")


def student_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and regressions for study hours and the two subject scores."""
    column_pairs = list(combinations(["study_hours", *student_report.SUBJECTS], 2))
    return inference.fit_pairwise_regressions(
        _read_students(spark, data_dir), column_pairs
    )


def sample_study_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small uniform sample of students for plotting math score against study hours."""
    points = student_report.study_points(_read_students(spark, data_dir)).dropna()
    return sampling.uniform_sample(points, "student_id", SCATTER_SAMPLE_SIZE)


def study_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students in 2D bins of 0.5 study hours by 5 math score points."""
    bin_widths = {"study_hours": 0.5, "math_score": 5.0}
    return summary.bin_scatter_points(_read_students(spark, data_dir), bin_widths)


def subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score for each subject."""
    return summary.column_means(
        _read_students(spark, data_dir), student_report.SUBJECTS
    )
