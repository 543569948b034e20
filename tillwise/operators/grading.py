"""Parsing, validation and grading of marks entered as text."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from tillwise.functions.numbers import nan_to_null
from tillwise.functions.parsing import parse_decimal
from tillwise.functions.text import strip_space


class GradeBand(NamedTuple):
    """A grade with its minimum mark and feedback message."""

    lowest: float
    grade: str
    message: str


# The grading scale, from highest to lowest grade.
GRADE_BANDS = (
    GradeBand(90, "A+", "Exceptional work, at the very top of the scale."),
    GradeBand(80, "A", "A very strong result."),
    GradeBand(70, "B", "A solid result with room to grow."),
    GradeBand(60, "C", "A fair result; more practice will lift it."),
    GradeBand(50, "D", "A pass, though a narrow one."),
    GradeBand(0, "F", "Not a pass yet; go over the material and try again."),
)
MAX_MARK = 100
STATUS_VALID = "ok"


def with_parsed_mark(
    entries: DataFrame, lowest: float = 0, highest: float = MAX_MARK
) -> DataFrame:
    """Parse the ``marks`` string into a validation ``status`` and, if ``ok``, a numeric ``mark``.

    Invalid entries get the status ``not_a_number`` or ``out_of_range``. Both bounds are inclusive.
    """
    in_range = col("mark").between(lowest, highest)
    status = (
        when(isnull("mark"), "not_a_number")
        .when(in_range, STATUS_VALID)
        .otherwise("out_of_range")
    )
    parsed_df = entries.withColumn("mark", parse_decimal(strip_space("marks")))
    return parsed_df.withColumns(
        {"status": status, "mark": when(in_range, col("mark"))}
    )


def with_grade(df: DataFrame, bands: Sequence[GradeBand] = GRADE_BANDS) -> DataFrame:
    """Add the ``grade`` and ``message`` of the highest band that ``mark`` qualifies for, if any."""
    cases = [(col("mark") >= band.lowest, band) for band in sorted(bands, reverse=True)]
    return df.withColumns(
        {
            "grade": coalesce(
                *(when(condition, band.grade) for condition, band in cases)
            ),
            "message": coalesce(
                *(when(condition, band.message) for condition, band in cases)
            ),
        }
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop duplicate entries. Form delivery is at-least-once, and redeliveries are exact copies."""
    return entries.select("entry_id", "student_id", "marks").distinct()


def grade_entries(entries: DataFrame) -> DataFrame:
    """Return each raw entry with its status, parsed mark, grade and message."""
    graded_df = with_grade(with_parsed_mark(entries))
    return graded_df.select(
        "entry_id", "student_id", "marks", "status", "mark", "grade", "message"
    )


def outcome() -> Column:
    """Return an entry's grade, falling back to its validation status."""
    return coalesce("grade", "status").alias("outcome")


def summarize_study_by_grade(grades: DataFrame, students: DataFrame) -> DataFrame:
    """Compute entry count and share, student count and entry-weighted mean study hours per grade.

    Entries are pre-aggregated per student so that students with many entries do not skew the join.
    """
    per_student = grades.groupBy("grade", "student_id").agg(
        count("grade").alias("entries")
    )
    hours = nan_to_null("study_hours")
    weight = when(isnotnull(hours), col("entries"))
    per_grade = (
        per_student.filter(col("entries") > 0)
        .join(students, "student_id", "left")
        .groupBy("grade")
        .agg(
            F.sum("entries").alias("entries"),
            count("student_id").alias("student_count"),
            try_divide(F.sum(hours * weight), F.sum(weight)).alias("mean_study_hours"),
        )
    )
    summary = with_entry_share(per_grade)
    return summary.select(
        "grade", "entries", "share", "student_count", "mean_study_hours"
    )


def with_entry_share(counts: DataFrame) -> DataFrame:
    """Add each row's ``share`` of total ``entries``.

    The unpartitioned window is safe because the grading scale bounds the row count.
    """
    total = F.sum("entries").over(Window.partitionBy())
    return counts.withColumn("share", col("entries") / total)
