"""Tests for validating and grading marks entered as free text."""

from tests.support import table, collect_tuples
from tillwise.jobs import grade_report
from tillwise.operators import grading

MARKS_BY_OUTCOME = {
    "A+": ["100", "90", "1e2"],
    "A": ["89.99", "80", " 85\u00a0", "8.5E1"],
    "B": ["70", "+79.999"],
    "C": ["60", "64."],
    "D": ["50"],
    "F": ["49.99", "0", "-0", ".5"],
    "out_of_range": ["-0.01", "100.01", "1e999"],
    "not_a_number": [
        "abc",
        "85d",
        "",
        None,
        "nan",
        "inf",
        "1_0",
        "72,5",
        "7 5",
        "\u096d\u096b",
    ],
}
MARK_CASES = [
    (marks, outcome)
    for outcome, raw_marks in MARKS_BY_OUTCOME.items()
    for marks in raw_marks
]


def entries(spark):
    rows = [
        {"entry_id": index, "marks": marks}
        for index, (marks, _) in enumerate(MARK_CASES)
    ]
    return table(spark, "mark_entries", rows + rows[::3])


def test_report_deduplicates_entries_and_assigns_grade_or_rejection_reason(spark, out):
    version = grade_report.run(entries(spark), out)
    grades_df = version.read("grades").orderBy("entry_id")
    assert collect_tuples(grades_df.select(grading.outcome())) == [
        (outcome,) for _, outcome in MARK_CASES
    ]
    for row in grades_df.collect():
        assert {row.mark is None, row.grade is None, row.message is None} == {
            row.status != "ok"
        }
    invalid_df = version.read("invalid_entries").orderBy("entry_id")
    assert collect_tuples(invalid_df, "marks", "reason") == [
        case for case in MARK_CASES if len(case[1]) > 2
    ]


def test_grade_messages_are_unique():
    assert len({band.message for band in grading.GRADE_BANDS}) == len(
        grading.GRADE_BANDS
    )


def test_supports_custom_grading_scale(spark):
    bands = [
        grading.GradeBand(0, "fail", "Try again."),
        grading.GradeBand(60, "pass", "Done."),
    ]
    graded_df = grading.with_grade(
        grading.with_parsed_mark(entries(spark), highest=70), bands
    )
    actual = dict(collect_tuples(graded_df, "marks", "grade"))
    assert (actual["50"], actual["60"], actual["70"], actual["80"]) == (
        "fail",
        "pass",
        "pass",
        None,
    )
