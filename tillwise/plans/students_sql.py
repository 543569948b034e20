"""Independent DuckDB SQL reference implementations of the queries in ``students``."""

from tillwise.operators.grading import GRADE_BANDS
from tillwise.plans.shared_sql import (
    REGRESSION_AGGREGATES,
    SUMMARY_STATISTICS,
    WHITESPACE_CHARS,
    nan_to_null,
)

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_GRADE_MESSAGE_CASES = " ".join(
    f"WHEN '{band.grade}' THEN $${band.message}$$" for band in GRADE_BANDS
)

GRADE_MARKS = f"""
WITH typed AS (
    SELECT DISTINCT entry_id, student_id,
           regexp_extract(marks, '^[{WHITESPACE_CHARS}]*({_NUMBER_PATTERN})[{WHITESPACE_CHARS}]*$', 1) AS digits
    FROM mark_entries
)
SELECT entry_id, student_id,
       CASE WHEN coalesce(digits, '') = '' THEN 'not_a_number'
            WHEN try_cast(digits AS DOUBLE) BETWEEN 0 AND 100 THEN 'ok'
            ELSE 'out_of_range' END AS status,
       if(status = 'ok', try_cast(digits AS DOUBLE), NULL) AS mark,
       CASE WHEN mark >= 90 THEN 'A+' WHEN mark >= 80 THEN 'A' WHEN mark >= 70 THEN 'B'
            WHEN mark >= 60 THEN 'C' WHEN mark >= 50 THEN 'D' WHEN mark < 50 THEN 'F' END AS grade,
       CASE grade {_GRADE_MESSAGE_CASES} END AS message
FROM typed
"""

GRADE_STUDY_PROFILE = f"""
SELECT grade, count(*) AS entries, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT student_id) AS student_count,
       avg({nan_to_null("study_hours")}) AS mean_study_hours
FROM ({GRADE_MARKS}) LEFT JOIN students USING (student_id)
WHERE grade IS NOT NULL GROUP BY grade
"""

STUDENT_PERFORMANCE_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {SUMMARY_STATISTICS}
        FROM (SELECT {nan_to_null(name)}::DOUBLE AS x FROM students)"""
    for name in ("student_id", "math_score", "science_score", "study_hours")
)

STUDENT_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{x}' AS x_column, '{y}' AS y_column, {REGRESSION_AGGREGATES}
        FROM (SELECT {x} AS x, {y} AS y FROM students WHERE NOT isnan({x} + {y}))"""
    for x, y in [
        ("study_hours", "math_score"),
        ("study_hours", "science_score"),
        ("math_score", "science_score"),
    ]
)

STUDY_SCATTER_CELLS = """
SELECT floor(study_hours * 2) / 2 AS study_hours, floor(math_score / 5) * 5 AS math_score,
       count(*) AS points
FROM students WHERE NOT isnan(study_hours) AND NOT isnan(math_score) GROUP BY 1, 2
"""

SUBJECT_MEANS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, avg({nan_to_null(name)}) AS mean FROM students"
    for name in ("math_score", "science_score")
)
