"""Tests for sliding-window line deduplication, using synthetic text."""

import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_built_ins_only,
    assert_same_rows,
    run_duckdb_query,
    collect_tuples,
)
from tillwise.llm import queries, queries_sql
from tillwise.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + width))
            seen.add(window)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(removed_indices)


def test_removes_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb",
        "b\nc\nd",
        "ab\n\nc",
        "\n" * 4,
        "z\nz\nz\nz",
    ]
    result = remove_repeated_lines(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        texts[0],
        "x\ny",
        "a\nb",
        "",
        *texts[4:6],
        "z",
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_random_documents_match_brute_force(spark, many_slices, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "A", "a\r", "é", "b"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 20)))) for n in range(-20, 40)
    ]
    result = remove_repeated_lines(documents(spark, rows[::-1]), width)
    assert_same_rows(result.collect(), brute_force_line_dedup(rows, width))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = "p\nq\nr"
    rows = [*EDGE_CASE_ROWS, (5, text), (5, text), (None, text)]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in result], [*rows[:-1], (None, "")]
    )
    assert_extra_columns_unchanged(result)
    assert {row.n_lines for row in result if row.text is None} == {0}
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_handles_long_text_with_many_duplicate_windows(spark):
    text = "\n".join(f"a\nb\nc\n{number}" for number in range(50_000))
    (row,) = remove_repeated_lines(documents(spark, [(1, text)])).collect()
    assert row.text == "\n".join(["a", "b", "c", *map(str, range(50_000))])


def test_query_matches_sql_without_python_udfs(spark, data_dir):
    with assert_built_ins_only(spark):
        result = queries.line_dedup(spark, data_dir)
        rows = collect_tuples(result)
    assert_same_rows(
        rows, run_duckdb_query(data_dir, queries_sql.LINE_DEDUP, result.columns)
    )
