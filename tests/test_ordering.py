"""Tests that range-partitioned row numbers and running aggregates match a global sort."""

import random
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql.functions import col, desc, when

from tests.support import assert_same_rows, collect_tuples
from tillwise.operators import ordering
from tillwise.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with one dominant group and one dominant value."""
    rng = random.Random(1)
    groups = rng.choices("abcd", [1, 12, 1, 3], k=400)
    return [
        (group, key, rng.choice([5, 5, 5, -2, 9])) for key, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def df(spark, rows):
    return create_small_dataframe(
        spark, rows, "grp string, key bigint, n bigint"
    ).repartition(5)


def test_global_row_numbers_are_consecutive_with_many_ties(df, rows):
    numbered_df = ordering.with_global_row_number(df, [desc("n"), "key"], "place")
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert collect_tuples(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_global_row_number_handles_empty_input(df):
    numbered_df = ordering.with_global_row_number(
        df.filter("key < 0"), ["key"], "place"
    )
    assert numbered_df.collect() == [] and dict(numbered_df.dtypes)["place"] == "bigint"


def test_skewed_group_is_split_across_slices(df):
    slice_sizes_df = (
        ordering.assign_range_slices(df, ["key"], ["grp"])
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) < 100


def test_running_totals_span_slice_boundaries(df, rows):
    expected = []
    for group in "abcd":
        keys, counts = zip(
            *[(key, n) for row_group, key, n in rows if row_group == group]
        )
        for key, running_total, next_count in zip(
            keys, accumulate(counts), [*counts[1:], None]
        ):
            expected.append((key, running_total, sum(counts), next_count))
    sliced_df = ordering.assign_range_slices(df, ["key"], ["grp"])
    totals_df = ordering.with_running_totals(sliced_df, "key", ["n"], ["grp"])
    assert_same_rows(
        collect_tuples(totals_df, "key", "running_n", "total_n", "next_n"), expected
    )


def test_running_max_propagates_across_all_null_slices(df):
    sparse_col = when(col("key").isin(30, 310), col("key"))
    running_max_df = ordering.with_running_max(
        ordering.assign_range_slices(df, ["key"]), ["key"], sparse_col, "seen"
    )
    expected = [
        (key, 310 if key >= 310 else 30 if key >= 30 else None) for key in range(400)
    ]
    assert_same_rows(collect_tuples(running_max_df, "key", "seen"), expected)


@pytest.mark.parametrize("block_rows", [1, 10])
def test_moving_average_spans_block_boundaries(df, rows, monkeypatch, block_rows):
    monkeypatch.setattr(ordering, "TRAILING_BLOCK_ROWS", block_rows)
    values = [n for _, _, n in rows]
    expected = [(key, fmean(values[max(0, key - 6) : key + 1])) for key in range(400)]
    moving_avg_df = ordering.with_moving_average(df, ["key"], "n", 7, "mean")
    assert_same_rows(collect_tuples(moving_avg_df, "key", "mean"), expected)
