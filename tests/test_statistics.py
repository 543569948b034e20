"""Check profiling, summary statistics and hypothesis tests against NumPy and known values."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, count, isnull

from tests.support import NAN, assert_same_rows, settings, table, collect_tuples
from tillwise.jobs import marketing_report, student_report
from tillwise.operators import inference, joins, profiling, summary
from tillwise.session import create_small_dataframe


def expected_summary_stats(values):
    values = np.array(values, dtype=float)
    values = values[~np.isnan(values)]
    if not len(values):
        return (0, *[None] * 7)
    stddev = values.std(ddof=1) if len(values) > 1 else None
    return (
        len(values),
        values.mean(),
        stddev,
        *np.percentile(values, [0, 25, 50, 75, 100]),
    )


@examples(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(
            st.sampled_from([None, NAN, 3.0]) | st.floats(-1e3, 1e3),
            min_size=1,
            max_size=12,
        ),
        min_size=25,
        max_size=40,
    )
)
def test_describe_matches_numpy_for_small_groups(spark, groups):
    rows = [(index, value) for index, values in enumerate(groups) for value in values]
    actual_df = summary.describe(
        create_small_dataframe(spark, rows, "grp int, x double"), by=["grp"]
    )
    expected = [
        (index, "x", *expected_summary_stats(values))
        for index, values in enumerate(groups)
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_quartiles_are_exact_with_sketch_bounds(spark, monkeypatch, as_if_huge):
    df = spark.range(0, 150_002, 1, 13).selectExpr(
        "CASE WHEN id < 20001 THEN 'small' ELSE 'large' END AS grp",
        "double(id) AS ascending",
        "exp(xxhash64(id) / 4e17) AS long_tailed",
        "double(id % 4) AS four_values",
        "if(id % 3 = 0, 0.5, xxhash64(id) / 1e18) AS one_third_tied",
        "7D AS constant",
    )
    expected = [
        (group, name, *expected_summary_stats(group_pdf[name]))
        for group, group_pdf in df.toPandas().groupby("grp")
        for name in df.columns[1:]
    ]
    if as_if_huge:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(summary, "MOST_BRACKETED_VALUES", 0.5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(summary.describe(df, by=["grp"]).collect(), expected)


def test_medians_raise_when_rank_is_outside_sketch_bounds(spark, monkeypatch):
    monkeypatch.setattr(summary, "_MARGIN", 0)
    with pytest.raises(PySparkException, match="outside its bracket"):
        summary.medians(spark.range(50_000), ["id"])


def test_empty_table_still_reports_columns(spark):
    empty_df = create_small_dataframe(spark, [], "a double, b string")
    assert collect_tuples(summary.describe(empty_df)) == [
        ("a", *expected_summary_stats([]))
    ]
    expected_profile = [("a", 1, "float", 0, 0, 0), ("b", 2, "text", 0, 0, 0)]
    assert collect_tuples(profiling.profile(empty_df)) == expected_profile
    assert collect_tuples(summary.histogram(empty_df, "a")) == []


def test_medians_interpolate(spark):
    df = create_small_dataframe(
        spark, [(v, None) for v in (1, 2, 3, 10, None)], "`a.b` bigint, c double"
    )
    assert summary.medians(df, ["a.b", "c"]) == {"a.b": 2.5, "c": None}


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = create_small_dataframe(
        spark, [(NAN, ""), (1.0, "NA"), (None, None)], "`a.b` double, c string"
    )
    assert collect_tuples(profiling.profile(df), "non_null", "missing") == [
        (1, 2),
        (2, 1),
    ]
    assert sorted(collect_tuples(profiling.value_shares(df, ["c"]))) == [
        ("c", "", 1, 0.5),
        ("c", "NA", 1, 0.5),
    ]


@pytest.mark.parametrize(
    "values", [[0, 5, 10, 10, 1], [7, 7], [-3, 9], list(range(13))]
)
def test_histogram_bins_match_numpy(spark, values):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "x bigint"
    )
    counts, edges = np.histogram(values, bins=6)
    expected = zip(range(1, 7), edges, edges[1:], counts.tolist())
    assert_same_rows(summary.histogram(df, "x").collect(), expected)


def test_degenerate_groups_return_nulls_without_raising(spark):
    groups = {
        "flat spend": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
        "flat sales": [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)],
        "no pairs": [(1.0, NAN), (None, 2.0)],
        "line": [(1.0, 3.0), (2.0, 5.0), (NAN, 9.0)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    df = create_small_dataframe(
        spark, rows, "grp string, x double, y double"
    ).repartition(3)
    assert_same_rows(
        inference.fit_linear_regressions(df, "x", "y", ["grp"]).collect(),
        [
            ("flat spend", 3, None, None, None),
            ("flat sales", 3, None, 0.0, 0.1),
            ("no pairs", 0, None, None, None),
            ("line", 2, 1.0, 2.0, 1.0),
        ],
    )
    null_p_value_df = inference.run_t_tests(df, "y", 0, ["grp"]).where(
        isnull("p_value")
    )
    assert sorted(collect_tuples(null_p_value_df, "grp", "t_stat", "reject")) == [
        ("flat sales", None, None),
        ("no pairs", None, None),
    ]


def test_marketing_report(spark, out):
    # Sample year from FIXTURES.md: monthly sales, with marketing spend increasing each month.
    sales = [
        54000,
        58000,
        60000,
        63000,
        64000,
        68000,
        70000,
        72000,
        75000,
        77000,
        80000,
        82000,
    ]
    rows = [
        {"sales_amount": amount, "marketing_spend": 15_000 + 1_000 * month}
        for month, amount in enumerate(sales)
    ]
    version = marketing_report.run(table(spark, "marketing_months", rows), out)
    expected_t_test = (12, 68583.333333, 3.311323, 0.006937229, True)
    expected_fit = (12, 0.998229, 2.486014, 17620.046620, 92200.466200)
    assert collect_tuples(version.read("statistics")) == [
        pytest.approx(expected_t_test + expected_fit, rel=1e-6)
    ]
    histogram_df = version.read("histogram").orderBy("bin")
    assert [row.frequency for row in histogram_df.collect()] == [2, 2, 1, 3, 2, 2]
    assert sorted(collect_tuples(version.read("summary"), "q25", "q50", "q75")) == [
        (17750, 20500, 23250),
        (62250, 69000, 75500),
    ]
    fitted_stats_df = version.read("trend_line").agg(count("*"), avg("fitted_sales"))
    assert collect_tuples(fitted_stats_df) == [pytest.approx(expected_t_test[:2])]


def test_student_report(spark, out):
    rows = [
        {
            "student_id": n,
            "math_score": n * 10.0,
            "science_score": NAN if n > 2 else 80.0,
        }
        for n in range(7, 0, -1)
    ]
    version = student_report.run(table(spark, "students", rows), out)
    assert dict(collect_tuples(version.read("subject_means"))) == {
        "math_score": 40,
        "science_score": 80,
    }
    assert [row.student_id for row in version.read("first_students").collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert version.read("study_points").count() == 7
    assert (
        dict(collect_tuples(version.read("summary"), "column_name", "n"))["study_hours"]
        == 0
    )
