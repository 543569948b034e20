"""Tests that approximate queries stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.samples import EDGE_CASE_ORDERS, ORDERS, order_lines
from tests.support import (
    assert_same_rows,
    executed_plans,
    run_duckdb_query,
    collect_tuples,
)
from tillwise.operators import sales as reports
from tillwise.operators import sketches
from tillwise.plans import sales, sales_sql, scores, scores_sql
from tillwise.sources.tables import read_table


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines").toPandas()
    month = lines.order_date.dt.strftime("%Y-%m")
    return lines.assign(revenue=lines.quantity * lines.unit_price, month=month)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, lines):
    rows = sales.approx_summary_statistics(spark, data_dir).collect()
    assert {row.column_name for row in rows} == {"quantity", "unit_price", "revenue"}
    for row in rows:
        values = lines[row.column_name].dropna()
        exact = (len(values), values.mean(), values.std(), values.min(), values.max())
        assert (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for quantile, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_customer_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir
):
    exact = {
        row[:4]: row[5] for row in run_duckdb_query(data_dir, sales_sql.SEGMENT_ROLLUP)
    }
    rows = sales.approx_segment_customers(spark, data_dir).collect()
    estimated = {row[:4]: row[5] for row in rows}
    assert estimated.keys() == exact.keys()
    assert all(close(estimated[group_key], count) for group_key, count in exact.items())


def test_approx_customer_counts_are_exact_for_low_cardinality_edge_cases(spark):
    lines_df = order_lines(spark, ORDERS + EDGE_CASE_ORDERS)
    estimated_df = sketches.estimate_segment_customers(lines_df)
    exact_df = reports.segment_rollup(lines_df).drop("revenue")
    assert_same_rows(estimated_df.drop("line_count").collect(), exact_df.collect())
    assert (
        estimated_df.where("depth = 0").first().line_count
        == reports.filter_complete_hierarchy(lines_df).count()
    )
    assert collect_tuples(sketches.estimate_segment_customers(lines_df.limit(0))) == [
        (0, None, None, None, 0, 0)
    ]


@pytest.mark.parametrize("size", [1_400, 60_000])
def test_distinct_estimate_ignores_duplicates_order_and_partitioning(spark, size):
    ids_df = spark.range(0, size, 1, 1)
    input_dfs = [
        ids_df,
        ids_df.sortWithinPartitions(-ids_df.id),
        ids_df.union(ids_df).repartition(64),
    ]
    estimates = {
        df.agg(
            sketches.estimate_distinct_count(sketches.distinct_sketch("id"))
        ).first()[0]
        for df in input_dfs
    }
    assert len(estimates) == 1 and close(estimates.pop(), size)


def test_bundled_sketch_merge_preserves_results_and_scan_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BUNDLE", 3)
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "id < 900 AS rare", "id % 25000 AS buyer"
    )
    bundled_df = sketches.aggregate_with_sketches(
        df, ["rare"], {"n": lit(1)}, {"buyers": "buyer"}
    )
    expected_df = df.groupBy("rare").agg(
        F.count("*"),
        sketches.estimate_distinct_count(sketches.distinct_sketch("buyer")),
    )
    with executed_plans(spark) as plans:
        actual = bundled_df.select(
            "rare", "n", sketches.estimate_distinct_count("buyers")
        ).collect()
    assert_same_rows(actual, expected_df.collect())
    assert plans and "Coalesce" not in "".join(plans)


def test_approx_kpis_are_within_tolerance_for_all_month_ranges(spark, data_dir, lines):
    ranges = sales.approx_date_range_kpis(spark, data_dir).collect()
    num_months = lines.month.nunique()
    assert (
        len({row[:2] for row in ranges})
        == len(ranges)
        == num_months * (num_months + 1) // 2
    )
    for row in ranges:
        lines_in_range = lines[lines.month.between(row.from_month, row.to_month)]
        assert row.revenue == round(lines_in_range.revenue.sum(), 2)
        assert close(row.orders, lines_in_range.order_id.nunique())
        assert close(row.customers, lines_in_range.customer_id.nunique())
        assert row.avg_order_value == row.revenue / row.orders


def test_estimates_kpis_for_single_month_range(spark):
    monthly_df = sketches.build_monthly_summaries(
        order_lines(spark, ORDERS + EDGE_CASE_ORDERS)
    )
    assert sketches.estimate_range_kpis(monthly_df, "2024-01", "2024-03").first()[
        2:5
    ] == (500.01, 8, 4)
    assert sketches.estimate_range_kpis(monthly_df, "2024-06", "2024-06").first()[
        2:
    ] == (0.4, 0, 1, 0)


def test_approx_auc_is_within_tolerance_for_each_model_run(spark, data_dir):
    estimated = sorted(collect_tuples(scores.approx_roc_auc(spark, data_dir)))
    exact = sorted(run_duckdb_query(data_dir, scores_sql.ROC_AUC))
    assert estimated == [pytest.approx(row, abs=0.002) for row in exact]
