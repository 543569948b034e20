"""Tests for sales and customer reports on datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, to_date

from tests.samples import EDGE_CASE_ORDERS, ORDERS, order_lines
from tests.support import (
    assert_same_rows,
    executed_plans,
    run_duckdb_query,
    table,
    collect_tuples,
)
from tillwise.functions.columns import MissingColumnsError
from tillwise.jobs import customer_dashboard, sales_dashboard
from tillwise.operators import choices, customers, purchases, sales, summary, warehouse
from tillwise.operators.selection import FilterSelection, selection_totals
from tillwise.plans import customers as customer_queries
from tillwise.plans import customers_sql, sales_sql
from tillwise.plans import sales as sales_queries
from tillwise.session import create_small_dataframe
from tillwise.sources.sample_data import generate_orders
from tillwise.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def lines(spark):
    return order_lines(spark)


@pytest.fixture(scope="module")
def bought(spark):
    columns = ("customer_name", "product", "quantity", "unit_price", "purchase_date")
    rows = [
        ("Ines", "Desk", 1, 600, datetime(2025, 1, 5)),
        ("Bo", "Desk", 1, 600, datetime(2025, 1, 31, 23, 59)),
        ("Bo", "Lamp", None, 50, datetime(2025, 2, 1)),
        ("Yan", "Lamp", 4, 200, None),
        (None, None, -1, 100, datetime(2025, 1, 9)),
    ]
    return table(spark, "purchases", [dict(zip(columns, row)) for row in rows])


def test_compute_kpis(lines):
    assert collect_tuples(sales.compute_kpis(lines)) == [
        (600, 8, 75, "₹600.00", "₹75.00")
    ]
    assert collect_tuples(sales.compute_kpis(lines.limit(0))) == [
        (0, 0, 0, "₹0.00", "₹0.00")
    ]


def test_moving_average_uses_row_based_window(lines):
    averages = [row.ma7 for row in sales.trend(lines).orderBy("order_date").collect()]
    assert averages == pytest.approx(
        [120, 85, 250 / 3, 77.5, 78, 430 / 6, 530 / 7, 480 / 7]
    )


def test_top_products_ranks_totals_and_label_of_max_ranks_rows(lines):
    assert collect_tuples(sales.top_products(lines, 1)) == [
        (1, "p2", "Lamp Red", 240, 24)
    ]
    top_line_order_id = sales.label_of_max("revenue", "order_id", ["line_id"])
    assert collect_tuples(sales.with_revenue(lines).agg(top_line_order_id)) == [("o1",)]


def test_rollup_counts_distinct_customers_at_each_level(lines):
    top_levels_df = sales.segment_rollup(lines).filter("depth < 2")
    expected = [("North", 300.0, 3), ("South", 300.0, 3), (None, 600.0, 4)]
    assert_same_rows(
        collect_tuples(top_levels_df, "region", "revenue", "unique_customers"), expected
    )
    assert collect_tuples(sales.segment_rollup(lines.limit(0))) == [
        (0, None, None, None, 0, 0)
    ]


def test_rfm_with_a_tied_segment(lines):
    assert sorted(collect_tuples(customers.rfm_with_segment(lines))) == [
        ("c1", 20, 1, 120, "Consumer"),
        ("c2", 11, 3, 170, "Corporate"),
        ("c3", 1, 3, 210, "Consumer"),
        ("c4", 6, 1, 100, "Home Office"),
    ]


def test_cohort_retention_uses_calendar_months(spark):
    def make_order_line(order_id, order_date, customer_id, unit_price):
        return (
            order_id,
            order_date,
            customer_id,
            "p1",
            "Desk",
            1,
            unit_price,
            "North",
            "Consumer",
        )

    rows = [
        make_order_line("o1", "2024-12-31", "a", 10.0),
        make_order_line("o1", "2024-12-01", "b", 5.0),
        make_order_line(None, "2025-01-01", "a", None),
        make_order_line("o2", "2025-03-01", "c", -2.0),
        make_order_line("o3", None, "c", 99.0),
        make_order_line("o4", "2020-01-01", None, 99.0),
    ]
    assert sorted(
        collect_tuples(customers.cohort_retention(order_lines(spark, rows)))
    ) == [
        ("2024-12", 0, 2, 2, 1, 1, 15),
        ("2024-12", 1, 2, 1, 0.5, 0, 0),
        ("2025-03", 0, 1, 1, 1, 1, -2),
    ]


def test_catalog_join_sets_names_and_flags_listed_products(spark, lines):
    catalog_df = create_small_dataframe(
        spark, [("p1", "Oak desk"), ("p2", None)], SCHEMAS["product_catalog"]
    )
    by_product = sales.with_catalog_names(lines, catalog_df).groupBy(
        "product_id", "product_name", "listed"
    )
    expected = [
        ("p1", "Oak desk", True, 2),
        ("p2", None, True, 5),
        ("p3", None, False, 2),
    ]
    assert sorted(collect_tuples(by_product.count())) == expected


def test_regional_trend_uses_retail_prices(spark):
    monday = datetime(2024, 1, 1, 9)
    friday = datetime(2024, 1, 5)
    rows_by_table = {
        "lineitem": [(1, 1, 2.0), (1, 2, 1.0), (2, 9, 5.0), (3, 1, 1.0), (4, 2, 4.0)],
        "orders": [
            (1, 1, monday),
            (2, 1, monday),
            (3, 1, friday),
            (4, 2, friday),
            (5, 2, monday),
        ],
        "customer": [(1, 1), (2, 2)],
        "nation": [(1, 1), (2, 2)],
        "region": [(1, "East"), (2, "West")],
        "part": [(1, 10.0), (2, 0.5)],
    }
    tables = {
        name: create_small_dataframe(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    assert sorted(collect_tuples(warehouse.compute_regional_trend(**tables))) == [
        ("East", monday.date(), 20.5, 2, 20.5),
        ("East", friday.date(), 10, 1, 15.25),
        ("West", friday.date(), 2, 1, 2),
    ]


def test_totals_for_multiple_filter_selections(lines):
    selections = {
        "all": FilterSelection(),
        "lamps": FilterSelection(products=["p2"]),
        "no": FilterSelection(region="x"),
    }
    totals_df = selection_totals(lines, selections)
    assert collect_tuples(totals_df) == [
        ("all", 9, 600),
        ("lamps", 5, 240),
        ("no", 0, 0),
    ]


def test_all_segments_filter_counts_multi_segment_order_once(lines):
    north_filter = "region = 'North' AND segment = 'ALL'"
    assert collect_tuples(
        choices.kpis(lines).filter(north_filter), "revenue", "orders"
    ) == [(300, 4)]
    daily_df = choices.daily_trend(lines).filter(north_filter).orderBy("order_day")
    assert_same_rows(
        collect_tuples(daily_df, "orders", "ma7"),
        [(1, x) for x in (120.0, 90.0, 260 / 3, 75.0)],
    )
    top_products_df = choices.top_products(lines, 2).filter(north_filter)
    assert collect_tuples(
        top_products_df.orderBy("place"), "product_id", "revenue"
    ) == [("p2", 120), ("p1", 100)]


def test_scatter_bins_are_keyed_by_lower_bound(lines):
    bins_df = summary.bin_scatter_points(
        customers.rfm(lines), {"recency": 14, "frequency": 2}
    )
    assert sorted(collect_tuples(bins_df)) == [(0, 0, 1), (0, 2, 2), (14, 0, 1)]


def test_customers_rank_by_amount_and_then_by_name(bought):
    ranked_df = purchases.rank_customers(bought).orderBy("place")
    assert collect_tuples(ranked_df) == [
        ("Yan", 800, 1),
        ("Bo", 600, 2),
        ("Ines", 600, 3),
    ]


def test_dimension_values_are_numbered_without_window_operator(spark, many_slices):
    lines_df = spark.range(500).selectExpr(
        "format_string('%03d', id) AS region", "'only' AS segment"
    )
    with executed_plans(spark) as plans:
        actual = sorted(collect_tuples(sales.dimension_values(lines_df)))
    assert actual == [
        *(("region", f"{n:03}", n + 1) for n in range(500)),
        ("segment", "only", 1),
    ]
    assert "Window" not in "".join(plans)


def test_trend_keys_preserve_fractional_seconds(spark):
    timestamps = ["2024-05-01 01:02:03", "2024-05-01 01:02:03.5"]
    lines_df = order_lines(
        spark, [("o1", timestamp, *ORDERS[0][2:]) for timestamp in timestamps]
    )
    trend_df = sales_dashboard.union_panels(sales_dashboard.panels(lines_df)).filter(
        "panel = 'trend'"
    )
    assert sorted(row.key1 for row in trend_df.collect()) == timestamps


def test_rfm_history_matches_point_in_time_rfm(spark):
    lines_df = order_lines(spark, ORDERS + EDGE_CASE_ORDERS)
    snapshot_dates = [
        date(2023, 1, 1),
        date(2024, 1, 9),
        date(2024, 4, 1),
        date(2025, 12, 1),
    ]
    expected = [
        (snapshot_date, *row)
        for snapshot_date in snapshot_dates
        for row in customers.rfm(
            lines_df.filter(to_date("order_date") < snapshot_date), snapshot_date
        ).collect()
    ]
    assert_same_rows(
        customers.rfm_history(lines_df, snapshot_dates).collect(), expected
    )


def test_churn_labels_use_only_pre_cutoff_data_as_features(lines):
    assert sorted(collect_tuples(customers.churn_labels(lines, "2024-01-10"))) == [
        ("c1", 9, 1, 120, 1),
        ("c2", 6, 2, 130, 0),
        ("c3", 1, 2, 140, 0),
    ]


@pytest.mark.parametrize(
    ("selection", "count"),
    [
        (FilterSelection(products=[], region="ALL", segment=""), 9),
        (FilterSelection(start=date(2024, 1, 2), end="2024-01-09"), 4),
        (FilterSelection(products=["p1", "p3"], region="South"), 2),
        (FilterSelection(region="East"), 0),
    ],
)
def test_filter_selection_returns_expected_row_count(lines, selection, count):
    assert selection.apply(lines).count() == count


def test_distinct_order_counts_across_hundreds_of_filter_combinations(spark, tmp_path):
    lines_df = generate_orders(spark, end=date(2024, 1, 4), orders=3_000).withColumns(
        {
            "order_id": expr("string(line_id % 401)"),
            "region": expr("string(line_id % 17)"),
            "segment": expr("string(line_id % 13)"),
        }
    )
    lines_df.write.parquet(f"{tmp_path}/order_lines.parquet")
    actual = sales_queries.trend_for_all_filters(spark, str(tmp_path)).collect()
    assert_same_rows(
        actual, run_duckdb_query(str(tmp_path), sales_sql.TREND_FOR_ALL_FILTERS)
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = (
        sales_queries.filter_sales(spark, small_dir)._jdf.queryExecution().sparkPlan()
    )
    pushed_filters = plan.collectLeaves().head().metadata().apply("PushedFilters")
    for predicate in (
        "GreaterThanOrEqual(order_date",
        "In(product_id",
        "EqualTo(region,North)",
    ):
        assert predicate in pushed_filters


def test_each_panel_applies_its_own_filters(lines, out):
    selection = FilterSelection(products=["p2"], region="North", segment="Consumer")
    version = sales_dashboard.run(lines, out, selection, top=2)
    assert collect_tuples(version.read("totals")) == [(100, 2, 50)]
    assert sorted(
        collect_tuples(version.read("top_products"), "place", "product_id")
    ) == [
        (1, "p1"),
        (2, "p2"),
    ]
    assert {row.segment for row in version.read("segments").collect()} == {
        "Consumer",
        "Corporate",
    }
    subtotals_df = version.read("hierarchy").filter("depth = 1")
    assert collect_tuples(subtotals_df, "region", "revenue", "unique_customers") == [
        ("North", 120, 3)
    ]
    assert sorted(
        collect_tuples(version.read("rfm"), "customer_id", "recency", "segment")
    ) == [
        ("c1", 10, "Consumer"),
        ("c2", 1, "Consumer"),
        ("c3", 2, "Consumer"),
    ]
    assert collect_tuples(version.read("date_bounds")) == [
        (datetime(2024, 1, 1), datetime(2024, 1, 20))
    ]
    assert version.read("product_options").count() == 3
    assert version.read("dimension_values").count() == 5


def test_dashboard_reports_no_data_when_no_rows_match(lines, out):
    version = sales_dashboard.run(lines, out, FilterSelection(region="East"))
    assert (
        collect_tuples(version.read("panel_status"), "row_count", "message")
        == [(0, "No data")] * 4
    )
    assert collect_tuples(version.read("totals")) == [(0, 0, 0)]


def test_dashboard_raises_on_missing_required_column(lines, out):
    with pytest.raises(MissingColumnsError, match="segment"):
        sales_dashboard.run(lines.withColumnRenamed("segment", "Segment"), out)


def test_customer_dashboard(bought, out):
    version = customer_dashboard.run(bought, out, top=2)
    assert sorted(collect_tuples(version.read("top_customers"))) == [
        ("Bo", 600, 2),
        ("Yan", 800, 1),
    ]
    assert dict(collect_tuples(version.read("monthly"))) == {
        "2025-01": 1100,
        "2025-02": 0,
        "NaT": 800,
    }
    assert sorted(collect_tuples(version.read("products"))) == [
        ("Desk", 1200, 0.6),
        ("Lamp", 800, 0.4),
    ]
    assert version.read("purchase_points").count() == 5


def test_top_customers_and_product_shares_on_demo_purchases(spark):
    # Demo purchases from FIXTURES.md: customer, product, quantity and price.
    rows = [
        ("Aarav", "Laptop", 1, 60000),
        ("Diya", "Headphones", 2, 2000),
        ("Karan", "Keyboard", 1, 1500),
        ("Aarav", "Mouse", 3, 800),
        ("Riya", "Monitor", 1, 12000),
        ("Mohan", "Laptop", 1, 60000),
        ("Diya", "Mouse", 2, 800),
        ("Sneha", "Keyboard", 1, 1500),
        ("Rahul", "Laptop", 1, 60000),
        ("Aarav", "Headphones", 1, 2000),
        ("Karan", "Monitor", 2, 12000),
        ("Diya", "Laptop", 1, 60000),
    ]
    columns = ("customer_name", "product", "quantity", "unit_price")
    purchases_df = table(spark, "purchases", [dict(zip(columns, row)) for row in rows])
    assert collect_tuples(purchases.top_customers(purchases_df)) == [
        ("Diya", 65600, 1),
        ("Aarav", 64400, 2),
        ("Mohan", 60000, 3),
        ("Rahul", 60000, 4),
        ("Karan", 25500, 5),
    ]
    laptops_df = purchases.product_shares(purchases_df).filter("product = 'Laptop'")
    assert collect_tuples(laptops_df) == [("Laptop", 240000, 240000 / 289000)]


def test_product_share_is_null_for_zero_revenue_month(bought):
    assert sorted(collect_tuples(purchases.monthly_product_shares(bought))) == [
        ("2025-01", "Desk", 1200, 1.0, "Bo"),
        ("2025-02", "Lamp", 0, None, "Bo"),
    ]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    lines_df = order_lines(spark, ORDERS + EDGE_CASE_ORDERS)
    lines_df.coalesce(2).write.parquet(f"{edge_case_dir}/order_lines.parquet")
    return str(edge_case_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (sales_queries.filter_selection_totals, sales_sql.FILTER_SELECTION_TOTALS),
        (sales_queries.sales_trend, sales_sql.SALES_TREND),
        (sales_queries.segment_rollup, sales_sql.SEGMENT_ROLLUP),
        (sales_queries.dimension_values, sales_sql.DIMENSION_VALUES),
        (sales_queries.kpis_for_all_filters, sales_sql.KPIS_FOR_ALL_FILTERS),
        (sales_queries.trend_for_all_filters, sales_sql.TREND_FOR_ALL_FILTERS),
        (
            sales_queries.top_products_for_all_filters,
            sales_sql.TOP_PRODUCTS_FOR_ALL_FILTERS,
        ),
        (sales_queries.sales_dashboard_refresh, sales_sql.SALES_DASHBOARD_REFRESH),
        (customer_queries.customer_rfm, customers_sql.CUSTOMER_RFM),
        (
            customer_queries.customer_value_by_segment,
            customers_sql.CUSTOMER_VALUE_BY_SEGMENT,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_on_edge_case_orders(spark, odd_dir, query, statement):
    assert_same_rows(
        query(spark, odd_dir).collect(), run_duckdb_query(odd_dir, statement)
    )
