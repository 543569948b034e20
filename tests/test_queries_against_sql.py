"""Tests that each Spark query matches its DuckDB reference SQL, where one exists."""

import importlib

import pytest

from tests.support import assert_same_rows, executed_plans, settings, run_duckdb_query
from tillwise.plans import customers, ingest, sales

DOMAINS = "sales customers ingest marketing students subscribers scores streams".split()


def queries_with_sql():
    for domain in DOMAINS:
        query_module = importlib.import_module(f"tillwise.plans.{domain}")
        sql_module = importlib.import_module(f"tillwise.plans.{domain}_sql")
        for name, query in vars(query_module).items():
            if (
                getattr(query, "__module__", None) == query_module.__name__
                and name[0] != "_"
            ):
                if statement := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_sql_with_a_scalable_plan(spark, data_dir, query, statement):
    with executed_plans(spark) as plans:
        result_df = query(spark, data_dir)
        rows = result_df.collect()
    assert_same_rows(rows, run_duckdb_query(data_dir, statement, result_df.columns))
    for slow_node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert plans and slow_node not in "".join(plans)


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (sales.sales_dashboard_refresh, "order_lines", 2),
        (customers.customer_rfm, "order_lines", 1),
        (ingest.load_orders_csv, "order_uploads", 1),
    ],
    ids=["dashboard", "rfm", "ingest"],
)
def test_job_avoids_redundant_table_scans(spark, small_dir, query, table, scans):
    # Disable AQE, which would list each scan in both the initial and final plans.
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with settings(spark, conf_overrides), executed_plans(spark) as plans:
        query(spark, small_dir).collect()
    assert "".join(plans).count(f"/{table}.parquet") == scans
