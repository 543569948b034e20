"""Test overwrites, merges and failure recovery for jobs that maintain a stored table."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tests.samples import (
    HEADER,
    EDGE_CASE_ORDERS,
    ORDERS,
    make_orders_csv,
    order_lines,
    make_uploads_df,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    executed_plans,
    settings,
    run_duckdb_query,
    stopped_before_completion,
    collect_tuples,
)
from tillwise.jobs import daily_sales, order_dataset
from tillwise.jobs.dashboard_session import DashboardSession
from tillwise.operators.selection import FilterSelection
from tillwise.plans import ingest, ingest_sql, sales
from tillwise.sources import files, outputs, scratch
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.scratch import get_scratch_dir
from tillwise.sources.tables import read_table
from tillwise.sources.uploads import (
    ARRIVAL_ORDER,
    parse_order_records,
    validate_uploads,
)

# Deliberately invalid CSV content.
MALFORMED_CSV = make_orders_csv(ORDERS[0], ["o", "never"])


def collect_in_file_order(df):
    """Collect rows in file path order, since Spark would read the largest file first."""
    read_parquet = df.sparkSession.read.parquet
    return [
        row for path in sorted(df.inputFiles()) for row in read_parquet(path).collect()
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert get_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_local_scratch_dir_must_be_readable_by_executors(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_SEEN_BY_EXECUTORS", set())
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    # Mock out the write to simulate a disk that the executors cannot access.
    with patch.object(files, "write_json"), pytest.raises(
        RuntimeError, match="cannot read"
    ):
        get_scratch_dir(spark)
    assert get_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_working_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark, "brief") as materialize:
        assert materialize(spark.range(5).groupBy("id").count()).count() == 5
        assert list(Path(get_scratch_dir(spark)).glob("brief-*"))
    assert not list(Path(get_scratch_dir(spark)).glob("brief-*"))


def test_publish_does_not_list_version_history(spark, out, monkeypatch):
    monkeypatch.setattr(outputs, "RECENT_VERSIONS", 3)
    folder = OutputFolder(spark, out)
    folder.publish({})
    with patch.object(files, "paths_matching", side_effect=AssertionError):
        assert [folder.publish({}).number for _ in range(5)] == [1, 2, 3, 4, 5]
    assert [version.number for version in folder.versions()] == [5, 4, 3, 2, 1, 0]
    Path(out, "_RECENT").write_text('["00')
    assert folder.publish({}).number == folder.latest().number == 6


def test_publish_is_atomic_and_idempotent(spark, out):
    folder = OutputFolder(spark, out)
    with pytest.raises(FileNotFoundError):
        folder.read("log")
    folder.publish({"log": spark.range(2)})
    with pytest.raises(Stopped), stopped_before_completion():
        folder.publish({"log": spark.range(50)})
    for _ in range(2):
        folder.publish({"log": spark.range(3)}, number=1)
    assert [version.number for version in folder.versions()] == [1, 0]
    assert (folder.read("log").count(), folder.read_log("log").count()) == (3, 5)


def test_tables_sharing_in_memory_source_are_published_correctly(spark, out):
    revenue_df = parse_order_records(
        make_uploads_df(spark, [make_orders_csv(*ORDERS)] * 300)
    ).agg(F.sum("revenue"))
    tables = {f"total_{index}": revenue_df for index in range(8)}
    version = OutputFolder(spark, out).publish(tables)
    assert [version.read(name).first()[0] for name in tables] == [600 * 300] * 8


def test_rerun_fully_replaces_sorted_dataset(spark, out, many_slices):
    order_dataset.store_sorted(order_lines(spark), out)
    order_dataset.store_sorted(order_lines(spark, EDGE_CASE_ORDERS).repartition(3), out)
    stored_df = OutputFolder(spark, out).read("orders")
    expected = [2, 3, 6, 7, 11, 4, 5, 10, 1, 8, 9]
    assert [row.line_id for row in collect_in_file_order(stored_df)] == expected
    positions = collect_tuples(stored_df, "position", "line_id")
    assert sorted(positions) == list(enumerate(expected, start=1))
    assert stored_df.columns == [*order_lines(spark).columns, "revenue", "position"]


def test_latest_valid_upload_replaces_dataset(spark, out, many_slices):
    csv_texts = [
        make_orders_csv(ORDERS[8], ORDERS[2]),
        MALFORMED_CSV,
        HEADER,
        None,
        make_orders_csv(ORDERS[0]),
    ]
    version = order_dataset.replace_from_uploads(
        make_uploads_df(spark, csv_texts, [4, 5, 2, 1, 2]), out
    )
    status_df = version.read("status").orderBy("upload_id")
    assert collect_tuples(
        status_df, "file_name", "status", "row_count", "active_upload_id"
    ) == [
        ("file1.csv", "ok", 2, 1),
        ("file2.csv", "bad_records", None, 1),
        ("file3.csv", "ok", 0, 3),
        ("file4.csv", "no_file", None, None),
        ("file5.csv", "ok", 1, 5),
    ]
    stored_rows = collect_in_file_order(version.read("orders"))
    assert [(row.order_id, row.revenue) for row in stored_rows] == [
        ("o2", 50),
        ("o8", 70),
    ]
    assert collect_tuples(version.read("product_options"), "label") == [
        ("Lamp Red (p2)",)
    ]


def test_failed_or_interrupted_replacement_preserves_dataset(spark, out):
    order_dataset.replace_from_uploads(
        make_uploads_df(spark, [make_orders_csv(ORDERS[0])]), out
    )
    failed_version = order_dataset.replace_from_uploads(
        make_uploads_df(spark, [MALFORMED_CSV], [2], first_id=2), out
    )
    assert collect_tuples(failed_version.read("status"), "active_upload_id") == [(1,)]
    with pytest.raises(Stopped), stopped_before_completion():
        order_dataset.replace_from_uploads(
            make_uploads_df(spark, [HEADER], [3], first_id=3), out
        )
    assert collect_tuples(OutputFolder(spark, out).read("orders"), "order_id") == [
        ("o1",)
    ]


def test_merge_uploads_upserts_whole_orders_idempotently(spark, out):
    def make_line(order_id, quantity):
        return (
            order_id,
            "2024-02-01",
            "c1",
            "p1",
            "Desk",
            quantity,
            1,
            "North",
            "Consumer",
        )

    csv_texts = [
        make_orders_csv(make_line("o1", 5), make_line("o1", 5), make_line("NA", 9)),
        make_orders_csv(make_line("o1", 2), make_line("new", 3)),
        make_orders_csv(make_line("o2", 1), ["o", "never"]),
    ]
    uploads_df = make_uploads_df(spark, csv_texts, [9, 3, 10])
    stored_df = order_lines(spark, [*ORDERS[:3], (None,) * 9])
    expected = [("o1", 1, 2, 10.0), ("o2", None, 1, 50.0), ("new", 2, 1, 3.0)]
    with pytest.raises(Stopped), stopped_before_completion():
        order_dataset.merge_uploads(stored_df, uploads_df, out)
    for batch_df in (uploads_df, uploads_df, uploads_df.where("upload_id = 2")):
        stored_df = order_dataset.merge_uploads(stored_df, batch_df, out).read("orders")
        assert_same_rows(order_dataset.order_totals(stored_df).collect(), expected)
        assert stored_df.where(isnull("order_id")).count() == 1


def test_null_order_ids_bypass_upsert_join(spark, small_dir):
    updates_df = parse_order_records(
        make_uploads_df(spark, [make_orders_csv(ORDERS[0])])
    )
    merged_df = order_dataset.upsert_orders(
        read_table(spark, small_dir, "order_lines"), updates_df
    )
    plan = merged_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "isnotnull(order_id"
        in plan.partition("Join LeftAnti")[2].partition("Relation")[0]
    )


def test_upsert_works_with_aqe_disabled(spark, small_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        merged_rows = ingest.upsert_uploaded_orders(spark, small_dir).collect()
    assert_same_rows(
        merged_rows, run_duckdb_query(small_dir, ingest_sql.UPSERT_UPLOADED_ORDERS)
    )


def test_daily_sales_handles_late_data_replays_and_interruptions(spark, out):
    initial_df = order_lines(spark, ORDERS[1:3])
    late_df = order_lines(spark, [ORDERS[0], (None,) * 9])
    daily_sales.merge_batch(initial_df, out, 1)
    with pytest.raises(Stopped), stopped_before_completion():
        daily_sales.merge_batch(late_df, out, 5)
    for batch_df, batch_id in [(late_df, 5), (late_df, 5), (initial_df, 1)]:
        daily_sales.merge_batch(batch_df, out, batch_id)
    assert sorted(collect_tuples(daily_sales.read(spark, out))) == [
        (date(2024, 1, 1), 2, 1, 120),
        (date(2024, 1, 2), 1, 1, 50),
    ]
    with pytest.raises(ValueError, match="batch 3"):
        daily_sales.merge_batch(initial_df, out, 3)


def test_resumed_backfill_includes_newly_arrived_lines(spark, out, tmp_path):
    lines_df = order_lines(spark, (ORDERS * 14)[:120])
    merge_batch = daily_sales.merge_batch

    def merge_then_fail(*args):
        merge_batch(*args)
        raise Stopped

    with patch.object(daily_sales, "merge_batch", merge_then_fail), pytest.raises(
        Stopped
    ):
        daily_sales.backfill(lines_df.where("line_id <= 90"), out)
    for _ in range(2):
        daily_sales.backfill(lines_df, out, batches=2)
    daily_sales.merge_batch(lines_df, str(tmp_path / "fresh"), 0)
    resumed, expected = (
        collect_tuples(daily_sales.read(spark, path))
        for path in (out, f"{tmp_path}/fresh")
    )
    assert sorted(resumed) == sorted(expected) and sum(row[1] for row in resumed) == 120


def test_merge_batch_reads_only_affected_month_partitions(spark, out):
    daily_sales.merge_batch(order_lines(spark, ORDERS + EDGE_CASE_ORDERS), out, 0)
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with settings(spark, full_paths_conf), executed_plans(spark) as plans:
        daily_sales.merge_batch(order_lines(spark, EDGE_CASE_ORDERS[2:3]), out, 1)
    assert set(re.findall(r"/month=([\d-]+)", "".join(plans))) == {"2024-04"}


def test_session_loads_and_replaces_dataset_from_csv(spark, small_dir, tmp_path, out):
    csv_by_name = {
        "first": make_orders_csv(*ORDERS),
        "broken": MALFORMED_CSV,
        "next": make_orders_csv(*ORDERS[:1:-3]),
    }
    for name, content in csv_by_name.items():
        (tmp_path / name).write_text(content)
    session = DashboardSession(spark, out)
    fallback_path = f"{small_dir}/order_lines.parquet"
    assert session.start(str(tmp_path / "first"), fallback_path).origin() == {
        "source": "file"
    }
    status_df = session.replace(str(tmp_path / "broken"))
    assert collect_tuples(status_df, "status", "reason") == [
        ("bad_records", "unreadable order_date: never")
    ]
    with pytest.raises(Stopped), stopped_before_completion():
        session.replace(str(tmp_path / "next"))
    assert session.current().lines().count() == len(ORDERS)
    assert collect_tuples(
        session.replace(str(tmp_path / "next")), "status", "row_count"
    ) == [("ok", 3)]
    stored_rows = collect_in_file_order(session.current().lines())
    assert [(row.order_id, row.revenue) for row in stored_rows] == [
        ("o2", 50),
        ("o5", 80),
        ("o8", 70),
    ]


def test_parquet_fallback_is_read_in_place(spark, small_dir, out):
    DashboardSession(spark, out).start(
        f"{out}-absent", f"{small_dir}/order_lines.parquet"
    )
    input_files = DashboardSession(spark, out).current().lines().inputFiles()
    assert input_files == read_table(spark, small_dir, "order_lines").inputFiles()


def test_session_falls_back_then_serves_uploads(spark, out):
    session = DashboardSession(spark, out)
    initial = session.start(
        make_uploads_df(spark, [MALFORMED_CSV]),
        order_lines(spark, ORDERS + EDGE_CASE_ORDERS[7:9]),
    )
    assert initial.origin() == {"source": "fallback", "reason": "bad_date in record 2"}

    status_df = session.upload(
        make_uploads_df(spark, [make_orders_csv(*ORDERS[2:5]), MALFORMED_CSV])
    )
    assert sorted(collect_tuples(status_df, "upload_id", "status")) == [
        (1, "ok"),
        (2, "bad_records"),
    ]
    current = DashboardSession(spark, out).current()
    assert current.origin()["upload_id"] == 1
    assert collect_tuples(
        current.panels(FilterSelection(region="South"))["totals"]
    ) == [(130, 2, 65)]
    assert current.choices()["product_options"].count() == 2
    assert collect_tuples(initial.panels()["totals"]) == [(600, 8, 75)]


def test_session_starts_from_valid_file(spark, out):
    startup_df = make_uploads_df(spark, [make_orders_csv(ORDERS[0])])
    initial = DashboardSession(spark, out).start(startup_df, order_lines(spark))
    totals_df = initial.screen().where("panel = 'totals'")
    assert collect_tuples(totals_df, "source", "revenue") == [("file", 100)]


def test_session_query_returns_both_stages(spark, small_dir):
    totals_df = ingest.sales_dashboard_session(spark, small_dir).where(
        "panel = 'totals'"
    )
    by_stage = {row.stage: row for row in totals_df.collect()}
    assert (
        by_stage["start_up"].revenue
        == sales.sales_kpis(spark, small_dir).first().total_revenue
    )
    assert (by_stage["start_up"].source, by_stage["after_uploads"].source) == (
        "fallback",
        "upload",
    )


def test_session_query_starts_from_named_valid_upload(spark, small_dir):
    validation_pdf = (
        validate_uploads(read_table(spark, small_dir, "order_uploads"))
        .orderBy(*ARRIVAL_ORDER)
        .toPandas()
    )
    file_name = (
        validation_pdf.drop_duplicates("file_name")
        .query("row_count > 0")
        .file_name.iloc[0]
    )
    dashboard_df = ingest.sales_dashboard_session(spark, small_dir, file_name)
    assert (
        dashboard_df.where("stage = 'start_up' AND panel = 'totals'").first().source
        == "file"
    )
