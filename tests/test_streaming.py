"""Test that streams match batch results across micro-batch boundaries and recover from failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    HEADER,
    EDGE_CASE_ORDERS,
    ORDERS,
    make_orders_csv,
    order_lines,
    make_uploads_df,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    stopped_before_completion,
    table,
    collect_tuples,
)
from tillwise.plans import streams_sql
from tillwise.session import create_small_dataframe
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_stream
from tillwise.streaming import grades, orders
from tillwise.streaming import uploads as upload_stream
from tillwise.streaming.sinks import KeyedTable


def run_stream_with_failures(spark, base_dir, table_name, start_query, batches):
    """Stream three batches, failing the second after its sink commit and the third before it."""
    output_dir = base_dir / "out"

    def process_available():
        start_query(
            read_stream(spark, str(base_dir), table_name), str(output_dir)
        ).awaitTermination()

    def append_input(df):
        df.coalesce(1).write.mode("append").parquet(f"{base_dir}/{table_name}.parquet")

    def replay_batch(batch_id):
        # Deleting the last batch's checkpoint commit file makes Spark reprocess that batch.
        for commit_file in (output_dir / "_progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
        process_available()
        attempts = output_dir.glob(f"{batch_id:010d}-*")
        assert sorted((attempt / "_COMPLETE").exists() for attempt in attempts) == [
            False,
            True,
        ]

    first_df, second_df, third_df = batches
    append_input(first_df)
    process_available()
    append_input(second_df)
    process_available()
    replay_batch(1)
    append_input(third_df)
    with pytest.raises(
        StreamingQueryException, match="Stopped"
    ), stopped_before_completion():
        process_available()
    process_available()
    return str(output_dir)


@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (orders.start_trend, orders.read_trend, streams_sql.STREAM_SALES_TREND),
        (
            orders.start_customers,
            orders.read_customers,
            streams_sql.STREAM_CUSTOMER_RFM,
        ),
        (
            orders.start_products,
            orders.read_products,
            streams_sql.STREAM_PRODUCT_TOTALS,
        ),
    ],
    ids=["trend", "customers", "products"],
)
def test_order_streams_count_late_and_split_orders_once(
    spark, tmp_path, start, read, statement
):
    reversed_orders = (ORDERS + EDGE_CASE_ORDERS)[::-1]
    batches = [order_lines(spark, reversed_orders[offset::3]) for offset in range(3)]
    output_dir = run_stream_with_failures(
        spark, tmp_path, "order_lines", start, batches
    )
    assert_same_rows(
        read(spark, output_dir).collect(), run_duckdb_query(str(tmp_path), statement)
    )


def test_grade_stream_deduplicates_entries(spark, tmp_path):
    raw_marks = {1: "95", 2: "abc", 3: "91", 4: "140"}
    batches = [
        table(
            spark,
            "mark_entries",
            [{"entry_id": n, "marks": raw_marks[n]} for n in entry_ids],
        )
        for entry_ids in ([1, 2, 1], [3, 2], [4, 1])
    ]
    output_dir = run_stream_with_failures(
        spark, tmp_path, "mark_entries", grades.start, batches
    )
    assert sorted(
        collect_tuples(grades.read_grades(spark, output_dir), "entry_id")
    ) == [(n,) for n in raw_marks]
    assert sorted(collect_tuples(grades.read_counts(spark, output_dir))) == [
        ("A+", 2, 0.5),
        ("not_a_number", 1, 0.25),
        ("out_of_range", 1, 0.25),
    ]


def test_late_upload_does_not_replace_newer_dataset(spark, tmp_path):
    batches = [
        make_uploads_df(spark, [make_orders_csv(ORDERS[0])], [5], first_id=1),
        make_uploads_df(
            spark, [make_orders_csv(ORDERS[2], ORDERS[3]), "a,b"], [7, 9], first_id=2
        ),
        make_uploads_df(spark, [HEADER], [6], first_id=4),
    ]
    output_dir = run_stream_with_failures(
        spark, tmp_path, "order_uploads", upload_stream.start, batches
    )
    active_df = upload_stream.read_dataset(spark, output_dir)
    assert collect_tuples(active_df, "upload_id", "order_id") == [(2, "o2"), (2, "o3")]
    status_df = upload_stream.read_statuses(spark, output_dir).orderBy("upload_id")
    assert collect_tuples(status_df, "row_count") == [(1,), (2,), (None,), (0,)]
    dimension_values_df = OutputFolder(spark, output_dir).read("dimension_values")
    assert sorted(collect_tuples(dimension_values_df, "choice")) == [
        ("Corporate",),
        ("South",),
    ]


def test_dataset_is_empty_before_first_valid_upload(spark, out):
    assert upload_stream.read_dataset(spark, out).select("revenue").collect() == []


def test_upserts_are_periodically_compacted(spark, out):
    keyed_table = KeyedTable(OutputFolder(spark, out), ["key"], most_pending=2)
    expected = {}
    for batch_id, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"], ["b"]]):
        changes = {key: batch_id for key in keys}
        keyed_table.upsert(
            create_small_dataframe(
                spark, list(changes.items()), "key string, seen int"
            ),
            batch_id,
        )
        expected |= changes
        assert_same_rows(keyed_table.read().collect(), expected.items())
    assert [version.has("rows") for version in keyed_table.folder.versions()] == [
        0,
        1,
        0,
        0,
        1,
    ]
