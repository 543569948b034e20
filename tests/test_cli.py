"""Tests for running jobs from the command line."""

import inspect

import pytest

from tests.samples import ORDERS, make_orders_csv
from tests.support import collect_tuples
from tillwise import cli
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming import grades


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_signature_accepts_cli_parameters(name):
    job = cli.JOBS[name]
    inputs = job.tables or ("session", "path")
    inspect.signature(job.run).bind(*inputs, "output", **dict.fromkeys(job.parameters))


def test_runs_batch_job_with_options(spark, small_dir, out, capsys):
    cli.main(
        ["sales-dashboard", small_dir, out, "--region", "North", "--top", "3"], spark
    )
    version = OutputFolder(spark, out).latest()
    assert capsys.readouterr().out.strip() == version.path
    assert version.read("top_products").count() == 3
    assert set(collect_tuples(version.read("segments"), "region")) == {("North",)}


def test_runs_job_from_csv_path(spark, small_dir, tmp_path, out):
    csv_path = tmp_path / "sales.csv"
    fallback_path = f"{small_dir}/order_lines.parquet"
    csv_path.write_text(make_orders_csv(*ORDERS))
    cli.main(
        ["csv-sales-dashboard", str(csv_path), out, "--fallback", fallback_path], spark
    )
    version = OutputFolder(spark, out).latest()
    assert version.read_note("origin") == {"source": "file", "reason": None}
    assert collect_tuples(version.read("totals")) == [(600, 8, 75)]


def test_streaming_job_processes_available_data_and_stops(spark, small_dir, out):
    cli.main(["stream-grades", small_dir, out], spark)
    assert sum(
        row.share for row in grades.read_counts(spark, out).collect()
    ) == pytest.approx(1)
