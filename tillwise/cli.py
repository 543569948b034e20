"""Run a job from a folder of input tables, or from CSV files, to an output folder."""

import argparse
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tillwise.jobs import (
    churn_scoring,
    churn_training,
    customer_dashboard,
    daily_sales,
    grade_report,
    marketing_report,
    order_dataset,
    order_ingest,
    sales_dashboard,
    sheet_report,
    student_report,
)
from tillwise.operators.evaluation import Campaign
from tillwise.operators.selection import FilterSelection
from tillwise.session import build_session
from tillwise.sources.outputs import OutputVersion
from tillwise.sources.tables import read_as_stored, read_stream
from tillwise.streaming import churn, grades, orders, uploads


class Job(NamedTuple):
    """A job's entry point, input table names and additional parameters.

    ``run`` takes the input DataFrames followed by the output directory. If ``tables`` is empty,
    it takes the SparkSession and a CSV path instead of the DataFrames.
    """

    run: Callable
    tables: Sequence[str]
    parameters: Sequence[str] = ()
    streaming: bool = False


JOBS = {
    "sheet-report": Job(sheet_report.run, ["shop_sheets"]),
    "csv-sales-report": Job(sheet_report.run_from_path, []),
    "csv-sales-dashboard": Job(
        sales_dashboard.run_from_path, [], ["fallback", "selection", "top"]
    ),
    "csv-replace-orders": Job(order_dataset.replace_from_path, []),
    "grade-report": Job(grade_report.run, ["mark_entries"]),
    "student-report": Job(student_report.run, ["students"]),
    "marketing-report": Job(
        marketing_report.run, ["marketing_months"], ["benchmark", "planned_spend"]
    ),
    "customer-dashboard": Job(customer_dashboard.run, ["purchases"], ["top"]),
    "sales-dashboard": Job(sales_dashboard.run, ["order_lines"], ["selection", "top"]),
    "ingest-orders": Job(order_ingest.run, ["order_uploads"]),
    "quarantine": Job(order_ingest.quarantine, ["order_uploads"]),
    "try-start-up": Job(order_ingest.try_start_up, ["order_uploads", "order_lines"]),
    "sort-orders": Job(order_dataset.store_sorted, ["order_lines"]),
    "replace-orders": Job(order_dataset.replace_from_uploads, ["order_uploads"]),
    "merge-orders": Job(order_dataset.merge_uploads, ["order_lines", "order_uploads"]),
    "daily-sales": Job(daily_sales.merge_batch, ["order_lines"], ["batch"]),
    "train-churn": Job(
        churn_training.run, ["subscribers"], ["campaign", "seed", "max_rows"]
    ),
    "score-churn": Job(
        churn_scoring.run, ["subscriber_intake"], ["model_dir", "campaign"]
    ),
    "stream-trend": Job(orders.start_trend, ["order_lines"], ["every"], streaming=True),
    "stream-customers": Job(
        orders.start_customers, ["order_lines"], ["every"], streaming=True
    ),
    "stream-products": Job(
        orders.start_products, ["order_lines"], ["every"], streaming=True
    ),
    "stream-uploads": Job(uploads.start, ["order_uploads"], ["every"], streaming=True),
    "stream-grades": Job(grades.start, ["mark_entries"], ["every"], streaming=True),
    "stream-churn": Job(
        churn.start,
        ["subscriber_intake"],
        ["model_dir", "campaign", "every"],
        streaming=True,
    ),
}

# Job parameters built from multiple CLI options.
_COMPOSITE_PARAMS = {
    "selection": (FilterSelection, ("start", "end", "products", "region", "segment")),
    "campaign": (Campaign, ("cost", "gain")),
}
_OPTIONS = {
    "start": {"help": "first order date"},
    "end": {"help": "last order date; a date alone means its midnight"},
    "products": {"nargs": "*", "help": "product ids"},
    "region": {"help": "one region, or ALL"},
    "segment": {"help": "one segment, or ALL"},
    "top": {"type": int, "help": "length of the ranking"},
    "benchmark": {"type": float, "help": "monthly sales to test against"},
    "planned_spend": {"type": float, "help": "marketing spend to forecast sales at"},
    "batch": {"type": int, "required": True, "help": "rising number of this batch"},
    "cost": {"type": float, "help": "cost of contacting a customer"},
    "gain": {"type": float, "help": "gain from keeping one who would have left"},
    "seed": {"type": int, "help": "seed of all random choices"},
    "max_rows": {"type": int, "help": "most labelled rows to fit the model on"},
    "fallback": {
        "required": True,
        "help": "Parquet order lines to use if the CSV is unusable",
    },
    "model_dir": {"required": True, "help": "folder of a saved model"},
    "every": {
        "help": "run at an interval such as '1 minute', instead of catching up once"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line and print its output path."""
    args = vars(_build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    spark = spark or build_session()
    read_input = read_stream if job.streaming else read_as_stored
    input_dfs = [read_input(spark, args["input"], name) for name in job.tables]
    if "fallback" in args:
        args["fallback"] = spark.read.parquet(args["fallback"])
    result = job.run(
        *(input_dfs or (spark, args["input"])),
        args["output"],
        **_build_job_kwargs(job, args),
    )
    if job.streaming:
        result.awaitTermination()
    print(result.path if isinstance(result, OutputVersion) else args["output"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.run.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        input_files = " and ".join(f"{table}.parquet" for table in job.tables)
        input_help = (
            f"folder that holds {input_files}"
            if input_files
            else "CSV file or folder of CSV files"
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder to publish the results in")
        for parameter in job.parameters:
            _, options = _COMPOSITE_PARAMS.get(parameter, (None, [parameter]))
            for option in options:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser


def _build_job_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {name: args[name] for name in job.parameters if name in args}
    for name in _COMPOSITE_PARAMS.keys() & job.parameters:
        factory, options = _COMPOSITE_PARAMS[name]
        kwargs[name] = factory(
            **{option: args[option] for option in options if option in args}
        )
    return kwargs
