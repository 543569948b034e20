"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.session import create_small_dataframe
from tillwise.sources import files
from tillwise.sources.tables import SCHEMAS

NAN = float("nan")


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    values = [[row.get(column) for column in columns] for row in rows]
    return create_small_dataframe(spark, values, SCHEMAS[table_name])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_duckdb_query(
    data_dir: str, query: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL over a directory's Parquet tables, optionally checking the result columns."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(query)
        assert expected_columns is None or result.columns == list(expected_columns)
        return result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def pairwise_auc(labels: Sequence, scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans of queries run in the block."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    executions = (
        status_store.execution(i)
        for i in range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def assert_built_ins_only(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs Spark queries and that none of them use Python UDFs."""
    with executed_plans(spark) as plans:
        yield
    assert plans and not re.search("EvalPython|InPandas|InArrow", "".join(plans))


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_completion() -> Iterator[None]:
    """Simulate a crash after a job writes its tables but before it writes the completion marker."""
    original_write_json = files.write_json

    def fail_on_completion_marker(
        spark: SparkSession, location: str, document: object
    ) -> None:
        if location.endswith("_COMPLETE"):
            raise Stopped
        original_write_json(spark, location, document)

    with patch.object(files, "write_json", fail_on_completion_marker):
        yield


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    integers = [value for value in row if isinstance(value, int)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_numeric, integers, floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
