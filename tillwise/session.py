"""SparkSession creation and related utilities."""

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run the same plans in every batch; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds custom classes, and isolation would make the compiler fetch each class remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operator slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Any other session also works."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions must only read from storage; ``apply_concurrently`` is safe for any DataFrame.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def apply_concurrently(
    tasks: Sequence[tuple[Callable[[DataFrame], T], DataFrame]],
) -> list[T]:
    """Apply each action to its DataFrame, concurrently where that is thread-safe.

    Spark evaluates projections over a ``LocalRelation`` during planning. Threads that plan the same
    expression share its variables and would get wrong results, so those actions run under a lock.
    """
    lock = threading.Lock()

    def run_action(action: Callable[[DataFrame], T], df: DataFrame) -> T:
        plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves().toString()
        with lock if "LocalRelation" in plan_leaves else nullcontext():
            return action(df)

    actions = [partial(run_action, action, df) for action, df in tasks]
    return run_concurrently(tasks[0][1].sparkSession, actions) if tasks else []


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so it can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition stored rows that are costly to process, such as whole files or accounts to score.

    Spark partitions its input by size in bytes, which leaves most cores idle on a small table. The
    shuffle only happens if there are at most half as many partitions as cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores // 2
        else df.repartition(num_cores, key)
    )
