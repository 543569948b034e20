"""Persist intermediate results to shared storage so they survive executor failures."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETUP = threading.Lock()
_SEEN_BY_EXECUTORS: set[str] = set()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names.

    A local session that names none gets a temporary folder for the life of the process. On a
    cluster no machine's own disk will do, so there the setting is required, and a path on the
    local file system must prove to be mounted on an executor.
    """
    sc = spark.sparkContext
    with _SETUP:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not _LOCAL_MASTER.fullmatch(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tillwise-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not _LOCAL_MASTER.fullmatch(sc.master) and folder not in _SEEN_BY_EXECUTORS:
            _check_executor_access(spark, folder)
            _SEEN_BY_EXECUTORS.add(folder)
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    # Assign new attribute IDs to avoid ambiguous columns when the result is joined to its input.
    return df.toDF(*df.columns).checkpoint()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the scratch directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        files.delete(spark, folder)


def _check_executor_access(spark: SparkSession, folder: str) -> None:
    if not files.is_local(spark, folder):
        return
    probe_path = f"{folder}/probe-{uuid.uuid4().hex}"
    files.write_json(spark, probe_path, True)
    try:
        spark.read.option("ignoreMissingFiles", False).text(probe_path).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise RuntimeError(
            f"executors cannot read spark.checkpoint.dir, {folder}"
        ) from error
    finally:
        files.delete(spark, probe_path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Shuffle files are not needed after the write, so clean them up to free executor disk space.
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
