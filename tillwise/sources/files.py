"""Utilities for paths and small JSON files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def paths_matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the files and directories that match a glob pattern, in descending order."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or ()):
        yield status.getPath().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_local(spark: SparkSession, location: str) -> bool:
    """Return whether the location is on the local file system."""
    return _get_filesystem_and_path(spark, location)[0].getUri().getScheme() == "file"


def delete(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Intended for paths created by this run."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.delete(path, True)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a new JSON file, failing if it already exists."""
    _write_json(spark, location, document, overwrite=False)


def overwrite_json(spark: SparkSession, location: str, document: Any) -> None:
    """Overwrite a JSON file. The write is not atomic, so readers may see a partial file."""
    _write_json(spark, location, document, overwrite=True)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _write_json(
    spark: SparkSession, location: str, document: Any, overwrite: bool
) -> None:
    content = json.dumps(document, indent=2).encode()
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
