"""Versioned, append-only output directories with atomic commits.

A job writes its Parquet tables to a new subdirectory, ``<number>-<attempt>``, then commits by
writing a marker file. Readers only see committed versions, so a failed or cancelled job has no
visible effect, and replaying a batch under the same number is idempotent. Versions are never
renamed, overwritten or deleted; retention is left to the owner.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.session import apply_concurrently
from tillwise.sources import files

_MARKER = "_COMPLETE"

# Index file of the most recent versions, so a batch does not have to list the full history.
_RECENT = "_RECENT"
RECENT_VERSIONS = 32


@dataclass(frozen=True)
class OutputVersion:
    """The tables and JSON metadata written by a single run or batch."""

    spark: SparkSession = field(repr=False)
    path: str
    number: int
    _schemas: dict[str, StructType] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        """The name of the version's subdirectory."""
        return self.path.rpartition("/")[2]

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back so downstream steps do not recompute it."""
        self._save(name, df, partition_by)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        apply_concurrently(
            [(partial(self._save, name), df) for name, df in tables.items()]
        )

    def has(self, name: str) -> bool:
        """Return whether this version contains the named table or file."""
        return files.exists(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(f"{self.path}/{name}")

    def write_note(self, name: str, document: Any) -> None:
        """Write a small metadata document as ``<name>.json``."""
        files.write_json(self.spark, f"{self.path}/{name}.json", document)

    def read_note(self, name: str) -> Any:
        """Read a metadata document written by ``write_note``."""
        return files.read_json(self.spark, f"{self.path}/{name}.json")

    def _save(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        df.write.parquet(f"{self.path}/{name}", partitionBy=partition_by)
        self._schemas[name] = df.schema


@dataclass(frozen=True)
class OutputFolder:
    """A directory of numbered versions that supports a single writer and concurrent readers."""

    spark: SparkSession = field(repr=False)
    path: str

    def versions(self) -> Iterator[OutputVersion]:
        """Yield committed versions, newest first. Older history is listed lazily."""
        recent_names = self._recent_names()
        yield from (
            version
            for version in map(self._version, recent_names)
            if version.has(_MARKER)
        )
        if len(recent_names) == RECENT_VERSIONS:
            yield from (
                self._version(name)
                for name in self._all_names()
                if name < recent_names[-1]
            )

    def latest(self, having: str | None = None) -> OutputVersion | None:
        """Return the latest committed version, optionally requiring the table ``having``."""
        return next(
            (v for v in self.versions() if having is None or v.has(having)), None
        )

    def is_complete(self, number: int) -> bool:
        """Return whether a version with this number has been committed."""
        return (
            next((v.number for v in self.versions() if v.number <= number), None)
            == number
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        version = self.latest(having=name)
        if version is None:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.path}"
            )
        return version.read(name)

    def read_log(self, name: str) -> DataFrame:
        """Read all rows of an append-only table that every version writes to."""
        paths = [f"{self.path}/{version}/{name}" for version in self._all_names()]
        if not paths:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.path}"
            )
        return self.spark.read.parquet(*paths)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it if the block exits without error.

        If the number is already committed, the write is a replay and never becomes visible.
        """
        if number is None:
            number = next((version.number + 1 for version in self.versions()), 0)
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        yield self._version(name)
        if not self.is_complete(number):
            recent_names = sorted([name, *self._recent_names()], reverse=True)[
                :RECENT_VERSIONS
            ]
            files.overwrite_json(self.spark, f"{self.path}/{_RECENT}", recent_names)
            files.write_json(self.spark, f"{self.path}/{name}/{_MARKER}", {})

    def publish(
        self, tables: Mapping[str, DataFrame], number: int | None = None
    ) -> OutputVersion:
        """Write and commit the tables as one new version."""
        with self.new_version(number) as version:
            version.write_all(tables)
        return version

    def _version(self, name: str) -> OutputVersion:
        return OutputVersion(self.spark, f"{self.path}/{name}", int(name.split("-")[0]))

    def _recent_names(self) -> list[str]:
        """Return the most recent version names, committed or not.

        Falls back to a directory listing if the index file is missing or partially written.
        """
        try:
            return files.read_json(self.spark, f"{self.path}/{_RECENT}")
        except (Py4JJavaError, ValueError):
            return self._all_names()[:RECENT_VERSIONS]

    def _all_names(self) -> list[str]:
        markers = files.paths_matching(
            self.spark, f"{self.path}/{'[0-9]' * 10}-*/{_MARKER}"
        )
        return [marker.split("/")[-2] for marker in markers]
