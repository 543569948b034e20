"""Read and write CSV files and directories of any size.

Files are parsed by the same rules as uploads, except that timestamps may have fractional seconds.
Each file in a directory is mapped to columns by its own header, and blank files are skipped.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tillwise.functions import csv_text, parsing
from tillwise.functions.columns import MissingColumnsError, as_column
from tillwise.functions.money import line_revenue
from tillwise.functions.numbers import nan_to_null
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ordering import with_global_row_number
from tillwise.sources import files
from tillwise.sources.csv_records import read_records
from tillwise.sources.scratch import checkpoint, materialize, working_tables
from tillwise.sources.tables import ORDER_COLUMNS
from tillwise.sources.uploads import STATUS_ACCEPTED

logger = logging.getLogger(__name__)

# Sort key column that orders records by file name, then by position within the file.
FILE_ORDER = "_file_order"

_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "integer": parsing.parse_integer,
    "float": parsing.parse_decimal,
    "boolean": lambda text: text.try_cast("boolean"),
    "timestamp": partial(parsing.parse_timestamp, precise=True),
}
_ORDER_TYPES = {"order_date": "timestamp", "quantity": "integer", "unit_price": "float"}
_CANONICAL_ORDER_COLUMNS = (*ORDER_COLUMNS, "revenue")


class MalformedCsvError(ValueError):
    """The files cannot be read as CSV with a header."""


class ExportValidationResult(NamedTuple):
    """An order export's upload-style ``status``, with ``lines`` if valid or a ``reason`` if not."""

    status: str
    reason: str | None = None
    lines: DataFrame | None = None


class LoadResult(NamedTuple):
    """An order dataset, its source (file or fallback) and the reason for any fallback."""

    lines: DataFrame
    source: str
    reason: str | None = None


@dataclass(frozen=True)
class _ParsedCsv:
    """Records split into fields, plus the column names from all headers in first-seen order."""

    rows: DataFrame
    names: list[str]

    def text(self, name: str) -> Column:
        return col(f"field_{self.names.index(name)}")

    def typed(
        self, types: Mapping[str, str], reserved_names: Sequence[str]
    ) -> DataFrame:
        """Return named, typed columns and ``FILE_ORDER``. Malformed records raise at action time."""
        values = [
            (
                coalesce(value, _raise_on_error(self._complaint(name)))
                if name in types
                else value
            )
            for name, value in zip(self.names, self._values(types))
        ]
        validated_df = self.rows.filter(isnull(_raise_on_error(_extra_field_message())))
        return self.named(validated_df.select(*values, FILE_ORDER), reserved_names)

    def judged(self, types: Mapping[str, str]) -> DataFrame:
        """Return parsed columns by position, ``FILE_ORDER`` and any validation error as ``fault``."""
        aliases = {name: f"value_{i}" for i, name in enumerate(self.names)}
        parsed_df = self.rows.withColumns(
            dict(zip(aliases.values(), self._values(types)))
        )
        parse_errors = (
            when(isnull(aliases[name]), self._complaint(name)) for name in types
        )
        error_message = coalesce(_extra_field_message(), *parse_errors).alias("fault")
        return parsed_df.select(*aliases.values(), FILE_ORDER, error_message)

    def named(self, df: DataFrame, reserved_names: Sequence[str]) -> DataFrame:
        """Rename the columns before ``FILE_ORDER`` to their header names.

        Spark is case-insensitive, so colliding names get a suffix unless in ``reserved_names``.
        """
        used_names = {"", FILE_ORDER, *map(str.lower, reserved_names)}
        aliases = []
        for name in self.names:
            alias = name
            while name not in reserved_names and alias.lower() in used_names:
                alias += "_"
            used_names.add(alias.lower())
            aliases.append(alias)
        return df.toDF(*aliases, FILE_ORDER)

    def _values(self, types: Mapping[str, str]) -> list[Column]:
        return [
            _PARSERS.get(types.get(name), as_column)(self.text(name))
            for name in self.names
        ]

    def _complaint(self, name: str) -> Column:
        return concat(lit(f"unreadable {name}: "), self.text(name))


def scan_csv(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str] = (),
    with_order: bool = False,
) -> DataFrame:
    """Read any CSV with a header, inferring the schema from all rows.

    ``with_order`` adds the column ``FILE_ORDER``.
    """
    parsed_csv = _read_fields(spark, path, date_columns)
    if parsed_csv is None:
        raise MalformedCsvError(f"{path} is empty")
    inferred_types = parsed_csv.rows.agg(
        *(_infer_type(parsed_csv.text(name)) for name in parsed_csv.names)
    )
    types = dict(zip(parsed_csv.names, inferred_types.first())) | dict.fromkeys(
        date_columns, "timestamp"
    )
    typed_df = parsed_csv.typed(types, date_columns)
    return typed_df if with_order else typed_df.drop(FILE_ORDER)


def load_orders(
    spark: SparkSession, path: str, extra_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read an order export by header name and recompute its ``revenue``.

    Missing order columns raise immediately; malformed records raise when an action reads them.
    Extra columns are kept as strings unless ``extra_types`` maps them to integer, float, boolean
    or timestamp.
    """
    parsed_csv = _read_fields(spark, path, ORDER_COLUMNS)
    if parsed_csv is None:
        raise MissingColumnsError(ORDER_COLUMNS)
    typed_df = parsed_csv.typed(
        {**(extra_types or {}), **_ORDER_TYPES}, _CANONICAL_ORDER_COLUMNS
    )
    return typed_df.withColumn("revenue", line_revenue()).drop(FILE_ORDER)


def validate_orders(spark: SparkSession, path: str) -> ExportValidationResult:
    """Validate every record of an order export. If valid, return its lines with ``FILE_ORDER``.

    The lines are materialized during validation so downstream steps do not parse them again.
    """
    if not any(files.paths_matching(spark, path)):
        return ExportValidationResult("no_file", "the file does not exist")
    with working_tables(spark, "csv-lines") as materialize_fn:
        try:
            parsed_csv = _read_fields(spark, path, ORDER_COLUMNS, materialize_fn)
        except MissingColumnsError as error:
            return ExportValidationResult("missing_columns", str(error))
        except MalformedCsvError as error:
            return ExportValidationResult("bad_records", str(error))
        if parsed_csv is None:
            return ExportValidationResult(
                "empty", str(MissingColumnsError(ORDER_COLUMNS))
            )
        validated_df = materialize(parsed_csv.judged(_ORDER_TYPES), "csv-orders")
    if (
        error_message := validated_df.filter("fault IS NOT NULL")
        .agg(F.min("fault"))
        .first()[0]
    ):
        return ExportValidationResult("bad_records", error_message)
    lines = parsed_csv.named(validated_df.drop("fault"), _CANONICAL_ORDER_COLUMNS)
    return ExportValidationResult(
        STATUS_ACCEPTED, lines=lines.withColumn("revenue", line_revenue())
    )


def load_or_fallback(
    spark: SparkSession, path: str, fallback_df: DataFrame
) -> LoadResult:
    """Load the order export if it exists and is fully valid; otherwise use ``fallback_df``."""
    validation = validate_orders(spark, path)
    if validation.status == STATUS_ACCEPTED:
        return LoadResult(validation.lines.drop(FILE_ORDER), "file")
    logger.warning(
        "using the fallback dataset instead of %s: %s", path, validation.reason
    )
    return LoadResult(
        fallback_df.withColumn("revenue", line_revenue()), "fallback", validation.reason
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV directory that round-trips through this module, with missing values as NA."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    df.withColumns({name: nan_to_null(name) for name in float_columns}).write.options(
        header=True,
        escape='"',
        nullValue="NA",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def _read_fields(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> _ParsedCsv | None:
    """Align fields by joining records to their file's header. Return None if no file has one."""
    try:
        records = read_records(spark, path, materialize_fn)
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise MalformedCsvError(f"a file in {path} cannot be read") from error
    header = csv_text.fields("text").alias("header")
    headers = checkpoint(
        records.headers.select("file", col("place").alias("start"), header)
    )
    header_columns = headers.select(
        "file", posexplode("header").alias("position", "name")
    )
    column_stats = header_columns.groupBy("name").agg(
        F.min(struct("file", "position")), count_distinct("file")
    )
    file_counts = {
        name: n for name, _, n in sorted(column_stats.collect(), key=lambda row: row[1])
    }
    if not file_counts:
        return None
    num_files = headers.count()
    if missing_columns := [
        name for name in required_columns if file_counts.get(name) != num_files
    ]:
        raise MissingColumnsError(missing_columns)
    if records.cut_off_file:
        raise MalformedCsvError(f"unclosed quote in {records.cut_off_file}")

    column_names = list(file_counts)
    positions = csv_text.header_positions("header", lit(column_names)).alias("at")
    layouts = headers.select("file", "start", size("header").alias("width"), positions)
    # Use a numeric file ID because long file names are costly to store, shuffle and compare.
    layouts = with_global_row_number(layouts, ["file"], "file_no")
    data_rows = records.rows.join(broadcast_if_small(layouts), "file").filter(
        "place > start"
    )
    # The explode stops Spark from re-splitting a record for every filter on its fields.
    split_df = data_rows.withColumn("fields", explode(array(csv_text.fields("text"))))
    # One expression per field would make the generated code exceed the JVM method size limit.
    aligned_df = split_df.select(
        transform("at", lambda position: csv_text.field_at("fields", position)).alias(
            "values"
        ),
        get("fields", "width").alias("surplus"),
        struct("file_no", "place.*").alias(FILE_ORDER),
    )
    values = (get("values", i).alias(f"field_{i}") for i in range(len(column_names)))
    return _ParsedCsv(aligned_df.select(*values, "surplus", FILE_ORDER), column_names)


def _infer_type(text: Column) -> Column:
    """Build an aggregate that infers a column's type. Integers that overflow 64 bits stay text."""
    inferred_type = parsing.inferred_type(text)
    has_overflow = count(parsing.parse_integer(text)) < count(text)
    return when((inferred_type == "integer") & has_overflow, "text").otherwise(
        inferred_type
    )


def _extra_field_message() -> Column:
    return concat(lit("surplus field: "), "surplus")


def _raise_on_error(error_message: Column) -> Column:
    """Build an expression that raises if ``error_message`` is non-null and is null otherwise."""
    return when(isnotnull(error_message), raise_error(error_message))
