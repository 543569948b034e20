"""Validate and parse order files stored one per row, with the full CSV content in ``csv_text``.

Each file is accepted or rejected as a whole. Validation runs within the file's row, so ingestion
needs no shuffle and files are distributed across the cluster like any other rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.functions import csv_text
from tillwise.functions.money import line_revenue
from tillwise.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from tillwise.sources.scratch import checkpoint
from tillwise.sources.tables import ORDER_COLUMNS

UPLOAD_METADATA_COLUMNS = ("upload_id", "file_name", "uploaded_at")
ARRIVAL_ORDER = ("uploaded_at", "upload_id")
STATUS_ACCEPTED = "ok"


class _ColumnParser(NamedTuple):
    """A non-string column's parser, error code and fast-path regex for common valid values."""

    parse: Callable[[Column], Column]
    fault: str
    plain: str


_NON_LEAP_MONTH_DAY_PATTERN = (
    "(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_COLUMN_PARSERS = {
    "order_date": _ColumnParser(
        parse_timestamp, "bad_date", f"20[0-9][0-9]-{_NON_LEAP_MONTH_DAY_PATTERN}"
    ),
    "quantity": _ColumnParser(parse_integer, "bad_quantity", "-?[0-9]{1,18}+"),
    "unit_price": _ColumnParser(parse_decimal, "bad_price", r"[0-9]++\.?[0-9]*+"),
}


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report the missing required columns and the extra columns in each file's header."""
    return _with_header(uploads).select(
        "upload_id",
        size("header").alias("header_fields"),
        array_join(sort_array("missing"), "|").alias("missing"),
        array_join(sort_array("extra"), "|").alias("extra"),
        (size("missing") == 0).alias("accepted"),
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's ``status``, with a ``row_count`` if accepted or a ``reason`` if rejected.

    The first matching status applies: no_file, empty, missing_columns, bad_records, then ok.
    """
    return _select_statuses(_with_validation_status(uploads))


def parse_order_records(uploads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse accepted files into typed records, numbered per file, and recompute ``revenue``.

    Extra columns are kept as strings in the ``extras`` map. With ``keep_empty``, a file that yields
    no records gets one row with a null ``record_no``, and all rows include status and reason.
    """
    return _parse_order_records(_with_validation_status(uploads), keep_empty)


def parse_and_validate_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records and upload statuses, reading and validating each file only once."""
    validated_df = checkpoint(
        _with_validation_status(uploads).drop("suspects", "fault")
    )
    return _parse_order_records(validated_df, keep_empty=False), _select_statuses(
        validated_df
    )


def bad_records(uploads: DataFrame) -> DataFrame:
    """Return invalid records and their first error ``reason``, for files with a complete header."""
    first_error = array_compact(array(_first_record_error(col("text"), col("fields"))))
    records_df = _explode_records(
        _with_validation_status(uploads), "bad_records", posexplode
    )
    return records_df.select(*UPLOAD_METADATA_COLUMNS, "record_no", inline(first_error))


def _select_statuses(validated_df: DataFrame) -> DataFrame:
    row_count = when(
        col("status") == STATUS_ACCEPTED, size(csv_text.data_records("csv_text"))
    )
    return validated_df.select(
        *UPLOAD_METADATA_COLUMNS,
        "status",
        row_count.cast("bigint").alias("row_count"),
        "reason",
    )


def _parse_order_records(validated_df: DataFrame, keep_empty: bool) -> DataFrame:
    columns = {name: _get_required_field(col("fields"), name) for name in ORDER_COLUMNS}
    columns |= {
        name: parser.parse(columns[name]) for name, parser in _COLUMN_PARSERS.items()
    }
    extra_values = transform(
        "kept_at", lambda position: csv_text.field_at("fields", position)
    )
    status_columns = ["status", "reason"] if keep_empty else []
    return (
        _explode_records(
            validated_df,
            STATUS_ACCEPTED,
            posexplode_outer if keep_empty else posexplode,
        )
        .withColumns({**columns, "extras": map_from_arrays("kept", extra_values)})
        .withColumn("revenue", line_revenue())
        .select(
            *UPLOAD_METADATA_COLUMNS,
            *status_columns,
            "record_no",
            *ORDER_COLUMNS,
            "revenue",
            "extras",
        )
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    required_columns = lit(list(ORDER_COLUMNS))
    extra_columns = array_except("header", required_columns)
    passthrough_columns = array_remove(extra_columns, "revenue")
    return csv_text.with_header(uploads).withColumns(
        {
            "missing": array_except(required_columns, "header"),
            "extra": extra_columns,
            "kept": passthrough_columns,
            "kept_at": csv_text.header_positions("header", passthrough_columns),
            "required_at": csv_text.header_positions("header", required_columns),
        }
    )


def _with_validation_status(uploads: DataFrame) -> DataFrame:
    """Add each file's validation ``status`` and rejection ``reason``.

    Most records match a fast-path regex and are accepted without being split. Only the remaining
    records are parsed and validated field by field.
    """
    fast_path_patterns = {
        name: parser.plain for name, parser in _COLUMN_PARSERS.items()
    }
    unmatched_records = csv_text.data_records(
        "csv_text", csv_text.plain_record_pattern("header", fast_path_patterns)
    )
    errors = zip_with(
        "suspects", transform("suspects", csv_text.fields), _first_record_error
    )
    checked_df = (
        _with_header(uploads)
        .withColumn("suspects", when(size("missing") == 0, unmatched_records))
        .withColumn("fault", get(array_compact(errors), 0))
    )

    record_no = array_position(csv_text.data_records("csv_text"), col("fault.record"))
    header_has_unclosed_quote = csv_text.has_unclosed_quote("header_text")
    rejection_rules = [
        (isnull("csv_text"), "no_file", lit("no file was sent")),
        (size("header") == 0, "empty", lit("the file has no header")),
        (
            size("missing") > 0,
            "missing_columns",
            expr("'lacks ' || array_join(missing, ', ')"),
        ),
        (header_has_unclosed_quote, "bad_records", lit("unclosed_quote in the header")),
        (
            isnotnull("fault"),
            "bad_records",
            format_string("%s in record %d", "fault.reason", record_no),
        ),
    ]
    status = coalesce(
        *(when(condition, name) for condition, name, _ in rejection_rules),
        lit(STATUS_ACCEPTED),
    )
    reason = coalesce(
        *(when(condition, message) for condition, _, message in rejection_rules)
    )
    return checked_df.withColumns({"status": status, "reason": reason})


def _explode_records(
    validated_df: DataFrame, status: str, explode_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode files with the given status into rows with ``record_no``, ``text`` and ``fields``."""
    raw_records = when(col("status") == status, csv_text.data_records("csv_text"))
    records_df = validated_df.select(
        "*", explode_fn(raw_records).alias("index", "text")
    )
    return records_df.withColumns(
        {"record_no": expr("bigint(index + 1)"), "fields": csv_text.fields("text")}
    )


def _get_required_field(fields: Column, name: str) -> Column:
    return csv_text.field_at(fields, get("required_at", ORDER_COLUMNS.index(name)))


def _first_record_error(text: Column, fields: Column) -> Column:
    """Return the first error as a ``(reason, bad_value, record)`` struct, or null if valid."""
    null_string = lit(None).cast("string")
    checks = [
        (csv_text.has_unclosed_quote(text), "unclosed_quote", null_string),
        (size(fields) > size("header"), "surplus_fields", null_string),
    ]
    for name, parser in _COLUMN_PARSERS.items():
        raw_value = _get_required_field(fields, name)
        checks.append(
            (
                isnotnull(raw_value) & isnull(parser.parse(raw_value)),
                parser.fault,
                raw_value,
            )
        )
    errors = (
        when(condition, struct(lit(reason), value, text))
        for condition, reason, value in checks
    )
    error_schema = "struct<reason: string, bad_value: string, record: string>"
    return coalesce(*(error.cast(error_schema) for error in errors))
