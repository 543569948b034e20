"""Parse CSV text (RFC 4180) stored in a column, with one whole file per row.

Spark's CSV readers apply one schema to all files by position. Here each file has its own header,
so records are split into arrays whose fields can be resolved by name. A quote opens a quoted field
only at the start of the field, and backslash is not an escape character. The regexes never
backtrack, so they use linear time and constant stack space for fields of any length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    contains,
    format_string,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    transform,
    try_element_at,
    when,
)

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.parsing import null_if_missing

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_BLANK_LINE = r"[ \t]*+(?:[\r\n]|\z)"

# Matches the next record, skipping any byte-order mark and lines that match the placeholder.
_RECORD_TEMPLATE = rf"\G(?:\A\uFEFF)?+(?:%s)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_RECORD = _RECORD_TEMPLATE % _BLANK_LINE

# Regex matching recurses once per field in the pattern, so wider files skip the fast path.
_MAX_PLAIN_RECORD_FIELDS = 100


def records(text: ColumnOrName, skip_pattern: Column | None = None) -> Column:
    """Split CSV text into records, header first, dropping the byte-order mark and blank lines.

    Lines that match ``skip_pattern`` are also skipped.
    """
    pattern = lit(_RECORD)
    if skip_pattern is not None:
        pattern = format_string(
            _RECORD_TEMPLATE % rf"%s[\r\n]|{_BLANK_LINE}", skip_pattern
        )
    return regexp_extract_all(coalesce(text, lit("")), pattern, 1)


def data_records(text: ColumnOrName, skip_pattern: Column | None = None) -> Column:
    """Return the records after the header. ``skip_pattern`` must not match the header."""
    return F.slice(records(text, skip_pattern), 2, 2**30)


def plain_record_pattern(header: ColumnOrName, patterns: Mapping[str, str]) -> Column:
    """Build a regex for complete, correctly quoted records whose named fields match ``patterns``."""
    pattern_map = map_from_arrays(lit(list(patterns)), lit(list(patterns.values())))
    default_pattern = lit(rf'(?:"{_QUOTED_TEXT}")?+[^,"\r\n]*+')
    parts = transform(
        header,
        lambda name: coalesce(try_element_at(pattern_map, name), default_pattern),
    )
    return when(
        size(header) <= _MAX_PLAIN_RECORD_FIELDS, array_join(parts, ",")
    ).otherwise("(?!)")


def fields(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    has_quote = contains(record, lit('"'))
    return when(has_quote, transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def with_header(files_df: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Add each file's first record as ``header_text`` and its fields as ``header``.

    Null or blank text yields an empty ``header`` array. The rest of the file is not parsed.
    """
    header = when(col("header_text") != "", fields("header_text")).otherwise(array())
    first_record = regexp_extract(text_col, _RECORD, 1)
    return files_df.withColumn("header_text", first_record).withColumn("header", header)


def has_unclosed_quote(record: ColumnOrName) -> Column:
    """Check whether a record ends inside a quoted field, e.g. at the end of a truncated file."""
    is_unclosed = as_column(record).rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')
    return contains(record, lit('"')) & is_unclosed


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    is_unclosed = text.rlike(rf'\A(?:{_FIELD}[,\r])*+"{_QUOTED_TEXT}\z')
    return when(contains(line, lit('"')), is_unclosed).otherwise(starts_in_quotes)


def header_positions(header: ColumnOrName, column_names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if absent."""
    return transform(
        column_names, lambda name: array_position(header, name).cast("int") - 1
    )


def field_at(values: ColumnOrName, index: Column) -> Column:
    """Return the field at ``index``, or null if it is out of bounds or a missing-value token."""
    return null_if_missing(get(values, index))


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(field, quoted_pattern, ""))
    return when(startswith(field, lit('"')), unquoted).otherwise(field)
