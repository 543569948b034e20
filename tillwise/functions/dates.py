"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    to_date,
    trunc,
    unix_date,
)

from tillwise.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_EPOCH = "1970-01-01"


def timestamp_ntz_literal(value: str | date) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its day."""
    return to_date(timestamp).cast("timestamp_ntz")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(trunc(to_date(timestamp), "month"), "yyyy-MM")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp, interpreted as UTC, to Unix epoch seconds, rounding down."""
    seconds_of_day = (as_column(timestamp) - day_start(timestamp)).cast("bigint")
    return (
        unix_date(to_date(timestamp)).cast("bigint") * SECONDS_PER_DAY + seconds_of_day
    )


def epoch_seconds_to_day(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp truncated to the start of the UTC day."""
    days = floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(days).cast("timestamp_ntz")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    By contrast, ``datediff`` counts date boundaries and ``timestamp_diff`` truncates toward zero.
    """
    elapsed = as_column(end) - as_column(start)
    return unix_date(to_date(timestamp_ntz_literal(_EPOCH) + elapsed)).cast("bigint")
