"""String expressions. Whitespace means any Unicode whitespace, including non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    regexp_substr,
    rlike,
    when,
)

from tillwise.functions.columns import ColumnOrName


def first_word(text: ColumnOrName) -> Column:
    """Return the first word, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def has_word(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return rlike(text, lit(r"(?U)\S"))


def strip_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def option_label(name: ColumnOrName, identifier: ColumnOrName) -> Column:
    """Build a drop-down label such as ``Desk Oak (P001)``."""
    return concat(name, lit(" ("), identifier, lit(")"))


def format_id(number: ColumnOrName, prefix: str, width: int = 1) -> Column:
    """Format an ID such as ``CUST_0007``, zero-padding the number to ``width`` without truncating."""
    formatted_id = concat(lit(prefix), format_string(f"%0{width}d", number))
    return when(isnotnull(number), formatted_id)
