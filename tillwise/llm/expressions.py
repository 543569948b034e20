"""Column expressions over arrays of half-open spans (structs of ``start`` and ``end``)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    get,
    lit,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, so lambdas do not recompute or copy it per element."""
    return transform(array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(
            sorted_spans, lambda s, i: has_gap(get(sorted_spans, i - 1), s)
        )
        last_spans = F.filter(
            sorted_spans, lambda s, i: has_gap(s, get(sorted_spans, i + 1))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(spans, merge)


def gaps_between(spans: Column, size: Column) -> Column:
    """Return the non-empty gaps in ``[0, size)``. ``spans`` must be sorted and disjoint."""
    gaps = zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], size), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, s: acc + (s["end"] - s["start"]))
