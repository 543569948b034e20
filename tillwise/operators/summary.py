"""Summary statistics for numeric columns. Null and NaN values are ignored throughout.

Spark's exact ``percentile`` buffers every distinct value of a group in one task's memory. To avoid
this, a first scan builds a quantile sketch and uses its error bound to bracket each target rank
within a bounded number of values. A second scan clamps all values to that bracket. Ranks inside the
bracket are unchanged, and ``percentile`` only buffers the bracket's distinct values, regardless of
group size.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    percentile_approx,
    stddev_samp,
)

from tillwise.functions.columns import aggregate_rows, filter_not_null
from tillwise.functions.numbers import nan_to_null
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.profiling import numeric_columns
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 6

# The sketch's relative rank error is at most 1 / accuracy. Brackets extend three times that on each
# side, which covers both values adjacent to the target rank in all but the smallest groups.
SKETCH_ACCURACY = 10_000
_MARGIN = 3 / SKETCH_ACCURACY
_SMALLEST_BRACKETED_GROUP = 2 * SKETCH_ACCURACY

# A bracket that may exceed this many values is split into bins and narrowed by an additional scan.
MOST_BRACKETED_VALUES = 200_000
_CELLS = 1_000


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group and ``column_name``.

    Exact quartiles use linear interpolation. With ``exact=False`` they are approximated from the
    sketch in a single scan. All numeric columns are described by default.
    """
    keys = [*by, "column_name"]
    values = _unpivot(df, columns or numeric_columns(df.drop(*by)), by)
    basic_stats = [
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    aggregate_fn = (
        _aggregate_with_exact_quantiles if exact else _aggregate_with_approx_quantiles
    )
    summary = aggregate_fn(values, keys, QUARTILES, basic_stats)
    return summary.select(
        *keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if the column has no values."""
    if not columns:
        return {}
    summary = _aggregate_with_exact_quantiles(
        _unpivot(df, columns), ["column_name"], {"median": 0.5}
    )
    median_by_column = dict(summary.select("column_name", "median").collect())
    return {name: median_by_column[name] for name in columns}


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``mean`` of each column."""
    means = df.agg(*(avg(_as_double(name)).alias(name) for name in columns))
    return means.unpivot([], None, "column_name", "mean")


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, including empty bins.

    Only the last bin includes its upper edge. If all values are equal, the bins span a range of
    width 1. If there are no values, the result is empty.
    """
    values = df.select(_as_double(column).alias("value"))
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, frequency bigint"
        return create_small_dataframe(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + (high - low) * step / bins for step in range(bins)] + [high]
    value = col("value")
    row_specs = []
    for bin_number, (lower, upper) in enumerate(zip(edges, edges[1:]), start=1):
        in_bin = (value >= lower) & (
            value <= upper if bin_number == bins else value < upper
        )
        bounds = {"bin": bin_number, "lower_edge": lower, "upper_edge": upper}
        row_specs.append({**bounds, "frequency": count_if(in_bin)})
    return aggregate_rows(values, row_specs)


def bin_scatter_points(
    df: DataFrame, bin_widths: Mapping[str, float], *measures: Column
) -> DataFrame:
    """Bin rows into a grid and count the ``points`` per cell, keeping a scatter plot small.

    ``bin_widths`` maps each axis to its bin width, and cells are identified by their lower edges.
    Rows with a missing coordinate are dropped.
    """
    edges = [
        (floor(col(axis) / width) * width).alias(axis)
        for axis, width in bin_widths.items()
    ]
    valid_points = df.dropna(subset=list(bin_widths))
    return valid_points.groupBy(*edges).agg(count("*").alias("points"), *measures)


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most 1,000 partitions or four per core, whichever is greater.

    ``percentile_approx`` does not expose its sketch, so one task must merge all of a group's
    partial sketches. Their number should scale with cluster size rather than input size.
    """
    return df.coalesce(max(1_000, 4 * df.sparkSession.sparkContext.defaultParallelism))


def _as_double(name: str) -> Column:
    return nan_to_null(name).cast("double")


def _unpivot(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: grouping keys, ``column_name`` and ``value``."""
    wide_df = filter_not_null(df, *by).select(
        *by, *(_as_double(name).alias(name) for name in columns)
    )
    if not by:
        # An all-null row ensures empty input still reports every column, without affecting stats.
        nulls = [lit(None).cast("double")] * len(columns)
        wide_df = wide_df.union(df.sparkSession.range(0, 1, 1, 1).select(*nulls))
    return wide_df.unpivot(list(by), None, "column_name", "value")


def _aggregate_with_approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    others: Sequence[Column] = (),
) -> DataFrame:
    estimates = percentile_approx("value", list(fractions.values()), SKETCH_ACCURACY)
    quantiles = [estimates[index].alias(name) for index, name in enumerate(fractions)]
    grouped = limit_sketch_partitions(values).groupBy(*keys)
    return grouped.agg(count("value").alias("n"), *others, *quantiles)


def _aggregate_with_exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    others: Sequence[Column] = (),
) -> DataFrame:
    bracket_fractions = {}
    for name, fraction in fractions.items():
        bracket_fractions |= {
            f"{name}_from": fraction - _MARGIN,
            f"{name}_to": fraction + _MARGIN,
        }
    brackets = checkpoint(
        _aggregate_with_approx_quantiles(values, keys, bracket_fractions)
    )
    max_group_size = brackets.agg(F.max("n")).first()[0] or 0
    max_bracket_size = max_group_size * 2 * (_MARGIN + 1 / SKETCH_ACCURACY)
    while max_bracket_size > MOST_BRACKETED_VALUES:
        brackets = checkpoint(_narrow_brackets(values, brackets, keys, fractions))
        max_bracket_size *= 8 / _CELLS
    grouped = values.join(broadcast_if_small(brackets), keys).groupBy(*keys)
    quantiles = (
        _bracketed_quantile(name, fraction) for name, fraction in fractions.items()
    )
    return grouped.agg(count("value").alias("n"), *others, *quantiles)


def _bracketed_quantile(name: str, fraction: float) -> Column:
    """Compute the exact quantile, using counts on each side to verify its rank is in the bracket."""
    is_bracketed = f"n >= {_SMALLEST_BRACKETED_GROUP}"
    is_below = f"{is_bracketed} AND value < {name}_from"
    is_above = f"{is_bracketed} AND value > {name}_to"
    clamped = f"CASE WHEN {is_below} THEN {name}_from WHEN {is_above} THEN {name}_to ELSE value END"
    rank = f"{fraction}D * (count(value) - 1)"
    return expr(f"""CASE
        WHEN count(value) = 0 THEN NULL
        WHEN count_if({is_below}) <= {rank} AND {rank} <= count(value) - 1 - count_if({is_above})
        THEN percentile({clamped}, {fraction}D)
        ELSE raise_error('{name} lies outside its bracket; did the input change between scans?')
    END""").alias(name)


def _narrow_brackets(
    values: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Split each bracket into equal-frequency bins and keep those within two bins of its rank."""
    bin_fractions = lit(np.linspace(0, 1, _CELLS + 1))
    agg_exprs, bound_exprs = [], []
    for name, fraction in fractions.items():
        value_in_bracket = expr(
            f"if(value > {name}_from AND value < {name}_to, value, NULL)"
        )
        agg_exprs += [
            expr(f"count_if(value <= {name}_from) AS {name}_below"),
            count(value_in_bracket).alias(f"{name}_inside"),
            percentile_approx(value_in_bracket, bin_fractions, SKETCH_ACCURACY).alias(
                f"{name}_cuts"
            ),
        ]
        rank = f"{fraction}D * (n - 1)"
        bins_per_row = f"try_divide({_CELLS}, {name}_inside)"
        lower_index = f"least(floor((floor({rank}) - {name}_below) * {bins_per_row}) - 2, {_CELLS})"
        upper_index = (
            f"greatest(ceil((ceil({rank}) + 1 - {name}_below) * {bins_per_row}) + 2, 0)"
        )
        bound_exprs += [
            f"coalesce(get({name}_cuts, try_cast({lower_index} AS int)), {name}_from) AS {name}_from",
            f"coalesce(get({name}_cuts, try_cast({upper_index} AS int)), {name}_to) AS {name}_to",
        ]
    joined = limit_sketch_partitions(values).join(broadcast_if_small(brackets), keys)
    return (
        joined.groupBy(*brackets.columns)
        .agg(*agg_exprs)
        .selectExpr(*keys, "n", *bound_exprs)
    )
