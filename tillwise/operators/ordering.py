"""Row numbers, running totals and moving averages for groups too large for a single task.

A standard window processes each group in one task. These operators instead range-partition the
data into slices, process the slices in parallel, and combine them using one summary row per slice.
This handles skew: a group with a third of the rows spans a third of the slices.

Sort keys must be unique within each group, and group keys must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.sources.scratch import checkpoint

SLICE = "_slice"
TRAILING_BLOCK_ROWS = 100_000
_SERIAL = "_serial"
_SERIAL_BITS = 33


def get_top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Each task keeps only its local top ``n`` rows per group before the shuffle.
    """
    if not by:
        df = df.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort all rows and add consecutive row numbers starting at 1. The result remains sorted.

    ``monotonically_increasing_id`` stores the partition ID in the upper bits and a 0-based row
    index in the lower bits, so only the partition sizes are needed to make the IDs consecutive.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(_SERIAL, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({_SERIAL}, {_SERIAL_BITS}))"
    sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(map(str, offsets))})[{partition_id}]")
    return sorted_df.withColumn(name, offset + col(_SERIAL) % 2**_SERIAL_BITS).drop(
        _SERIAL
    )


def with_group_row_number(
    df: DataFrame, group: str, order: str, name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, without requiring a group to fit in one task."""
    numbered_df = with_global_row_number(df, [group, order], name)
    offsets = numbered_df.groupBy(group).agg((F.min(name) - 1).alias("_before"))
    group_row_number = (col(name) - col("_before")).cast("int").alias(name)
    return numbered_df.join(offsets, group).select(*df.columns, group_row_number)


def with_moving_average(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    value: str,
    window_size: int,
    name: str,
) -> DataFrame:
    """Add the mean of ``value`` over the current row and up to ``window_size - 1`` preceding rows.

    Rows are processed in blocks. The last rows of each block are replicated into the next so that
    windows can span block boundaries.
    """
    block_size = max(TRAILING_BLOCK_ROWS, window_size)
    source_block = expr(f"_row div {block_size}")
    last_block = expr(f"(_row + {window_size - 1}) div {block_size}")
    window = (
        Window.partitionBy("_block").orderBy("_row").rowsBetween(1 - window_size, 0)
    )
    return (
        with_global_row_number(df, order, "_row")
        .withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumn(name, avg(value).over(window))
        .filter(col("_block") == source_block)
        .drop("_row", "_block")
    )


def assign_range_slices(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition rows into roughly equal slices and add the partition ID as ``SLICE``.

    Spark picks range boundaries by sampling, so the result is checkpointed to keep them stable
    across downstream steps.
    """
    partitioned_df = df.repartitionByRange(*by, *order)
    return checkpoint(partitioned_df.withColumn(SLICE, spark_partition_id()))


def with_running_totals(
    sliced_df: DataFrame,
    order: str,
    count_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group running totals of non-null count columns, in ascending ``order``.

    For each count column, add ``running_<count>`` up to and including the current row, the group's
    ``total_<count>``, and ``next_<count>`` from the next row, if any. Spark prunes unused outputs.

    ``sliced_df`` must have a ``SLICE`` column that is non-decreasing in the sort order, as produced
    by ``assign_range_slices``.
    """
    cross_slice = _cross_slice_window(by)
    within_slice = _within_slice_window(by, [order])
    aggregates = []
    summary_exprs = []
    output_exprs = {}
    for name in count_columns:
        running_col = f"running_{name}"
        next_col = f"next_{name}"
        aggregates += [
            F.sum(name).alias(name),
            min_by(name, order).alias(f"first_{name}"),
        ]
        summary_exprs += [
            coalesce(
                F.sum(name).over(_cumulative_frame(cross_slice, -1)), lit(0)
            ).alias(running_col),
            F.sum(name)
            .over(_cumulative_frame(cross_slice, Window.unboundedFollowing))
            .alias(f"total_{name}"),
            lead(f"first_{name}").over(cross_slice).alias(next_col),
        ]
        output_exprs[running_col] = col(running_col) + F.sum(name).over(
            _cumulative_frame(within_slice, 0)
        )
        output_exprs[next_col] = coalesce(lead(name).over(within_slice), next_col)
    summaries = sliced_df.groupBy(*by, SLICE).agg(*aggregates)
    return _join_slice_summaries(sliced_df, summaries, by, summary_exprs).withColumns(
        output_exprs
    )


def with_running_max(
    sliced_df: DataFrame, order: Sequence[ColumnOrName], value: Column, name: str
) -> DataFrame:
    """Add the inclusive running maximum of ``value`` to a sliced DataFrame, ignoring nulls."""
    summaries = sliced_df.groupBy(SLICE).agg(F.max(value).alias(name))
    preceding_max = F.max(name).over(_cumulative_frame(_cross_slice_window(()), -1))
    local_max = F.max(value).over(_cumulative_frame(_within_slice_window((), order), 0))
    joined_df = _join_slice_summaries(
        sliced_df, summaries, (), [preceding_max.alias(name)]
    )
    return joined_df.withColumn(name, greatest(name, local_max))


def _within_slice_window(
    by: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return Window.partitionBy(*by, SLICE).orderBy(*order)


def _cross_slice_window(by: Sequence[str]) -> WindowSpec:
    """Return a window across slices. Use it only on per-slice summaries, never on the full data."""
    return Window.partitionBy(*by).orderBy(SLICE)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _join_slice_summaries(
    sliced_df: DataFrame,
    summaries: DataFrame,
    by: Sequence[str],
    summary_exprs: Sequence[Column],
) -> DataFrame:
    return sliced_df.join(summaries.select(*by, SLICE, *summary_exprs), [*by, SLICE])
