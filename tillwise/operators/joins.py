"""Helpers for unions, broadcasts and joining group aggregates back to their source rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    try_divide,
)

BROADCAST_BYTES = 64 * 1024**2


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is within the limit.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle a large table
    to join a few result rows. A DataFrame over the limit gets no hint and uses a shuffle join,
    where adaptive query execution (AQE) splits skewed partitions.
    """
    size_bytes = checkpointed_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return (
        broadcast(checkpointed_df)
        if (size_bytes or 0) <= BROADCAST_BYTES
        else checkpointed_df
    )


def join_to_aggregate(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys`` while allowing AQE skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle. Wrapping the aggregate
    in a struct hides its existing partitioning, which forces a cheap extra shuffle of that side.
    """
    summary_struct = col("_summary")
    join_conditions = [col(key) == summary_struct[key] for key in keys]
    joined_df = df.join(
        summary.select(struct("*").alias("_summary")), join_conditions, how
    )
    aggregates = (
        summary_struct[name].alias(name) for name in summary.columns if name not in keys
    )
    return joined_df.select(*df.columns, *aggregates)


def with_share(totals: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: the value divided by its group total, or null if the total is 0.

    Group totals are aggregated and joined back, so no group has to fit in a single task. Group
    keys must not be null.
    """
    group_totals = totals.groupBy(*by).agg(F.sum(value).alias("_whole"))
    if not by:
        return totals.withColumn("share", try_divide(value, group_totals.scalar()))
    joined_df = join_to_aggregate(totals, group_totals, by)
    return joined_df.select(*totals.columns, try_divide(value, "_whole").alias("share"))
