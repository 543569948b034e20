"""Approximate distinct counts from mergeable HyperLogLog sketches, for when exact is too costly.

Only sketches are shuffled, never raw ids. The relative standard error is 0.8%, and counts up to
about a thousand are nearly exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwise.functions.columns import ColumnOrName, filter_not_null
from tillwise.functions.dates import month_key
from tillwise.functions.money import from_cents, line_cents
from tillwise.functions.numbers import ratio_or_zero
from tillwise.operators.sales import (
    HIERARCHY,
    filter_complete_hierarchy,
    roll_up_hierarchy,
)

LOG2_REGISTERS = 14
PARTITIONS_PER_BUNDLE = 1_000


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG2_REGISTERS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Unioning the sketch with itself
    removes that dependency, so the estimate is deterministic for a given set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def aggregate_with_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sum_exprs: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Sum ``sum_exprs`` and sketch ``distinct_cols`` per group. Both are keyed by output name.

    Uses two-stage aggregation, merging sketches within bundles of input partitions first. This
    preserves scan parallelism without one task having to merge a sketch from every partition.
    """
    bundle_id = floor(spark_partition_id() / PARTITIONS_PER_BUNDLE)
    partial_aggregates = (
        df.withColumn("_bundle", bundle_id)
        .groupBy(*keys, "_bundle")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
            *(
                distinct_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    return partial_aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        *(hll_union_agg(name).alias(name) for name in distinct_cols),
    )


def estimate_segment_customers(lines: DataFrame) -> DataFrame:
    """Roll up exact line counts and estimated distinct customers by region, segment and category."""
    leaf_aggregates = aggregate_with_sketches(
        filter_complete_hierarchy(lines),
        HIERARCHY,
        {"lines": lit(1)},
        {"customers": "customer_id"},
    )
    return roll_up_hierarchy(
        leaf_aggregates,
        F.sum("lines").alias("line_count"),
        estimate_distinct_count(hll_union_agg("customers")).alias("unique_customers"),
    )


def build_monthly_summaries(lines: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per month with revenue in cents and order and customer sketches."""
    dated_lines = filter_not_null(lines, "order_date").withColumn(
        "month_key", month_key("order_date")
    )
    distinct_cols = {"orders": "order_id", "customers": "customer_id"}
    return aggregate_with_sketches(
        dated_lines, ["month_key"], {"cents": line_cents()}, distinct_cols
    )


def estimate_range_kpis(
    summaries: DataFrame, from_month: str, to_month: str
) -> DataFrame:
    """Estimate KPIs for an inclusive range of ``yyyy-MM`` months."""
    merged = summaries.filter(col("month_key").between(from_month, to_month)).agg(
        *(expr.alias(name) for name, expr in _merge_aggregates().items())
    )
    return _select_kpis(merged, lit(from_month), lit(to_month))


def estimate_all_range_kpis(summaries: DataFrame) -> DataFrame:
    """Estimate KPIs for every range that starts and ends in a month with sales.

    Each month is paired with every start month at or before it, then merged in a cumulative window
    per start month. The cost depends on the number of months, not the number of order lines.
    """
    start_months = collect_list("month_key").over(Window.orderBy("month_key"))
    month_pairs = summaries.withColumn("starts", start_months).withColumn(
        "start", explode("starts")
    )
    cumulative_window = Window.partitionBy("start").orderBy("month_key")
    merged = month_pairs.withColumns(
        {
            name: expr.over(cumulative_window)
            for name, expr in _merge_aggregates().items()
        }
    )
    return _select_kpis(merged, col("start"), col("month_key"))


def _merge_aggregates() -> dict[str, Column]:
    return {
        "cents": F.sum("cents"),
        "orders": hll_union_agg("orders"),
        "customers": hll_union_agg("customers"),
    }


def _select_kpis(merged: DataFrame, from_month: Column, to_month: Column) -> DataFrame:
    return merged.select(
        from_month.alias("from_month"),
        to_month.alias("to_month"),
        from_cents("cents").alias("revenue"),
        estimate_distinct_count("orders").alias("orders"),
        estimate_distinct_count("customers").alias("customers"),
    ).withColumn("avg_order_value", ratio_or_zero("revenue", "orders"))
