"""Customer recency, frequency and monetary value (RFM) metrics computed from order lines.

All metrics support partial aggregation, so a customer's lines are never collected in one task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    lead,
    lit,
    min_by,
    negative,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from tillwise.functions.columns import filter_not_null
from tillwise.functions.dates import (
    timestamp_ntz_literal,
    month_key,
    whole_days_between,
)
from tillwise.functions.money import from_cents, line_cents, total_revenue
from tillwise.operators.joins import join_to_aggregate
from tillwise.sources.scratch import checkpoint


def recency_days(df: DataFrame, date_column: str) -> Column:
    """Return whole days (at least 1) from ``last_order`` to a day after the max date in ``df``."""
    return whole_days_between("last_order", df.agg(F.max(date_column)).scalar()) + 1


def rfm(lines: DataFrame, as_of: str | date | None = None) -> DataFrame:
    """Compute days since the last order, distinct order count and revenue per customer.

    Recency is relative to ``as_of``, which defaults to 24 hours after the latest date in ``lines``.
    """
    if as_of is None:
        recency = recency_days(lines, "order_date")
    else:
        recency = whole_days_between("last_order", timestamp_ntz_literal(as_of))
    return (
        filter_not_null(lines, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("frequency"),
            total_revenue().alias("monetary"),
        )
        .select("customer_id", recency.alias("recency"), "frequency", "monetary")
    )


def most_frequent_value(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's non-null mode, or null if it has none. Ties go to the smallest value."""
    counts = filter_not_null(df, key).groupBy(key, column).count()
    return counts.groupBy(key).agg(_mode_from_counts(column))


def rfm_with_segment(lines: DataFrame) -> DataFrame:
    """Compute ``rfm`` and each customer's most frequent segment in one scan, without a join.

    Grouping sets aggregate each line once by order and once by segment. Lines with a null
    customer are filtered out last because they may contain the latest order date.
    """
    by_order = ["customer_id", "order_id"]
    by_segment = ["customer_id", "segment"]
    partial_aggregates = (
        lines.withColumn("cents", line_cents())
        .groupingSets([by_order, by_segment], *by_order, "segment")
        .agg(
            count("*").alias("count"),
            F.max("order_date").alias("last_order"),
            when(grouping("order_id") == 1, F.sum("cents")).alias("cents"),
        )
    )
    customers = checkpoint(
        partial_aggregates.groupBy("customer_id").agg(
            F.max("last_order").alias("last_order"),
            count("order_id").alias("frequency"),
            total_revenue("cents").alias("monetary"),
            _mode_from_counts("segment"),
        )
    )
    recency = recency_days(customers, "last_order").alias("recency")
    return filter_not_null(customers, "customer_id").select(
        "customer_id", recency, "frequency", "monetary", "segment"
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and activity for cohorts defined by first order month.

    Lines with a null customer or date are excluded. Months with no activity produce no row.
    """
    valid_lines = filter_not_null(lines, "customer_id", "order_date")
    month = trunc(to_date("order_date"), "month")
    cohorts = valid_lines.groupBy("customer_id").agg(F.min(month).alias("cohort"))
    months_since = (
        12 * (year(month) - year("cohort")) + F.month(month) - F.month("cohort")
    )
    activity = (
        join_to_aggregate(valid_lines, cohorts, ["customer_id"])
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            count_distinct("order_id").alias("orders"),
            total_revenue().alias("revenue"),
        )
    )
    # Every customer is active in their first month, so the maximum is the cohort size.
    # Window partitions stay small, with at most one row per month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        month_key("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "orders",
        "revenue",
    )


def customer_values(lines: DataFrame) -> DataFrame:
    """Compute each customer's most frequent segment and ``monetary`` value in a single scan."""
    return (
        filter_not_null(lines, "customer_id")
        .groupBy("customer_id", "segment")
        .agg(count("*").alias("count"), F.sum(line_cents()).alias("cents"))
        .groupBy("customer_id")
        .agg(_mode_from_counts("segment"), total_revenue("cents").alias("monetary"))
    )


def _mode_from_counts(column: str) -> Column:
    sort_key = when(isnotnull(column), struct(negative("count"), column))
    return min_by(column, sort_key).alias(column)


def rfm_history(lines: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute an ``rfm`` snapshot at midnight on each date, using strictly earlier lines.

    Each line and order is assigned to the first period that includes it, and the periods are then
    aggregated cumulatively. Extra dates add output rows without reprocessing the lines.
    """
    dates = sorted(set(dates))
    date_array = lit(dates)
    day = to_date("order_date")
    period = sum(((day >= boundary).cast("int") for boundary in dates[:-1]), lit(0))
    period_lines = (
        filter_not_null(lines, "customer_id")
        .filter(col("order_date") < timestamp_ntz_literal(dates[-1]))
        .withColumn("period", period)
    )
    sales = period_lines.select(
        "customer_id", "period", "order_date", line_cents().alias("cents")
    )
    orders = period_lines.groupBy("customer_id", "order_id").agg(
        F.min("period").alias("period")
    )
    period_totals = (
        sales.unionByName(orders, allowMissingColumns=True)
        .groupBy("customer_id", "period")
        .agg(
            F.max("order_date").alias("last_order"),
            count("order_id").alias("new_orders"),
            F.sum("cents").alias("cents"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("period")
    next_period = lead("period", 1, len(dates)).over(window)
    snapshots = period_totals.select(
        "customer_id",
        F.max("last_order").over(window).alias("last_order"),
        F.sum("new_orders").over(window).alias("frequency"),
        from_cents(F.sum("cents").over(window)).alias("monetary"),
        F.slice(date_array, col("period") + 1, next_period - col("period")).alias(
            "holds_on"
        ),
    ).withColumn("as_of", explode("holds_on"))
    recency = whole_days_between("last_order", col("as_of").cast("timestamp_ntz"))
    return snapshots.select(
        "as_of", "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def churn_labels(lines: DataFrame, cutoff: str | date) -> DataFrame:
    """Compute pre-cutoff ``rfm``, with ``label`` 1 for customers with no orders since then."""
    before_cutoff = col("order_date") < timestamp_ntz_literal(cutoff)
    retained = (
        lines.filter(~before_cutoff)
        .select("customer_id")
        .distinct()
        .withColumn("label", lit(0))
    )
    customers = rfm(lines.filter(before_cutoff), as_of=cutoff)
    return customers.join(retained, "customer_id", "left").fillna({"label": 1})
