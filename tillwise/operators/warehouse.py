"""Sales reports computed directly from normalised warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tillwise.functions.columns import filter_not_null
from tillwise.functions.money import line_cents, total_revenue
from tillwise.operators.sales import with_daily_moving_average


def compute_regional_trend(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    part: DataFrame,
) -> DataFrame:
    """Compute daily revenue at retail prices, order count and moving average per customer region.

    Line items are pre-aggregated by order, so the remaining joins process one row per order and
    the order count needs no distinct. A line with no matching part adds no revenue, but its order
    still counts. No join hints are used, so Spark only broadcasts tables that are small enough.
    """
    order_totals = (
        lineitem.join(part, col("l_partkey") == col("p_partkey"), "left")
        .groupBy("l_orderkey")
        .agg(F.sum(line_cents("l_quantity", "p_retailprice")).alias("cents"))
    )
    nation_regions = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    daily_totals = (
        filter_not_null(orders, "o_orderdate")
        .join(order_totals, col("o_orderkey") == col("l_orderkey"))
        .join(customer, col("o_custkey") == col("c_custkey"))
        .join(nation_regions, col("c_nationkey") == col("n_nationkey"))
        .groupBy(
            col("r_name").alias("region"), to_date("o_orderdate").alias("order_day")
        )
        .agg(total_revenue("cents").alias("revenue"), count("*").alias("orders"))
    )
    return with_daily_moving_average(daily_totals, ["region"])
