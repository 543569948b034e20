"""Purchase reports. Customers are identified by name; duplicate rows and returns are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    isnotnull,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from tillwise.functions.columns import filter_not_null
from tillwise.functions.dates import month_key
from tillwise.functions.money import format_money, line_revenue
from tillwise.functions.numbers import sum_or_zero
from tillwise.functions.text import format_id
from tillwise.operators.joins import with_share
from tillwise.operators.ordering import with_global_row_number, get_top_n

# Placeholder month key for purchases with a null date ("not a time").
UNDATED_MONTH = "NaT"
TOP_CUSTOMERS = 5


def sum_amount_by(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``amount`` per group, defaulting to 0 if all amounts are null. Null keys are dropped."""
    amount = sum_or_zero(line_revenue())
    return filter_not_null(purchases, *keys).groupBy(*keys).agg(amount.alias("amount"))


def rank_customers(purchases: DataFrame) -> DataFrame:
    """Rank all customers by total amount, storing the rank in ``place``."""
    return with_global_row_number(
        sum_amount_by(purchases, ["customer_name"]), _customer_sort_order(), "place"
    )


def top_customers(purchases: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``n`` customers by total amount."""
    return get_top_n(
        sum_amount_by(purchases, ["customer_name"]), _customer_sort_order(), n
    )


def _customer_sort_order() -> list[Column | str]:
    return [desc("amount"), "customer_name"]


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Sum the amount per month. Null dates get their own row so that the totals reconcile."""
    month = coalesce(month_key("purchase_date"), lit(UNDATED_MONTH))
    return sum_amount_by(purchases.withColumn("month_key", month), ["month_key"])


def product_shares(purchases: DataFrame) -> DataFrame:
    """Return each product's amount and its ``share`` of the total across products."""
    return with_share(sum_amount_by(purchases, ["product"]), "amount")


def monthly_product_shares(purchases: DataFrame) -> DataFrame:
    """Return the amount, share of monthly sales and ``top_customer`` per month and product."""
    keys = ("month_key", "product")
    customer_totals = (
        filter_not_null(purchases, "purchase_date", "product")
        .withColumn("month_key", month_key("purchase_date"))
        .groupBy(*keys, "customer_name")
        .agg(sum_or_zero(line_revenue()).alias("amount"))
    )
    sort_key = when(
        isnotnull("customer_name"), struct(negative("amount"), "customer_name")
    )
    product_totals = customer_totals.groupBy(*keys).agg(
        F.sum("amount").alias("amount"),
        min_by("customer_name", sort_key).alias("top_customer"),
    )
    shares = with_share(product_totals, "amount", by=["month_key"])
    return shares.select(*keys, "amount", "share", "top_customer")


def purchase_points(purchases: DataFrame) -> DataFrame:
    """Return one data point per purchase for the purchase pattern chart."""
    amount = line_revenue().alias("amount")
    return purchases.select("purchase_date", amount, "customer_name", "product")


def format_statement_labels(purchases: DataFrame) -> DataFrame:
    """Return the formatted customer code and total amount for each customer id."""
    return sum_amount_by(purchases, ["customer_id"]).select(
        "customer_id",
        format_id("customer_id", "CUST_", 4).alias("customer_code"),
        "amount",
        format_money("amount").alias("amount_text"),
    )
