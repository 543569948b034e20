"""Synthetic data generators for demos and tests.

Rows are generated in parallel from their row numbers, so output is deterministic for a given seed
at any scale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, when

from tillwise.functions.draws import (
    SEED,
    keyed_choice,
    keyed_integer,
    keyed_normal,
    keyed_uniform,
)
from tillwise.functions.money import round_cents
from tillwise.functions.numbers import clip, indicator
from tillwise.functions.text import format_id
from tillwise.operators.features import TARGET, TARIFF_RANGE, rule_based_churn_risk
from tillwise.operators.sampling import blank_values

REGIONS = ("North", "South", "East", "West")
SEGMENTS = {
    "Consumer": 0.6,
    "Corporate": 0.15,
    "Home Office": 0.15,
    "Small Business": 0.1,
}

# The mean, standard deviation, minimum and maximum of each student column.
STUDENT_COLUMNS = {
    "math_score": (70, 10, 40, 100),
    "science_score": (72, 12, 40, 100),
    "study_hours": (5, 1.5, 1, 10),
}

# The possible values of each subscriber attribute, with probabilities where not uniform.
SUBSCRIBER_CHOICES = {
    "gender": ("Male", "Female"),
    "senior_citizen": {0: 0.88, 1: 0.12},
    "partner": {"Yes": 0.45, "No": 0.55},
    "dependents": {"Yes": 0.3, "No": 0.7},
    "tenure_months": range(72),
    "phone_service": {"Yes": 0.9, "No": 0.1},
    "multiple_lines": {"Yes": 0.25, "No": 0.6, "No phone service": 0.15},
    "internet_service": {"DSL": 0.35, "Fiber optic": 0.45, "No": 0.2},
    "online_security": {"Yes": 0.25, "No": 0.6, "No internet service": 0.15},
    "online_backup": {"Yes": 0.25, "No": 0.6, "No internet service": 0.15},
    "device_protection": {"Yes": 0.2, "No": 0.65, "No internet service": 0.15},
    "tech_support": {"Yes": 0.2, "No": 0.65, "No internet service": 0.15},
    "streaming_tv": {"Yes": 0.25, "No": 0.6, "No internet service": 0.15},
    "streaming_movies": {"Yes": 0.25, "No": 0.6, "No internet service": 0.15},
    "contract": {"Month-to-month": 0.55, "One year": 0.25, "Two year": 0.2},
    "paperless_billing": {"Yes": 0.6, "No": 0.4},
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}


def generate_orders(
    spark: SparkSession,
    end: date,
    start: date = date(2024, 1, 1),
    orders: int = 5_000,
    customers: int = 500,
    products: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Generate single-line orders with the ``order_lines`` schema, dated in ``[start, end)``."""
    if end <= start:
        raise ValueError("the end must come after the start")
    day_offset = keyed_integer("id", "day", 0, (end - start).days - 1, seed).cast("int")
    product_id = keyed_integer("id", "product", 1, products, seed)
    customer_id = keyed_integer("id", "customer", 1, customers, seed)
    return spark.range(1, orders + 1).select(
        col("id").alias("line_id"),
        format_id("id", "ORD_", 6).alias("order_id"),
        date_add(lit(start), day_offset).cast("timestamp_ntz").alias("order_date"),
        format_id(customer_id, "CUST_", 4).alias("customer_id"),
        format_id(product_id, "P", 3).alias("product_id"),
        format_id(product_id, "Product ").alias("product_name"),
        keyed_integer("id", "quantity", 1, 5, seed).alias("quantity"),
        round_cents(5 + 495 * keyed_uniform("id", "price", seed)).alias("unit_price"),
        keyed_choice("id", "region", REGIONS, seed).alias("region"),
        keyed_choice("id", "segment", SEGMENTS, seed).alias("segment"),
    )


def generate_students(spark: SparkSession, n: int = 100, seed: int = SEED) -> DataFrame:
    """Generate student scores and study hours from independent, clipped normal distributions."""
    sampled_columns = (
        clip(keyed_normal("id", name, mean, stddev, seed), low, high).alias(name)
        for name, (mean, stddev, low, high) in STUDENT_COLUMNS.items()
    )
    return spark.range(1, n + 1).select(col("id").alias("student_id"), *sampled_columns)


def generate_subscribers(
    spark: SparkSession, n: int = 5_000, seed: int = SEED
) -> DataFrame:
    """Generate subscribers with service-based charges, 1% of which are set to null.

    Churn labels are sampled with the probability given by ``rule_based_churn_risk``.
    """

    def sample_attribute(name: str) -> Column:
        choices = SUBSCRIBER_CHOICES[name]
        if isinstance(choices, range):
            return keyed_integer("customer_id", name, choices[0], choices[-1], seed)
        return keyed_choice("customer_id", name, choices, seed)

    # Monthly surcharge for each service.
    surcharges = [
        (30, "internet_service", "Fiber optic"),
        (10, "internet_service", "DSL"),
        (8, "streaming_tv", "Yes"),
        (8, "streaming_movies", "Yes"),
    ]
    monthly_charge = (
        keyed_normal("customer_id", "base charge", 25, 7, seed)
        + keyed_normal("customer_id", "charge noise", 0, 5, seed)
        + sum(price * indicator(name, value) for price, name, value in surcharges)
    )
    prepaid_months = keyed_choice("customer_id", "prepaid", {0: 0.7, 1: 0.3}, seed)
    total_charges = col("monthly_charges") * (col("tenure_months") + prepaid_months)
    has_churned = keyed_uniform("customer_id", TARGET, seed) < rule_based_churn_risk()
    subscribers = (
        spark.range(100_000, 100_000 + n)
        .select(format_id("id", "C").alias("customer_id"))
        .withColumns({name: sample_attribute(name) for name in SUBSCRIBER_CHOICES})
        .withColumn("senior_citizen", col("senior_citizen").cast("bigint"))
        .withColumn("monthly_charges", clip(monthly_charge, *TARIFF_RANGE))
        .withColumn("total_charges", round_cents(total_charges))
        .withColumn(TARGET, when(has_churned, "Yes").otherwise("No"))
    )
    return blank_values(
        subscribers, ["monthly_charges", "total_charges"], "customer_id", seed=seed
    )
