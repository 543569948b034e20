"""Feature engineering steps that transform raw subscriber data into model inputs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tillwise.functions.columns import as_column
from tillwise.functions.money import round_cents
from tillwise.functions.numbers import clip, indicator, logistic_score, nan_to_null
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ordering import with_global_row_number, with_group_row_number
from tillwise.operators.profiling import (
    categorical_columns,
    numeric_columns,
    profile,
    value_counts,
)
from tillwise.sources.scratch import checkpoint

TARGET = "churn"
LABELS = {"Yes": 1, "No": 0}
MISSING_CATEGORY = "Missing"

# Minimum and maximum monthly charge across all tariffs.
TARIFF_RANGE = (18.0, 200.0)


def encode_label(target: str = TARGET, labels: Mapping[str, int] = LABELS) -> Column:
    """Encode the target as a numeric ``label``, or null if ``labels`` has no exact match."""
    codes = (when(col(target) == text, code) for text, code in labels.items())
    return coalesce(*codes).alias("label")


def select_labelled_rows(subscribers: DataFrame, target: str = TARGET) -> DataFrame:
    """Keep rows with a valid target and replace the target column with its encoded ``label``."""
    valid_df = subscribers.filter(col(target).isin(*LABELS))
    return valid_df.withColumn("label", encode_label(target)).drop(target)


def is_identifier(name: str) -> bool:
    """Return whether a column name looks like an identifier, which should not be a feature."""
    return name.lower().startswith("customerid") or name.lower().endswith("id")


def select_predictors(
    df: DataFrame, target: str = TARGET, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the target and identifier columns. ``keep`` exempts false matches such as ``paid``."""
    identifiers = [
        name for name in df.columns if is_identifier(name) and name not in keep
    ]
    return df.drop(target, *identifiers)


def column_roles(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return each column's modelling ``role`` and missing value count."""
    roles = (
        dict.fromkeys(df.columns, "unused")
        | dict.fromkeys(categorical_columns(df), "categorical")
        | dict.fromkeys(numeric_columns(df), "numeric")
        | dict.fromkeys(filter(is_identifier, df.columns), "identifier")
        | {target: "target"}
    )
    role = element_at(lit([roles[name] for name in df.columns]), col("column_no"))
    return profile(df).select(
        "column_name", "column_no", role.alias("role"), "row_count", "missing"
    )


def imputed_columns(
    fill_values: Mapping[str, float | None], categorical: Sequence[str] = ()
) -> dict[str, Column]:
    """Build expressions that impute numbers from ``fill_values`` and categories as ``Missing``."""
    numeric_exprs = {
        name: coalesce(nan_to_null(name).cast("double"), lit(fill_value))
        for name, fill_value in fill_values.items()
    }
    missing = lit(MISSING_CATEGORY)
    category_exprs = {
        name: coalesce(as_column(name).cast("string"), missing) for name in categorical
    }
    return numeric_exprs | category_exprs


def impute(
    df: DataFrame,
    fill_values: Mapping[str, float | None],
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Fill missing values using the expressions from ``imputed_columns``."""
    return df.withColumns(imputed_columns(fill_values, categorical))


def derived_features(inputs: Mapping[str, Column]) -> dict[str, Column]:
    """Return expressions, keyed by name, for the derived features whose inputs are available."""
    features = {}
    if {"monthly_charges", "tenure_months"} <= inputs.keys():
        tenure = inputs["tenure_months"]
        months = when(tenure == 0, 1).otherwise(tenure)
        features["charge_per_month_of_tenure"] = inputs["monthly_charges"] / months
    if "internet_service" in inputs:
        features["has_internet"] = 1 - indicator(inputs["internet_service"], "No")
    return features


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add each derived feature whose inputs exist. Impute first to avoid missing values."""
    return df.withColumns(
        derived_features({name: as_column(name) for name in df.columns})
    )


def category_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``attribute`` and ``category``, treating null as ``Missing``."""
    counts = value_counts(impute(df, {}, attributes), attributes)
    return counts.withColumnRenamed("column_name", "attribute")


def label_rates(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the count and mean label of labelled rows per attribute and category."""
    imputed_df = impute(df, {}, attributes)
    values = imputed_df.unpivot("label", list(attributes), "attribute", "category")
    aggregates = count("*").alias("n"), avg("label").alias("rate")
    return values.groupBy("attribute", "category").agg(*aggregates)


def get_feature_names(df: DataFrame) -> DataFrame:
    """Name each feature vector ``position``: numeric first, then one-hot features by attribute."""
    numeric = numeric_columns(with_derived_features(df))
    categorical = categorical_columns(df)
    names = explode(lit(numeric).cast("array<string>")).alias("attribute")
    features = df.sparkSession.range(0, 1, 1, 1).select(names)
    features = features.withColumn("category", lit(None).cast("string"))
    if categorical:
        features = features.unionByName(category_counts(df, categorical).drop("n"))
    attribute_position = array_position(lit(numeric + categorical), col("attribute"))
    return with_global_row_number(
        features, [attribute_position, "category"], "number"
    ).select(
        (col("number") - 1).cast("int").alias("position"),
        concat_ws("_", "attribute", "category").alias("feature"),
        "attribute",
        "category",
    )


def encode_one_hot(
    df: DataFrame, key: str, reference_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """One-hot encode attributes using the sorted categories found in ``reference_df``.

    Return one row per key and attribute with the one-hot vector's ``width`` and the ``hot_index``
    of its single 1. The index is null for categories not seen in ``reference_df``.
    """
    categories = category_counts(reference_df, attributes).drop("n")
    numbered_df = with_group_row_number(
        categories, "attribute", "category", "hot_index"
    )
    codes = checkpoint(numbered_df.withColumn("hot_index", col("hot_index") - 1))
    widths = dict.fromkeys(attributes, 0) | dict(
        codes.groupBy("attribute").count().collect()
    )
    width = map_from_arrays(lit(list(widths)), lit(list(widths.values())))[
        col("attribute")
    ]
    values = impute(df, {}, attributes).unpivot(
        key, list(attributes), "attribute", "category"
    )
    return values.join(
        broadcast_if_small(codes), ["attribute", "category"], "left"
    ).select(key, "attribute", width.alias("width"), "hot_index")


def rule_based_churn_risk() -> Column:
    """Score churn risk with fixed, untrained weights; null if charge or tenure is missing."""
    # Coefficient of each term in the log-odds of churn.
    terms = [
        (0.25, indicator("contract", "Month-to-month")),
        (0.15, indicator("payment_method", "Electronic check")),
        (0.002, "monthly_charges"),
        (-0.003, "tenure_months"),
    ]
    return logistic_score(terms, bias=-0.4)


def with_billing(subscribers: DataFrame) -> DataFrame:
    """Add the monthly ``charge``, clipped to the tariff range, and the total ``billed`` to date."""
    charges_df = subscribers.withColumn(
        "charge", clip("monthly_charges", *TARIFF_RANGE)
    )
    return charges_df.withColumn(
        "billed", round_cents(col("charge") * col("tenure_months"))
    )
