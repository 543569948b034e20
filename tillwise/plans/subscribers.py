"""Queries that profile ``subscribers`` and prepare them for churn modelling."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml.preparation import scaled_feature_values
from tillwise.operators import drift, features, profiling, sampling, summary
from tillwise.sources.tables import read_as_stored, read_table

KEY_COLUMN = "customer_id"


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_labelled_rows(_read_subscribers(spark, data_dir)).select(
        KEY_COLUMN, "label"
    )


def subscriber_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role (identifier, target, numeric or categorical) and missing count."""
    return features.column_roles(read_as_stored(spark, data_dir, "subscribers"))


def subscriber_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of churn and of every categorical attribute."""
    subscribers = _read_subscribers(spark, data_dir).drop(KEY_COLUMN)
    return profiling.value_shares(
        subscribers, profiling.categorical_columns(subscribers)
    )


def churn_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per category to show the direction of each feature's effect."""
    labelled_df = features.select_labelled_rows(
        _read_subscribers(spark, data_dir)
    ).drop(KEY_COLUMN)
    return features.label_rates(labelled_df, profiling.categorical_columns(labelled_df))


def impute_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's label and attributes, imputed with the median or ``Missing``."""
    subscribers = _read_subscribers(spark, data_dir)
    predictors = features.select_predictors(subscribers)
    medians = summary.medians(predictors, profiling.numeric_columns(predictors))
    imputed_df = features.impute(
        subscribers, medians, profiling.categorical_columns(predictors)
    )
    return imputed_df.select(KEY_COLUMN, features.encode_label(), *predictors.columns)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each subscriber's charge per month of tenure and internet flag."""
    subscribers = _read_subscribers(spark, data_dir)
    medians = summary.medians(subscribers, ["monthly_charges", "tenure_months"])
    features_df = features.with_derived_features(features.impute(subscribers, medians))
    return features_df.select(KEY_COLUMN, "charge_per_month_of_tenure", "has_internet")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name at each index of the feature vector."""
    return features.get_feature_names(
        features.select_predictors(_read_subscribers(spark, data_dir))
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new accounts using the categories seen in existing subscribers."""
    train_df = features.select_predictors(_read_subscribers(spark, data_dir))
    intake_df = read_table(spark, data_dir, "subscriber_intake")
    return features.encode_one_hot(
        intake_df, "intake_id", train_df, profiling.categorical_columns(train_df)
    )


def assemble_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled features for new accounts, with preprocessing fitted on existing subscribers."""
    train_df = features.select_predictors(_read_subscribers(spark, data_dir))
    intake_df = read_table(spark, data_dir, "subscriber_intake")
    return scaled_feature_values(intake_df, "intake_id", train_df)


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-attribute drift between the labelled subscribers and the new accounts."""
    train_df = features.select_labelled_rows(_read_subscribers(spark, data_dir)).drop(
        KEY_COLUMN, "label"
    )
    return drift.input_drift(train_df, read_table(spark, data_dir, "subscriber_intake"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled subscribers 80/20, preserving exact class proportions."""
    return sampling.with_split(_read_labels(spark, data_dir), "label", KEY_COLUMN)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled subscribers to three stratified folds."""
    return sampling.with_fold(_read_labels(spark, data_dir), "label", KEY_COLUMN)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance churned and retained subscribers in training."""
    return sampling.with_class_weight(_read_labels(spark, data_dir), "label")


def blank_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out a random 1% of charges to test downstream handling of missing values."""
    charge_columns = ["monthly_charges", "total_charges"]
    return sampling.blank_values(
        _read_subscribers(spark, data_dir).select(KEY_COLUMN, *charge_columns),
        charge_columns,
        KEY_COLUMN,
    )


def billed_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's monthly charge, clipped to the tariff range, and total billed."""
    return features.with_billing(_read_subscribers(spark, data_dir)).select(
        KEY_COLUMN, "charge", "billed"
    )


def rule_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber's churn risk with a fixed logistic formula."""
    return _read_subscribers(spark, data_dir).select(
        KEY_COLUMN, features.rule_based_churn_risk().alias("risk")
    )
