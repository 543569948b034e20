"""Tests that random splits and samples have exact sizes and are independent of partitioning."""

import math
from datetime import date, datetime

import pytest
from tillwise.plans import students, subscribers
from tillwise.sources import sample_data
from tillwise.sources.tables import read_table


def labels(spark, negatives, positives):
    df = spark.range(negatives + positives)
    return df.selectExpr("concat('k', id) AS key", f"int(id < {positives}) AS label")


def test_subscriber_split_and_folds_are_stratified(spark, data_dir):
    split = subscribers.stratified_split(spark, data_dir).toPandas()
    test_set = split[split.split == "test"]
    assert len(test_set) == math.ceil(len(split) / 5)
    assert abs(test_set.label.sum() - len(test_set) * split.label.mean()) <= 0.5
    folds = subscribers.stratified_folds(spark, data_dir).toPandas()
    fold_sizes = folds.groupby(["label", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [0, 1, 2]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    )
    assert folds.merge(test_set).fold.mean() == pytest.approx(1, abs=0.1)


def test_blank_charges_sets_about_one_percent_to_null(spark, data_dir):
    before = (
        read_table(spark, data_dir, "subscribers").toPandas().set_index("customer_id")
    )
    after = (
        subscribers.blank_charges(spark, data_dir).toPandas().set_index("customer_id")
    )
    before = before.loc[after.index, after.columns]
    nulled_mask = before.notna() & after.isna()
    for column, non_null_count in before.count().items():
        assert (
            abs(nulled_mask[column].sum() - 0.01 * non_null_count)
            <= 5 * math.sqrt(0.0099 * non_null_count) + 1
        )
    assert nulled_mask.all(axis=1).sum() <= 4
    assert (after.isna() | (after == before)).all(axis=None)


def test_sample_tables_have_expected_schemas_and_distributions(spark, small_dir):
    generated_tables = {
        "order_lines": sample_data.generate_orders(spark, end=date(2024, 2, 1)),
        "students": sample_data.generate_students(spark, 5_000),
        "subscribers": sample_data.generate_subscribers(spark),
    }
    for name, df in generated_tables.items():
        assert df.dtypes == read_table(spark, small_dir, name).dtypes
    orders_pdf, students_pdf, subscribers_pdf = (
        df.toPandas() for df in generated_tables.values()
    )
    assert orders_pdf.order_id.is_unique and orders_pdf.product_id.nunique() == 30
    assert orders_pdf.order_date.max() == datetime(2024, 1, 31)
    assert (
        orders_pdf.quantity.between(1, 5).all()
        and orders_pdf.unit_price.between(5, 500).all()
    )
    assert (orders_pdf.segment == "Consumer").mean() == pytest.approx(0.6, abs=0.03)
    assert students_pdf.math_score.between(40, 100).all()
    assert students_pdf.study_hours.mean() == pytest.approx(5, abs=0.1)
    assert subscribers_pdf.monthly_charges.isna().mean() == pytest.approx(
        0.01, abs=0.006
    )
    mean_charges_by_service = subscribers_pdf.groupby(
        "internet_service"
    ).monthly_charges.mean()
    assert mean_charges_by_service["Fiber optic"] - mean_charges_by_service[
        "DSL"
    ] == pytest.approx(20, abs=1.5)
    assert (subscribers_pdf.churn == "Yes").mean() == pytest.approx(0.44, abs=0.03)
