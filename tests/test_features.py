"""Tests for feature engineering on datasets small enough to verify by hand."""

import math

import pytest

from tests.support import NAN, assert_same_rows, table, collect_tuples
from tillwise.operators import drift, features
from tillwise.session import create_small_dataframe


def test_label_encoding_requires_exact_yes_or_no(spark):
    df = create_small_dataframe(
        spark, [("Yes",), ("No",), ("yes",), ("No ",), (None,)], "churn string"
    )
    assert collect_tuples(df.select(features.encode_label())) == [
        (1,),
        (0,),
        *[(None,)] * 3,
    ]
    assert collect_tuples(features.select_labelled_rows(df)) == [(1,), (0,)]


def test_column_roles_are_inferred_from_names_and_types(spark):
    schema = "CustomerID_old int, paid boolean, vip boolean, age int, seen date, churn string"
    df = create_small_dataframe(spark, [], schema)
    roles = [row.role for row in features.column_roles(df).collect()]
    assert roles == [
        "identifier",
        "identifier",
        "categorical",
        "numeric",
        "unused",
        "target",
    ]
    assert features.select_predictors(df, keep=["paid"]).columns == [
        "paid",
        "vip",
        "age",
        "seen",
    ]


def test_features_are_derived_only_when_input_columns_exist(spark):
    rows = [(50.0, 0, "No"), (50.0, 10, "no"), (None, 1, None)]
    schema = "monthly_charges double, tenure_months int, internet_service string"
    df = create_small_dataframe(spark, rows, schema)
    derived_df = features.with_derived_features(df).drop(*df.columns)
    assert collect_tuples(derived_df) == [(50, 0), (5, 1), (None, 1)]
    assert features.with_derived_features(df.drop("tenure_months")).columns[2:] == [
        "has_internet"
    ]
    assert features.with_derived_features(df.select("tenure_months")).columns == [
        "tenure_months"
    ]


def test_one_hot_index_is_null_for_unseen_categories(spark):
    training_df = create_small_dataframe(
        spark, [("b",), ("a",), ("b",), (None,), ("Missing",)], "plan string"
    )
    scoring_df = create_small_dataframe(
        spark, list(enumerate(["a", "b", "z", None])), "id int, plan string"
    )
    encoded_df = features.encode_one_hot(
        scoring_df, "id", training_df, ["plan"]
    ).orderBy("id")
    assert collect_tuples(encoded_df, "width", "hot_index") == [
        (3, 1),
        (3, 2),
        (3, None),
        (3, 0),
    ]


def test_rule_based_churn_risk_sums_log_odds_terms(spark):
    risk_factors = {"contract": "Month-to-month", "payment_method": "Electronic check"}
    rows = [
        {**risk_factors, "monthly_charges": 100.0, "tenure_months": 0},
        {"monthly_charges": 215.0, "tenure_months": 10},
        {**risk_factors, "monthly_charges": NAN, "tenure_months": 1},
    ]
    risks = collect_tuples(
        table(spark, "subscribers", rows).select(features.rule_based_churn_risk())
    )
    assert risks == [
        (pytest.approx(1 / (1 + math.exp(-0.2))),),
        (pytest.approx(0.5),),
        (None,),
    ]


def test_label_rates_group_nulls_as_missing_category(spark):
    df = create_small_dataframe(
        spark, [("a", 1), *[("a", 0)] * 3, (None, 1)], "plan string, label int"
    )
    rates = collect_tuples(features.label_rates(df, ["plan"]), "category", "n", "rate")
    assert sorted(rates) == [("Missing", 1, 1), ("a", 4, 0.25)]


def test_input_drift_reports_missing_rates_unseen_values_and_distances(
    spark, many_slices
):
    schema = "x double, never double, plan string"
    training_rows = [
        (1.0, 1.0, "a"),
        (3.0, 1.0, "a"),
        (3.0, 1.0, "b"),
        (5.0, 1.0, ""),
        (NAN, 1.0, None),
    ]
    scoring_rows = [
        (0.0, None, "a"),
        (4.0, None, "A"),
        (5.0, NAN, None),
        (6.0, None, None),
    ]
    training_df, scoring_df = (
        create_small_dataframe(spark, rows, schema)
        for rows in (training_rows, scoring_rows)
    )
    assert_same_rows(
        drift.input_drift(training_df, scoring_df).collect(),
        [
            ("x", "numeric", 0.2, 0.0, 2, 0.5),
            ("never", "numeric", 0.0, 1.0, None, None),
            ("plan", "categorical", 0.2, 0.5, 1, 0.5),
        ],
    )
    empty_input_drift_df = drift.input_drift(training_df.limit(0), scoring_df.limit(0))
    assert [row[2:] for row in empty_input_drift_df.collect()] == [(None,) * 4] * 3
