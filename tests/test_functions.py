"""Tests for column expressions on edge cases that a naive Spark port would get wrong."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import NAN
from tillwise.functions import dates, money, numbers, parsing, text
from tillwise.functions.student_t import two_sided_p_value
from tillwise.session import create_small_dataframe


def assert_expression_results(spark, data_type, expression, cases):
    df = create_small_dataframe(
        spark, [(value,) for value, _ in cases], f"x {data_type}"
    )
    assert [row[0] for row in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_first_word_splits_on_any_whitespace(spark):
    cases = [
        ("Desk Oak", "Desk"),
        ("\u00a0Lamp\u00a0Red", "Lamp"),
        ("a\tb", "a"),
        (" \n", None),
    ]
    assert_expression_results(
        spark, "string", text.first_word("x"), [*cases, ("", None), (None, None)]
    )


def test_strip_space_preserves_internal_whitespace(spark):
    cases = [
        ("\u00a0 7 5\n", "7 5"),
        ("a\nb", "a\nb"),
        ("  ", ""),
        (" " * 50_000 + "x", "x"),
    ]
    assert_expression_results(spark, "string", text.strip_space("x"), cases)


def test_format_id_zero_pads_without_truncating(spark):
    cases = [(7, "CUST_0007"), (123456, "CUST_123456"), (-7, "CUST_-007"), (None, None)]
    assert_expression_results(spark, "bigint", text.format_id("x", "CUST_", 4), cases)


def test_format_money(spark):
    cases = [
        (1234567.8, "₹1,234,567.80"),
        (-950.0, "₹-950.00"),
        (0.0, "₹0.00"),
        (None, None),
    ]
    assert_expression_results(spark, "double", money.format_money("x"), cases)
    assert_expression_results(
        spark,
        "bigint",
        money.format_money("x"),
        [(2**53 + 1, "₹9,007,199,254,740,993.00")],
    )


def test_cents_are_rounded_half_to_even_in_double_precision(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125]
    assert_expression_results(
        spark, "double", money.round_cents("x"), [(v, np.round(v, 2)) for v in values]
    )


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(
    ("rows", "tolerance"),
    [(200_000, 0), (300_000, 1e-11)],
    ids=["below 2**53 cents", "beyond"],
)
def test_total_revenue_is_exact_up_to_double_precision_limit(
    spark, rows, tolerance, partitions
):
    lines_df = spark.range(rows).selectExpr("id AS quantity", "4321.07D AS unit_price")
    total = lines_df.repartition(partitions).agg(money.total_revenue()).first()[0]
    assert math.isclose(
        total, float(Decimal("4321.07") * sum(range(rows))), rel_tol=tolerance
    )


def test_sub_cent_prices_are_not_rounded_before_aggregation(spark):
    lines_df = spark.range(1_000).selectExpr("1 AS quantity", "0.004D AS unit_price")
    assert lines_df.agg(money.total_revenue()).first()[0] == 4.0


def test_clip_returns_null_for_missing_values(spark):
    cases = [(1.0, 18.0), (50.5, 50.5), (math.inf, 200.0), (NAN, None), (None, None)]
    assert_expression_results(spark, "double", numbers.clip("x", 18, 200), cases)


def test_numeric_parsers_return_null_for_invalid_input(spark):
    valid_cases = [("64.", 64.0), (".5", 0.5), ("+8.5E1", 85.0), ("1e999", math.inf)]
    invalid_inputs = [
        "85d",
        "0x1p3",
        "nan",
        "inf",
        "1_0",
        "72,5",
        "\uff18",
        ".",
        "1e",
        "1\n",
        " 1",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_decimal("x"),
        valid_cases + [(value, None) for value in invalid_inputs],
    )
    integer_cases = [("-3", -3), ("+007", 7), ("3.0", None), (str(2**63), None)]
    assert_expression_results(
        spark, "string", parsing.parse_integer("x"), integer_cases
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    valid_cases = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
    ]
    invalid_inputs = [
        "2025-02-29",
        "2024-1-5",
        "2024",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
    ]
    invalid_inputs += ["yesterday", "2024-01-01T00:00:00", "0000-01-01"]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_timestamp("x"),
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_calendar_keys_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    epoch_cases = [(in_dst_gap, 1710037800), (before_epoch, -1), (None, None)]
    assert_expression_results(
        spark, "timestamp_ntz", dates.epoch_seconds("x"), epoch_cases
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.day_start("x"),
        [(in_dst_gap, datetime(2024, 3, 10))],
    )
    assert_expression_results(
        spark, "timestamp_ntz", dates.month_key("x"), [(before_epoch, "1969-12")]
    )
    day_cases = [(1710037800, datetime(2024, 3, 10)), (-1, datetime(1969, 12, 31))]
    assert_expression_results(
        spark, "bigint", dates.epoch_seconds_to_day("x"), day_cases
    )


def test_whole_days_between_counts_24_hour_periods(spark):
    cases = [
        (datetime(2024, 3, 9, 12), 2),
        (datetime(2024, 3, 9, 12, 0, 0, 1), 1),
        (datetime(2024, 3, 11, 13), -1),
    ]
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.whole_days_between("x", dates.timestamp_ntz_literal("2024-03-11 12:00")),
        cases,
    )


def integrated_p_value(t, dof, nodes, weights):
    """Compute the two-sided Student's t p-value by Gauss-Legendre quadrature with ``x = t / u``."""
    u = (nodes + 1) / 2
    log_gamma_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    log_density = log_gamma_ratio - (dof + 1) / 2 * np.log1p((t / u) ** 2 / dof)
    return weights @ (np.exp(log_density) * abs(t) / u**2) / math.sqrt(dof * math.pi)


def test_p_values_match_numerical_integration(spark):
    degrees_of_freedom = (1, 2, 11, 5_000, 999_999, 1_000_001)
    cases = [
        (t, float(dof)) for t in (0.05, -0.9, 2.0, 6.5) for dof in degrees_of_freedom
    ]
    df = create_small_dataframe(
        spark, [*cases, (0.0, 5.0), (2.0, 1e13), (None, 0.0)], "t double, d double"
    )
    actual = [
        row[0] for row in df.select(two_sided_p_value(col("t"), col("d"))).collect()
    ]
    quadrature_rule = np.polynomial.legendre.leggauss(1_500)
    expected = [integrated_p_value(*case, *quadrature_rule) for case in cases] + [
        1,
        math.erfc(2**0.5),
    ]
    assert (
        actual[:-1] == pytest.approx(expected, rel=1e-7, abs=0) and actual[-1] is None
    )
