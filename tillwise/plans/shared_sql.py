"""DuckDB SQL fragments shared by the reference queries."""


def nan_to_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def full_days_between(start: str, end: str) -> str:
    """Return SQL that counts full 24-hour periods between two timestamps. Requires ``end >= start``."""
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


# Order lines with their revenue as a double, and as an exact decimal for summing.
LINES_CTE = f"""
lines AS (
    SELECT * REPLACE ({nan_to_null("unit_price")} AS unit_price),
           {nan_to_null("quantity * unit_price")} AS revenue,
           {nan_to_null("quantity * unit_price")}::DECIMAL(28, 6) AS exact
    FROM order_lines
),
dated AS (SELECT *, order_date::DATE AS order_day FROM lines WHERE order_date IS NOT NULL)
"""
REVENUE = "round(coalesce(sum(exact), 0), 2)::DOUBLE"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
MOVING_AVERAGE_FRAME = "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"

# Summary statistics for a column named x.
SUMMARY_STATISTICS = """
count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
max(x) AS max_value
"""

# Least-squares regression of y on x. Expects both columns to be null if either value is missing.
REGRESSION_AGGREGATES = """
count(x) AS pairs,
CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
"""
