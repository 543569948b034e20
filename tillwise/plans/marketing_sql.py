"""Independent DuckDB SQL reference implementations of the queries in ``marketing``."""

from tillwise.plans.shared_sql import REGRESSION_AGGREGATES, SUMMARY_STATISTICS

_PAIRS_CTE = """
pairs AS (
    SELECT outlet_id, (marketing_spend + 0 * sales_amount)::DOUBLE AS x,
           (sales_amount + 0 * marketing_spend)::DOUBLE AS y
    FROM marketing_months
)
"""
_FORECAST = "intercept + slope * 30000 AS predicted_sales"
_T_STATISTIC = """
count(sales_amount) AS n, avg(sales_amount) AS mean_sales,
CASE WHEN min(sales_amount) < max(sales_amount)
     THEN (mean_sales - 60000) / (stddev_samp(sales_amount) / sqrt(n)) END AS t_stat
"""

# Two-sided Student's t p-value, using the finite series in Abramowitz and Stegun, 26.7.3 and 26.7.4.
_T_TEST_CTES = """
angles AS (SELECT *, (n - 1) % 2 AS odd, atan(abs(t_stat) / sqrt(greatest(n - 1, 1))) AS angle
           FROM statistics),
series AS (
    SELECT *, sin(angle) * coalesce(list_sum(list_transform(range((n - 1) // 2), lambda j:
        pow(cos(angle), 2 * j + odd) * exp(lgamma(j + (1 + odd) / 2) - lgamma(j + 1 + odd / 2)
                                           + lgamma(1 + odd / 2) - lgamma((1 + odd) / 2))
    )), 0) AS total
    FROM angles
),
tails AS (SELECT *, 1 - if(odd = 1, 2 / pi() * (angle + total), total) AS p FROM series),
tested AS (
    SELECT * EXCLUDE (odd, angle, total, p), if(p < 1e-12, 0, p) AS p_value, p < 0.05 AS reject
    FROM tails
)
"""

MARKETING_STATISTICS_REPORT = f"""
WITH {_PAIRS_CTE}, statistics AS (SELECT {_T_STATISTIC} FROM marketing_months), {_T_TEST_CTES}
SELECT * FROM tested POSITIONAL JOIN (SELECT {REGRESSION_AGGREGATES}, {_FORECAST} FROM pairs)
"""

MARKETING_MONTHLY_SUMMARY = f"""
SELECT sales_month, column_name, {SUMMARY_STATISTICS}
FROM (SELECT sales_month, unnest(['sales_amount', 'marketing_spend']) AS column_name,
             unnest([sales_amount, marketing_spend])::DOUBLE AS x
      FROM marketing_months)
GROUP BY sales_month, column_name
"""

SALES_HISTOGRAM = """
WITH spans AS (
    SELECT if(min(sales_amount) = max(sales_amount), 0.5, 0) AS padding,
           min(sales_amount) - padding AS low, max(sales_amount) + padding - low AS span
    FROM marketing_months HAVING count(sales_amount) > 0
),
bins AS (SELECT low, span, unnest(range(1, 7))::INTEGER AS bin FROM spans)
SELECT bin, low + span * (bin - 1) / 6 AS lower_edge, low + span * bin / 6 AS upper_edge,
       count(sales_amount) AS frequency
FROM bins LEFT JOIN marketing_months
  ON (sales_amount - low) * 6 >= span * (bin - 1)
 AND (sales_amount - low) * 6 < span * if(bin = 6, 7, bin)
GROUP BY bin, low, span
"""

MARKETING_TREND_LINE = f"""
WITH {_PAIRS_CTE}, fit AS (SELECT {REGRESSION_AGGREGATES} FROM pairs)
SELECT outlet_id, sales_month, marketing_spend, sales_amount,
       (SELECT intercept FROM fit) + (SELECT slope FROM fit) * marketing_spend AS fitted_sales
FROM marketing_months
"""

OUTLET_SALES_TTESTS = f"""
WITH statistics AS (SELECT outlet_id, {_T_STATISTIC} FROM marketing_months GROUP BY outlet_id),
{_T_TEST_CTES}
SELECT * FROM tested
"""

OUTLET_SPEND_REGRESSIONS = f"""
WITH {_PAIRS_CTE} SELECT outlet_id, {REGRESSION_AGGREGATES}, {_FORECAST} FROM pairs GROUP BY outlet_id
"""
