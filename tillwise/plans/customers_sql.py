"""Independent DuckDB SQL reference implementations of the queries in ``customers``."""

from tillwise.plans.shared_sql import (
    LINES_CTE,
    REVENUE,
    SUMMARY_STATISTICS,
    full_days_between,
)

_AMOUNT = "coalesce(sum(quantity * unit_price), 0)::BIGINT"

SALES_BY_CUSTOMER = f"""
SELECT customer_name, {_AMOUNT} AS amount,
       row_number() OVER (ORDER BY {_AMOUNT} DESC, customer_name) AS place
FROM purchases WHERE customer_name IS NOT NULL GROUP BY customer_name
"""

CUSTOMER_SALES_DASHBOARD = f"""
SELECT 'top_customers' AS panel, customer_name AS item, amount, place::INTEGER AS place,
       NULL::DOUBLE AS share
FROM ({SALES_BY_CUSTOMER}) WHERE place <= 5
UNION ALL
SELECT 'monthly', coalesce(strftime(purchase_date, '%Y-%m'), 'NaT') AS item, {_AMOUNT}, NULL, NULL
FROM purchases GROUP BY item
UNION ALL
SELECT 'products', product, {_AMOUNT}, NULL, {_AMOUNT} / nullif(sum({_AMOUNT}) OVER (), 0)
FROM purchases WHERE product IS NOT NULL GROUP BY product
"""

PURCHASE_PATTERN_POINTS = """
SELECT purchase_date, quantity * unit_price AS amount, customer_name, product FROM purchases
"""

CUSTOMER_STATEMENT_LABELS = f"""
SELECT customer_id, printf('CUST_%04d', customer_id) AS customer_code, {_AMOUNT} AS amount,
       '₹' || format('{{:,}}', amount) || '.00' AS amount_text
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONTHLY_PRODUCT_SHARE = f"""
WITH spent AS (
    SELECT strftime(purchase_date, '%Y-%m') AS month_key, product, customer_name, {_AMOUNT} AS spent
    FROM purchases WHERE purchase_date IS NOT NULL AND product IS NOT NULL GROUP BY ALL
)
SELECT month_key, product, sum(spent)::BIGINT AS amount,
       sum(spent) / nullif(sum(sum(spent)) OVER (PARTITION BY month_key), 0) AS share,
       any_value(customer_name ORDER BY spent DESC, customer_name) AS top_customer
FROM spent GROUP BY month_key, product
"""

CUSTOMER_RFM = f"""
WITH {LINES_CTE},
segments AS (
    SELECT customer_id, segment FROM lines WHERE segment IS NOT NULL GROUP BY customer_id, segment
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, segment) = 1
),
figures AS (
    SELECT customer_id,
           {full_days_between("max(order_date)", "(SELECT max(order_date) FROM lines)")} + 1 AS recency,
           count(DISTINCT order_id) AS frequency, {REVENUE} AS monetary
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM figures LEFT JOIN segments USING (customer_id)
"""

RFM_SCATTER_CELLS = f"""
SELECT recency - recency % 7 AS recency, frequency, count(*) AS points, {REVENUE} AS monetary
FROM (SELECT *, monetary::DECIMAL(28, 2) AS exact FROM ({CUSTOMER_RFM}))
WHERE recency IS NOT NULL GROUP BY 1, 2
"""

QUARTERLY_RFM_HISTORY = f"""
WITH {LINES_CTE},
quarters AS (
    SELECT unnest(generate_series(DATE '2024-04-01', DATE '2026-01-01', INTERVAL 3 MONTH)) AS start
)
SELECT start::DATE AS as_of, customer_id, {full_days_between("max(order_date)", "start")} AS recency,
       count(DISTINCT order_id) AS frequency, {REVENUE} AS monetary
FROM lines JOIN quarters ON order_date < start
WHERE customer_id IS NOT NULL GROUP BY start, customer_id
"""

CUSTOMER_VALUE_BY_SEGMENT = f"""
SELECT segment, {SUMMARY_STATISTICS}
FROM (SELECT segment, monetary AS x FROM ({CUSTOMER_RFM}))
WHERE segment IS NOT NULL GROUP BY segment
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {LINES_CTE},
placed AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order,
           strftime(first_order, '%Y-%m') AS cohort_month
    FROM dated WHERE customer_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', first_order, order_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, count(DISTINCT order_id) AS orders,
       {REVENUE} AS revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""
