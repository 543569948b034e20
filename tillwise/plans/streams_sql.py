"""Independent DuckDB SQL reference implementations for the final results of the ``streams`` queries."""

from tillwise.plans.ingest_sql import NEWEST_VALID_UPLOAD
from tillwise.plans.sales_sql import PRODUCT_TOTALS
from tillwise.plans.shared_sql import (
    LINES_CTE,
    REVENUE,
    MOVING_AVERAGE_FRAME,
    full_days_between,
)
from tillwise.plans.students_sql import GRADE_MARKS

STREAM_SALES_TREND = f"""
WITH {LINES_CTE}
SELECT region, order_day, {REVENUE} AS revenue, count(DISTINCT order_id) AS orders,
       avg({REVENUE}) OVER (PARTITION BY region ORDER BY order_day {MOVING_AVERAGE_FRAME}) AS ma7
FROM dated WHERE region IS NOT NULL GROUP BY region, order_day
"""

STREAM_CUSTOMER_RFM = f"""
WITH {LINES_CTE}
SELECT customer_id, max(order_date) AS last_order,
       {full_days_between("last_order", "(SELECT max(order_date) FROM lines)")} + 1 AS recency,
       count(DISTINCT order_id) AS frequency, {REVENUE} AS monetary
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_PRODUCT_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id, product_name) AS place
FROM ({PRODUCT_TOTALS})
"""

STREAM_UPLOAD_REPLACE = NEWEST_VALID_UPLOAD

STREAM_GRADE_COUNTS = f"""
SELECT coalesce(grade, status) AS outcome, count(*) AS entries,
       count(*) / sum(count(*)) OVER () AS share
FROM ({GRADE_MARKS}) GROUP BY outcome
"""
