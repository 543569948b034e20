"""Independent DuckDB SQL reference implementations of the queries in ``sales``."""

from tillwise.plans.shared_sql import (
    LINES_CTE,
    REVENUE,
    MOVING_AVERAGE_FRAME,
    WHITESPACE_CHARS,
    full_days_between,
)

_CATEGORY = f"nullif(regexp_extract(product_name, '[^{WHITESPACE_CHARS}]+'), '')"
_ORDER_COUNT = "count(DISTINCT order_id)"
_AVG_ORDER_VALUE = f"coalesce({REVENUE} / nullif({_ORDER_COUNT}, 0), 0)"
_PRODUCT_NOT_NULL = "product_id IS NOT NULL AND product_name IS NOT NULL"
_TOTAL_QUANTITY = "coalesce(sum(quantity), 0)::BIGINT"
_FILTER_COMBINATION_CTES = f"""{LINES_CTE},
by_region AS (
    SELECT * FROM dated WHERE region NOT IN ('', 'ALL')
    UNION ALL SELECT * REPLACE ('ALL' AS region) FROM dated
),
chosen AS (
    SELECT * FROM by_region WHERE segment NOT IN ('', 'ALL')
    UNION ALL SELECT * REPLACE ('ALL' AS segment) FROM by_region
)
"""

PREVIEW_ORDER_LINES = "SELECT * FROM order_lines ORDER BY line_id LIMIT 5"

PROFILE_ORDER_LINES = f"""
WITH {LINES_CTE},
counted AS (
    SELECT unnest(['line_id', 'order_id', 'order_date', 'customer_id', 'product_id',
                   'product_name', 'quantity', 'unit_price', 'region', 'segment']) AS column_name,
           unnest(range(1, 11))::INTEGER AS column_no,
           unnest(['integer', 'text', 'timestamp', 'text', 'text',
                   'text', 'integer', 'float', 'text', 'text']) AS data_type,
           count(*) AS row_count,
           unnest([count(line_id), count(order_id), count(order_date), count(customer_id),
                   count(product_id), count(product_name), count(quantity), count(unit_price),
                   count(region), count(segment)]) AS non_null
    FROM lines
)
SELECT *, row_count - non_null AS missing FROM counted
"""

ENRICH_PRODUCTS = """
SELECT line_id, l.product_id, c.product_name, c.product_id IS NOT NULL AS listed
FROM order_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id
"""

ORDER_CALENDAR_KEYS = """
SELECT line_id, floor(epoch(order_date))::BIGINT AS epoch_seconds,
       order_date::DATE::TIMESTAMP AS day_start, strftime(order_date, '%Y-%m') AS month_key
FROM order_lines
"""

FILTER_SALES = f"""
WITH {LINES_CTE}
SELECT * EXCLUDE (exact) FROM lines
WHERE order_date BETWEEN TIMESTAMP '2024-04-01' AND TIMESTAMP '2025-09-30'
  AND product_id IN ('P001', 'P002', 'P003', 'P004', 'P007', 'P012')
  AND region = 'North' AND segment = 'Consumer'
"""

FILTER_SELECTION_TOTALS = f"WITH {LINES_CTE}" + " UNION ALL ".join(
    f"""SELECT '{name}' AS selection, count(*) AS line_count, {REVENUE} AS revenue
        FROM lines WHERE {condition}"""
    for name, condition in {
        "everything": "true",
        "since": "order_date >= TIMESTAMP '2025-01-01'",
        "until": "order_date <= TIMESTAMP '2024-12-31'",
        "products": "product_id IN ('P002', 'P012')",
        "region": "region = 'West'",
        "segment": "segment = 'Home Office'",
        "combined": "region = 'Central' AND segment = 'Consumer'",
    }.items()
)

SALES_TREND = f"""
WITH {LINES_CTE}
SELECT order_date, {REVENUE} AS revenue, {_ORDER_COUNT} AS orders,
       avg({REVENUE}) OVER (ORDER BY order_date {MOVING_AVERAGE_FRAME}) AS ma7
FROM dated GROUP BY order_date
"""

SALES_KPIS = f"""
WITH {LINES_CTE}
SELECT {REVENUE} AS total_revenue, {_ORDER_COUNT} AS orders, {_AVG_ORDER_VALUE} AS avg_order_value,
       '₹' || format('{{:,.2f}}', total_revenue) AS revenue_text,
       '₹' || format('{{:,.2f}}', avg_order_value) AS avg_order_text
FROM dated
"""

PRODUCT_TOTALS = f"""
WITH {LINES_CTE}
SELECT product_id, product_name, {REVENUE} AS revenue, {_TOTAL_QUANTITY} AS quantity
FROM lines WHERE {_PRODUCT_NOT_NULL} GROUP BY product_id, product_name
"""

TOP_PRODUCTS = f"""
WITH {LINES_CTE}
SELECT row_number() OVER (ORDER BY {REVENUE} DESC, product_id, product_name)::INTEGER AS place,
       product_id, product_name, {REVENUE} AS revenue, {_TOTAL_QUANTITY} AS quantity
FROM dated WHERE {_PRODUCT_NOT_NULL}
GROUP BY product_id, product_name QUALIFY place <= 8
"""

SEGMENT_ROLLUP = f"""
WITH {LINES_CTE}
SELECT (3 - bit_count(grouping(region, segment, category)))::INTEGER AS depth,
       region, segment, category,
       {REVENUE} AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, {_CATEGORY} AS category FROM dated)
WHERE region IS NOT NULL AND segment IS NOT NULL AND category IS NOT NULL
GROUP BY ROLLUP (region, segment, category)
"""

PRODUCT_OPTIONS = f"""
SELECT DISTINCT product_id, product_name, product_name || ' (' || product_id || ')' AS label
FROM order_lines WHERE {_PRODUCT_NOT_NULL}
"""

DIMENSION_VALUES = """
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY choice)::INTEGER AS position
FROM (SELECT 'region' AS dimension, region AS choice FROM order_lines
      UNION SELECT 'segment', segment FROM order_lines)
WHERE choice IS NOT NULL
"""

DATE_BOUNDS = "SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM order_lines"

KPIS_FOR_ALL_FILTERS = f"""
WITH {_FILTER_COMBINATION_CTES}
SELECT region, segment, {REVENUE} AS revenue, {_ORDER_COUNT} AS orders, {_AVG_ORDER_VALUE} AS avg_order_value
FROM chosen GROUP BY region, segment
"""

TREND_FOR_ALL_FILTERS = f"""
WITH {_FILTER_COMBINATION_CTES}
SELECT region, segment, order_day, {REVENUE} AS revenue, {_ORDER_COUNT} AS orders,
       avg({REVENUE}) OVER (PARTITION BY region, segment ORDER BY order_day {MOVING_AVERAGE_FRAME}) AS ma7
FROM chosen GROUP BY region, segment, order_day
"""

TOP_PRODUCTS_FOR_ALL_FILTERS = f"""
WITH {_FILTER_COMBINATION_CTES}
SELECT region, segment,
       row_number() OVER (
           PARTITION BY region, segment ORDER BY {REVENUE} DESC, product_id, product_name
       )::INTEGER AS place,
       product_id, product_name, {REVENUE} AS revenue, {_TOTAL_QUANTITY} AS quantity
FROM chosen WHERE {_PRODUCT_NOT_NULL}
GROUP BY region, segment, product_id, product_name QUALIFY place <= 20
"""

SALES_DASHBOARD_REFRESH = f"""
WITH {LINES_CTE},
north AS (
    SELECT *, {_CATEGORY} AS category, segment = 'Consumer' AS in_segment,
           product_id IN ('P001', 'P004', 'P007') AS in_products
    FROM lines
    WHERE order_date BETWEEN TIMESTAMP '2024-04-01' AND TIMESTAMP '2025-09-30' AND region = 'North'
),
latest AS (SELECT max(order_date) FROM north WHERE in_segment)
SELECT 'trend' AS panel, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS key1, '' AS key2, '' AS key3,
       {REVENUE} AS revenue, {_ORDER_COUNT} AS n,
       avg({REVENUE}) OVER (ORDER BY order_date {MOVING_AVERAGE_FRAME}) AS measure
FROM north WHERE in_segment AND in_products GROUP BY order_date
UNION ALL
SELECT 'totals', '', '', '', {REVENUE}, {_ORDER_COUNT}, {_AVG_ORDER_VALUE}
FROM north WHERE in_segment AND in_products
UNION ALL
SELECT 'rfm', customer_id, '', '', {REVENUE}, {_ORDER_COUNT},
       {full_days_between("max(order_date)", "(FROM latest)")} + 1
FROM north WHERE in_segment AND customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
(SELECT 'top_products', product_id, product_name, '', {REVENUE}, {_TOTAL_QUANTITY}, NULL
 FROM north WHERE in_segment AND {_PRODUCT_NOT_NULL}
 GROUP BY product_id, product_name ORDER BY {REVENUE} DESC, product_id, product_name LIMIT 8)
UNION ALL
SELECT 'segments', region, segment, category, {REVENUE}, count(DISTINCT customer_id), NULL
FROM north WHERE in_products AND segment IS NOT NULL AND category IS NOT NULL
GROUP BY region, segment, category
"""

WRITE_SORTED_ORDERS = f"""
WITH {LINES_CTE}
SELECT line_id, row_number() OVER (ORDER BY order_date NULLS LAST, line_id) AS position,
       order_date, revenue
FROM lines
"""

INCREMENTAL_DAILY_SALES = f"""
WITH {LINES_CTE}
SELECT order_day, count(*) AS line_count, {_ORDER_COUNT} AS orders, {REVENUE} AS revenue
FROM dated GROUP BY order_day
"""

WAREHOUSE_SALES_TREND = f"""
WITH lines AS (
    SELECT r_name AS region, o_orderdate::DATE AS order_day, o_orderkey AS order_id,
           nullif(l_quantity * p_retailprice, 'NaN'::DOUBLE)::DECIMAL(28, 6) AS exact
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    LEFT JOIN part ON l_partkey = p_partkey
    WHERE o_orderdate IS NOT NULL
)
SELECT region, order_day, {REVENUE} AS revenue, {_ORDER_COUNT} AS orders,
       avg({REVENUE}) OVER (PARTITION BY region ORDER BY order_day {MOVING_AVERAGE_FRAME}) AS ma7
FROM lines GROUP BY region, order_day
"""
