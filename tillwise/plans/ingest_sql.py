"""Independent DuckDB SQL reference implementations of the queries in ``ingest``."""

from tillwise.plans.shared_sql import LINES_CTE, REVENUE

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_REQUIRED_COLUMNS = """['order_id', 'order_date', 'customer_id', 'product_id', 'product_name',
                'quantity', 'unit_price', 'region', 'segment']"""


def _parse_csv_ctes(table: str, key: str) -> str:
    """Build CTEs that parse a table's CSV text into ``headers`` and ``records`` (header and fields)."""
    return rf"""
    texts AS (
        SELECT {key}, list_filter(
            regexp_extract_all(ltrim(csv_text, chr(65279)), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'),
            lambda line: trim(line, ' ' || chr(9)) <> '') AS texts
        FROM {table}
    ),
    split AS (
        SELECT {key}, record_no, len(regexp_replace(line, '[^"]', '', 'g')) % 2 = 1 AS unclosed,
               list_transform(
                   regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1),
                   lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM (SELECT {key}, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS record_no
              FROM texts)
    ),
    headers AS (
        SELECT t.*, coalesce(fields, []) AS header
        FROM {table} t LEFT JOIN split s ON t.{key} = s.{key} AND record_no = 0
    ),
    records AS (SELECT s.*, header FROM split s JOIN headers USING ({key}) WHERE record_no > 0)
    """


def _na_to_null(field: str) -> str:
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN {field} END"


def _field_by_name(name: str) -> str:
    return _na_to_null(f"fields[list_position(header, '{name}')]")


def _parse_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN ({text})::DOUBLE END"


_UPLOAD_CTES = rf"""{_parse_csv_ctes("order_uploads", "upload_id")},
bound AS (
    SELECT upload_id, record_no, unclosed, len(fields) > len(header) AS surplus,
           {_field_by_name("order_id")} AS order_id, {_field_by_name("order_date")} AS date_text,
           {_field_by_name("customer_id")} AS customer_id, {_field_by_name("product_id")} AS product_id,
           {_field_by_name("product_name")} AS product_name, {_field_by_name("quantity")} AS quantity_text,
           {_field_by_name("unit_price")} AS price_text, {_field_by_name("region")} AS region,
           {_field_by_name("segment")} AS segment
    FROM records WHERE list_has_all(header, {_REQUIRED_COLUMNS})
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN try_cast(date_text AS TIMESTAMP) END AS order_date,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+')
                THEN try_cast(quantity_text AS BIGINT) END AS quantity,
           {_parse_number("price_text")} AS unit_price
    FROM bound
),
judged AS (
    SELECT *, CASE
        WHEN unclosed THEN ['unclosed_quote', NULL]
        WHEN surplus THEN ['surplus_fields', NULL]
        WHEN order_date IS NULL AND date_text IS NOT NULL THEN ['bad_date', date_text]
        WHEN quantity IS NULL AND quantity_text IS NOT NULL THEN ['bad_quantity', quantity_text]
        WHEN unit_price IS NULL AND price_text IS NOT NULL THEN ['bad_price', price_text]
    END AS fault
    FROM typed
),
files AS (
    SELECT upload_id, uploaded_at, coalesce(size, 0) AS size, CASE
        WHEN csv_text IS NULL THEN 'no_file'
        WHEN len(header) = 0 THEN 'empty'
        WHEN NOT list_has_all(header, {_REQUIRED_COLUMNS}) THEN 'missing_columns'
        WHEN faults > 0 THEN 'bad_records'
        ELSE 'ok'
    END AS status
    FROM headers LEFT JOIN (
        SELECT upload_id, count(*) AS size, count(fault) AS faults FROM judged GROUP BY upload_id
    ) USING (upload_id)
),
loaded AS (
    SELECT upload_id, record_no, order_id, order_date, customer_id, product_id, product_name,
           quantity, unit_price, region, segment, quantity * unit_price AS revenue
    FROM judged JOIN files USING (upload_id) WHERE status = 'ok'
),
priced AS (SELECT *, revenue::DECIMAL(28, 6) AS exact FROM loaded)
"""

SHEET_SALES_REPORT = f"""
WITH {_parse_csv_ctes("shop_sheets", "sheet_id")},
sold AS (
    SELECT sheet_id, record_no, {_field_by_name("product")} AS product,
           {_parse_number(_field_by_name("units_sold"))} * {_parse_number(_field_by_name("price"))} AS sales
    FROM records
)
SELECT count(*) AS records, count(sales) AS priced_records,
       coalesce(kahan_sum(sales), 0) AS total_sales,
       first(product ORDER BY sales DESC, sheet_id, record_no)
           FILTER (sales IS NOT NULL) AS best_product,
       max(sales) AS best_line_sales
FROM sold
"""

INFER_SHEET_SCHEMAS = rf"""
WITH {_parse_csv_ctes("shop_sheets", "sheet_id")},
names AS (
    SELECT sheet_id, generate_subscripts(header, 1)::INTEGER AS column_no,
           unnest(header) AS column_name
    FROM headers
),
cells AS (
    SELECT names.*, record_no, {_na_to_null("fields[column_no]")} AS cell
    FROM names LEFT JOIN records USING (sheet_id)
)
SELECT sheet_id, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'float'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS inferred_type,
       count(record_no) AS records, count(cell) AS non_null
FROM cells GROUP BY sheet_id, column_no, column_name
"""

CHECK_UPLOAD_HEADERS = f"""
WITH {_parse_csv_ctes("order_uploads", "upload_id")},
compared AS (
    SELECT upload_id, header,
           list_filter({_REQUIRED_COLUMNS}, lambda name: name NOT IN header) AS lacking,
           list_distinct(list_filter(header, lambda name: name NOT IN {_REQUIRED_COLUMNS})) AS further
    FROM headers
)
SELECT upload_id, len(header)::INTEGER AS header_fields,
       coalesce(array_to_string(list_sort(lacking), '|'), '') AS missing,
       coalesce(array_to_string(list_sort(further), '|'), '') AS extra,
       len(lacking) = 0 AS accepted
FROM compared
"""

LOAD_ORDERS_CSV = f"WITH {_UPLOAD_CTES} SELECT * FROM loaded"

QUARANTINE_BAD_RECORDS = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, record_no, fault[1] AS reason, fault[2] AS bad_value
FROM judged WHERE fault IS NOT NULL
"""

LOAD_ORDERS_OR_FALLBACK = f"""
WITH {_UPLOAD_CTES}, {LINES_CTE}
SELECT upload_id, 'file' AS source, count(record_no) AS row_count, {REVENUE} AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM files LEFT JOIN priced USING (upload_id) WHERE status = 'ok' GROUP BY upload_id
UNION ALL
SELECT upload_id, 'fallback', (SELECT count(*) FROM lines), (SELECT {REVENUE} FROM lines),
       (SELECT min(order_date) FROM lines), (SELECT max(order_date) FROM lines)
FROM files WHERE status <> 'ok'
"""

UPLOAD_REPLACE_DATASET = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, status, if(status = 'ok', size, NULL) AS row_count,
       last_value(if(status = 'ok', upload_id, NULL) IGNORE NULLS)
           OVER (ORDER BY uploaded_at, upload_id) AS active_upload_id
FROM files
"""

NEWEST_VALID_UPLOAD = f"""
WITH {_UPLOAD_CTES}
SELECT * FROM loaded WHERE upload_id = (
    SELECT upload_id FROM files WHERE status = 'ok'
    ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1
)
"""

UPSERT_UPLOADED_ORDERS = f"""
WITH {_UPLOAD_CTES}, {LINES_CTE},
editions AS (
    SELECT order_id, upload_id, uploaded_at, exact FROM priced JOIN files USING (upload_id)
    UNION ALL SELECT order_id, NULL, NULL, exact FROM lines
)
SELECT order_id, upload_id, count(*) AS line_count, {REVENUE} AS revenue
FROM editions WHERE order_id IS NOT NULL GROUP BY order_id, upload_id, uploaded_at
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC) = 1
"""
