"""Independent DuckDB SQL reference implementations of the queries in ``subscribers``."""

from tillwise.plans.shared_sql import nan_to_null

_NUMERIC_ATTRIBUTES = [
    "senior_citizen",
    "tenure_months",
    "monthly_charges",
    "total_charges",
]
_ATTRIBUTES = """
    gender senior_citizen partner dependents tenure_months phone_service multiple_lines
    internet_service online_security online_backup device_protection tech_support streaming_tv
    streaming_movies contract paperless_billing payment_method monthly_charges total_charges
""".split()
_CATEGORICAL_ATTRIBUTES = [
    name for name in _ATTRIBUTES if name not in _NUMERIC_ATTRIBUTES
]
_NUMERIC_FEATURES = [*_NUMERIC_ATTRIBUTES, "charge_per_month_of_tenure", "has_internet"]
_COLUMN_ROLES = {
    "customer_id": "identifier",
    **{
        name: "numeric" if name in _NUMERIC_ATTRIBUTES else "categorical"
        for name in _ATTRIBUTES
    },
    "churn": "target",
}
_LABEL = "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
_DERIVED_FEATURES = """
monthly_charges / if(tenure_months = 0, 1, tenure_months) AS charge_per_month_of_tenure,
(internet_service <> 'No')::INTEGER AS has_internet
"""


def _clean_column(name: str) -> str:
    return nan_to_null(f"{name}::DOUBLE") if name in _NUMERIC_ATTRIBUTES else name


def _imputed_columns(numeric_fallback: str) -> str:
    return ", ".join(
        (
            f"coalesce({_clean_column(name)}, (SELECT median({_clean_column(name)}) FROM subscribers), "
            f"{numeric_fallback}) AS {name}"
            if name in _NUMERIC_ATTRIBUTES
            else f"coalesce({name}, 'Missing') AS {name}"
        )
        for name in _ATTRIBUTES
    )


_UNPIVOTED_ATTRIBUTES = f"""
unnest({_CATEGORICAL_ATTRIBUTES}) AS attribute, coalesce(unnest([{", ".join(_CATEGORICAL_ATTRIBUTES)}]), 'Missing') AS category
"""
_CATEGORIES_CTE = f"categories AS (SELECT DISTINCT * FROM (SELECT {_UNPIVOTED_ATTRIBUTES} FROM subscribers))"

SUBSCRIBER_COLUMN_ROLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{role}' AS role,
               count(*) AS row_count, count(*) - count({_clean_column(name)}) AS missing
        FROM subscribers"""
    for position, (name, role) in enumerate(_COLUMN_ROLES.items(), start=1)
)

SUBSCRIBER_VALUE_SHARES = f"""
SELECT column_name, category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM subscribers UNPIVOT (category FOR column_name IN (churn, {", ".join(_CATEGORICAL_ATTRIBUTES)}))
GROUP BY column_name, category
"""

CHURN_RATE_BY_ATTRIBUTE = f"""
SELECT attribute, category, count(*) AS n, avg(label) AS rate
FROM (SELECT {_LABEL} AS label, {_UNPIVOTED_ATTRIBUTES} FROM subscribers)
WHERE label IS NOT NULL GROUP BY attribute, category
"""

IMPUTE_SUBSCRIBERS = f"SELECT customer_id, {_LABEL} AS label, {_imputed_columns('NULL')} FROM subscribers"

ENGINEER_FEATURES = (
    f"SELECT customer_id, {_DERIVED_FEATURES} FROM ({IMPUTE_SUBSCRIBERS})"
)

FEATURE_NAMES = f"""
WITH {_CATEGORIES_CTE}
SELECT row_number() OVER (
           ORDER BY list_position({_NUMERIC_FEATURES + _CATEGORICAL_ATTRIBUTES}, attribute), category
       )::INTEGER - 1 AS position,
       concat_ws('_', attribute, category) AS feature, attribute, category
FROM (SELECT * FROM categories UNION ALL SELECT unnest({_NUMERIC_FEATURES}), NULL)
"""

ONE_HOT_ENCODE = f"""
WITH {_CATEGORIES_CTE},
blocks AS (SELECT attribute, list(category ORDER BY category) AS known FROM categories GROUP BY 1)
SELECT intake_id, attribute, len(known)::INTEGER AS width,
       list_position(known, category) - 1 AS hot_index
FROM (SELECT intake_id, {_UNPIVOTED_ATTRIBUTES} FROM subscriber_intake) JOIN blocks USING (attribute)
"""

ASSEMBLE_SCALED_FEATURES = f"""
WITH prepared AS (
    SELECT *, {_DERIVED_FEATURES} FROM (
        SELECT intake_id, {_imputed_columns("0")} FROM subscriber_intake
        UNION ALL SELECT NULL, {_imputed_columns("0")} FROM subscribers
    )
),
names AS ({FEATURE_NAMES}),
raw AS (
    SELECT intake_id, position, raw_value
    FROM (SELECT intake_id, unnest({_NUMERIC_FEATURES}) AS attribute,
                 unnest([{", ".join(_NUMERIC_FEATURES)}]) AS raw_value FROM prepared)
    JOIN names USING (attribute)
    UNION ALL
    SELECT intake_id, position, (own.category = names.category)::DOUBLE
    FROM (SELECT intake_id, {_UNPIVOTED_ATTRIBUTES} FROM prepared) own JOIN names USING (attribute)
),
scales AS (
    SELECT position, avg(raw_value) AS mean,
           if(min(raw_value) = max(raw_value), 1, stddev_pop(raw_value)) AS deviation
    FROM raw WHERE intake_id IS NULL GROUP BY position
)
SELECT intake_id, position, raw_value, (raw_value - mean) / deviation AS scaled_value
FROM raw JOIN scales USING (position) WHERE intake_id IS NOT NULL
"""

CLASS_WEIGHTS = f"""
SELECT customer_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM (SELECT customer_id, {_LABEL} AS label FROM subscribers) WHERE label IS NOT NULL
"""

BILLED_TO_DATE = f"""
SELECT customer_id,
       CASE WHEN known < 18 THEN 18 WHEN known > 200 THEN 200 ELSE known END AS charge,
       round_even(charge * tenure_months * 100, 0) / 100 AS billed
FROM (SELECT *, {_clean_column("monthly_charges")} AS known FROM subscribers)
"""

RULE_CHURN_SCORE = f"""
SELECT customer_id, 1 / (1 + exp(-(
           if(contract = 'Month-to-month', 0.25, 0)
           + if(payment_method = 'Electronic check', 0.15, 0)
           + 0.002 * {_clean_column("monthly_charges")} - 0.003 * tenure_months - 0.4))) AS risk
FROM subscribers
"""


def _drift_query(name: str) -> str:
    if name in _NUMERIC_ATTRIBUTES:
        is_unseen = (
            "x < min(x) FILTER (a > 0) OVER () OR x > max(x) FILTER (a > 0) OVER ()"
        )
        kind = "numeric"
        window_spec = "ORDER BY x"
        distance = "max(gap)"
    else:
        kind = "categorical"
        window_spec = "PARTITION BY x"
        distance = "sum(gap) / 2"
        is_unseen = "a = 0"
    return f"""(
        WITH sides AS (
            SELECT {_clean_column(name)} AS x, true AS known FROM subscribers WHERE churn IN ('Yes', 'No')
            UNION ALL SELECT {_clean_column(name)}, false FROM subscriber_intake
        ),
        counts AS (
            SELECT x, count_if(known) AS a, count_if(NOT known) AS b
            FROM sides WHERE x IS NOT NULL GROUP BY x
        ),
        gaps AS (
            SELECT a, b, {is_unseen} AS unseen,
                   abs(sum(a) OVER ({window_spec}) / sum(a) OVER ()
                       - sum(b) OVER ({window_spec}) / sum(b) OVER ()) AS gap
            FROM counts
        )
        SELECT '{name}' AS attribute, '{kind}' AS kind,
               (SELECT avg((x IS NULL)::INTEGER) FROM sides WHERE known) AS train_gap_share,
               (SELECT avg((x IS NULL)::INTEGER) FROM sides WHERE NOT known) AS intake_gap_share,
               if(sum(a) * sum(b) > 0, sum(if(unseen, b, 0))::BIGINT, NULL) AS unseen_rows,
               if(sum(a) * sum(b) > 0, {distance}, NULL) AS distance
        FROM gaps
    )"""


SCORING_INPUT_DRIFT = " UNION ALL ".join(map(_drift_query, _ATTRIBUTES))
