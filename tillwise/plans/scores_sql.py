"""Independent DuckDB SQL reference implementations of the queries in ``scores``."""

from tillwise.plans.shared_sql import nan_to_null

_VALID_OUTCOMES_CTE = (
    "usable AS (SELECT * FROM outcome_log WHERE churned IN (0, 1) AND NOT isnan(score))"
)
_METRICS = """
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def _confusion_counts(actual: str, predicted: str) -> str:
    return f"""
    count(*) FILTER ({actual} AND {predicted}) AS tp,
    count(*) FILTER (NOT {actual} AND {predicted}) AS fp,
    count(*) FILTER ({actual} AND NOT {predicted}) AS fn,
    count(*) FILTER (NOT {actual} AND NOT {predicted}) AS tn
    """


CONFUSION_MATRIX = f"""
WITH {_VALID_OUTCOMES_CTE}
SELECT model_run, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n
FROM (SELECT model_run, {_confusion_counts("churned = 1", "score > 0.5")} FROM usable GROUP BY model_run)
"""

BINARY_METRICS = f"""
WITH {_VALID_OUTCOMES_CTE}
SELECT model_run, tp + fp + fn + tn AS n, (tp + tn) / n AS accuracy, {_METRICS}
FROM (SELECT model_run, {_confusion_counts("churned = 1", "score > 0.5")} FROM usable GROUP BY model_run)
"""

CLASSIFICATION_REPORT = f"""
WITH {_VALID_OUTCOMES_CTE},
counts AS (
    SELECT model_run, class, {_confusion_counts("churned = class", "(score > 0.5)::INTEGER = class")}
    FROM (SELECT *, unnest([0, 1]) AS class FROM usable) GROUP BY model_run, class
),
classes AS (
    SELECT model_run, 'class_' || class AS entry, {_METRICS}, tp + fn AS support FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_run, 'accuracy', NULL, NULL, sum(tp) / sum(tp + fn), sum(tp + fn)::BIGINT
FROM counts GROUP BY model_run
UNION ALL
SELECT model_run, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_run
UNION ALL
SELECT model_run, 'weighted_avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_run
"""

ROC_CURVE = f"""
WITH {_VALID_OUTCOMES_CTE},
steps AS (
    SELECT model_run, score, sum(1 - churned) AS across, sum(churned) AS up FROM usable GROUP BY ALL
),
points AS (
    SELECT model_run, (sum(across) OVER down)::BIGINT AS false_positives,
           (sum(up) OVER down)::BIGINT AS true_positives, score AS threshold
    FROM steps WINDOW down AS (PARTITION BY model_run ORDER BY score DESC)
    QUALIFY row_number() OVER down = 1 OR [across, up] IS DISTINCT FROM lead([across, up]) OVER down
    UNION ALL SELECT DISTINCT model_run, 0, 0, NULL FROM usable
)
SELECT *, false_positives / nullif(max(false_positives) OVER (PARTITION BY model_run), 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY model_run), 0) AS tpr
FROM points
"""

# Compute AUC from the Mann-Whitney U statistic, using the mid-ranks of the churned rows.
ROC_AUC = f"""
WITH {_VALID_OUTCOMES_CTE},
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM usable WINDOW up AS (PARTITION BY model_run ORDER BY score)
)
SELECT model_run, sum(churned)::BIGINT AS positives, sum(1 - churned)::BIGINT AS negatives,
       (sum(churned * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_run
"""

CONTACT_FLAGS = f"""
SELECT outcome_id, model_run, ({nan_to_null("score")} >= 0.1)::INTEGER AS contact
FROM outcome_log
"""

THRESHOLD_METRICS = f"""
WITH {_VALID_OUTCOMES_CTE}
SELECT model_run, 0.1::DOUBLE AS threshold, tp, fp, fn, tn, {_METRICS}
FROM (SELECT model_run, {_confusion_counts("churned = 1", "score >= 0.1")} FROM usable GROUP BY model_run)
"""

THRESHOLD_GAIN_CURVE = f"""
WITH {_VALID_OUTCOMES_CTE},
curve AS (
    SELECT model_run, threshold_pct, {_confusion_counts("churned = 1", "score >= threshold_pct / 100")}
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM usable)
    GROUP BY model_run, threshold_pct
)
SELECT model_run, threshold_pct, tp + fp AS contacted, tp AS churners_reached,
       450 * tp - 50 * fp AS net_gain,
       row_number() OVER (PARTITION BY model_run ORDER BY net_gain DESC, threshold_pct) = 1 AS best
FROM curve
"""

SCORE_RELIABILITY = f"""
WITH {_VALID_OUTCOMES_CTE}
SELECT model_run, 1 + len(list_filter(range(1, 10), lambda edge: score * 10 >= edge))::INTEGER
           AS band,
       count(*) AS n, avg(score) AS mean_score, avg(churned) AS observed_rate
FROM usable GROUP BY model_run, band
"""
