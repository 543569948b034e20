"""Binary classification metrics and campaign cost-benefit analysis.

The operators expect ``label`` (0 or 1) and ``score`` columns, as produced by
``select_valid_predictions``, and evaluate each ``by`` group as a separate model. Group keys must
not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    negative,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.numbers import nan_to_null
from tillwise.operators.ordering import assign_range_slices, with_running_totals
from tillwise.operators.summary import limit_sketch_partitions

DECISION_THRESHOLD = 0.5

# Number of quantiles per class. Each has a rank error of at most half the quantile spacing.
_AUC_QUANTILES = 1_000


@dataclass(frozen=True)
class Campaign:
    """Retention campaign economics: cost per contact and gain per retained churner."""

    cost: float = 50
    gain: float = 500

    def __post_init__(self) -> None:
        if self.cost < 0 or self.gain <= 0:
            raise ValueError(
                "the cost must not be negative and the gain must be positive"
            )

    @property
    def threshold(self) -> float:
        """The break-even churn probability for contacting a customer."""
        return self.cost / self.gain

    def contact(self, score: ColumnOrName = "score") -> Column:
        """Return 1 if the score is at or above the threshold, 0 if below and null if missing."""
        return (nan_to_null(score) >= self.threshold).cast("int")


def predicted_class(score: ColumnOrName = "score") -> Column:
    """Return 1 if the score is strictly above 0.5, null if it is missing and 0 otherwise."""
    return (nan_to_null(score) > DECISION_THRESHOLD).cast("int")


def select_valid_predictions(df: DataFrame, label: str, score: str) -> DataFrame:
    """Keep rows with a 0/1 label and a non-null, non-NaN score, as ``label`` and ``score``."""
    valid_df = df.filter(col(label).isin(0, 1) & isnotnull(score) & ~isnan(score))
    return valid_df.withColumns({"label": col(label).cast("int"), "score": col(score)})


def confusion_counts(
    scored_df: DataFrame, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives (``tp``, ``fp``, ``fn``, ``tn``) per group."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = (
        expr(f"count_if(label = {actual} AND _predicted = {predicted}) AS {name}")
        for name, (actual, predicted) in cells.items()
    )
    return scored_df.withColumn("_predicted", prediction).groupBy(*by).agg(*counts)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``n``."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return counts.select(*by, expr(stack_expr))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy`` and positive-class ``precision``, ``recall`` and ``f1``."""
    total = "tp + fp + fn + tn"
    metrics = {
        "n": total,
        "accuracy": _ratio("tp + tn", total),
        **_class_metrics("tp", "fp", "fn"),
    }
    return counts.withColumns(
        {name: expr(formula) for name, formula in metrics.items()}
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    neg_metrics = _class_metrics("tn", "fn", "fp")
    pos_metrics = _class_metrics("tp", "fp", "fn")
    negatives = "(tn + fp)"
    positives = "(tp + fn)"
    total = "(tp + fp + fn + tn)"
    pairs = list(zip(neg_metrics.values(), pos_metrics.values()))
    entries = {
        "class_0": [*neg_metrics.values(), negatives],
        "class_1": [*pos_metrics.values(), positives],
        "accuracy": ["NULL", "NULL", _ratio("tp + tn", total), total],
        "macro_avg": [*(f"({neg} + {pos}) / 2" for neg, pos in pairs), total],
        "weighted_avg": [
            *(
                _ratio(f"{neg} * {negatives} + {pos} * {positives}", total)
                for neg, pos in pairs
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    stack_expr = f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)"
    return counts.select(*by, expr(stack_expr))


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _ratio(tp, f"{tp} + {fp}"),
        "recall": _ratio(tp, f"{tp} + {fn}"),
        "f1": _ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    counts = scored_df.groupBy(*by, "score").agg(*_class_counts())
    sliced_df = assign_range_slices(counts, [desc("score")], by).withColumn(
        "descent", negative("score")
    )
    return with_running_totals(sliced_df, "descent", ["positives", "negatives"], by)


def roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), drop_redundant: bool = True
) -> DataFrame:
    """Compute the exact ROC curve: the origin (null ``threshold``) and a point per distinct score.

    An interior point is redundant if its incoming and outgoing TP and FP increments are equal.
    """
    points = _cumulative_counts_by_score(scored_df, by)
    is_top_score = expr("running_positives + running_negatives = positives + negatives")
    if drop_redundant:
        is_redundant = expr(
            "positives <=> next_positives AND negatives <=> next_negatives"
        )
        points = points.filter(is_top_score | ~is_redundant)
    point = expr(
        "struct(running_negatives AS fp, running_positives AS tp, score AS threshold)"
    )
    origin = expr("struct(0L AS fp, 0L AS tp, double(NULL) AS threshold)")
    with_origin = when(is_top_score, array(origin, point)).otherwise(array(point))
    return points.select(
        *by, "total_negatives", "total_positives", inline(with_origin)
    ).select(
        *by,
        col("fp").alias("false_positives"),
        col("tp").alias("true_positives"),
        "threshold",
        try_divide("fp", "total_negatives").alias("fpr"),
        try_divide("tp", "total_positives").alias("tpr"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative.

    Ties count as 0.5. ``auc`` is null if either class is absent.
    """
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(*totals, _auc_expression())
    )


def estimated_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.002 in one scan, shuffling only quantile sketches.

    Each class is summarized by evenly spaced score quantiles. Unlike fixed bins, quantiles
    preserve the error bound even when scores are tightly clustered.
    """
    probabilities = lit((np.arange(_AUC_QUANTILES) + 0.5) / _AUC_QUANTILES)
    sketches = (
        limit_sketch_partitions(scored_df)
        .groupBy(*by, "label")
        .agg(
            *_class_counts(),
            percentile_approx("score", probabilities, 2 * _AUC_QUANTILES).alias("q"),
        )
    )
    counts = (
        sketches.withColumn("score", explode("q"))
        .groupBy(*by, "score")
        .agg(
            *_class_counts(),
            F.max("positives").alias("p"),
            F.max("negatives").alias("n"),
        )
    )
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        counts.withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*by)
        .agg(
            F.max("p").alias("positives"),
            F.max("n").alias("negatives"),
            _auc_expression(),
        )
    )


def _auc_expression() -> Column:
    u_statistic = "sum(negatives * (running_positives - positives / 2))"
    return expr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def threshold_metrics(
    scored_df: DataFrame, campaign: Campaign, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at the campaign's contact threshold."""
    metrics = with_metrics(confusion_counts(scored_df, campaign.contact(), by))
    threshold = lit(campaign.threshold).alias("threshold")
    return metrics.select(
        *by, threshold, "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def gain_curve(
    scored_df: DataFrame, campaign: Campaign, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the campaign's net gain at each threshold from 0% to 100% and flag the ``best``.

    Each row is bucketed by the highest threshold it meets, then the counts are summed cumulatively.
    """
    rounded_pct = expr("int(rint(least(greatest(score, 0), 1) * 100))")
    bucket = rounded_pct - (col("score") < rounded_pct / 100).cast("int")
    bucket_counts = scored_df.groupBy(*by, bucket.alias("reached")).agg(
        *_class_counts()
    )
    curve = (
        bucket_counts.withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .groupBy(*by, "threshold_pct")
        .agg(
            expr(
                "sum(if(reached >= threshold_pct, positives + negatives, 0)) AS contacted"
            ),
            expr("sum(if(reached >= threshold_pct, positives, 0)) AS churners_reached"),
        )
    )
    net_gain = (
        col("churners_reached") * campaign.gain - col("contacted") * campaign.cost
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("net_gain"), "threshold_pct")
    return curve.withColumn("net_gain", net_gain).withColumn(
        "best", row_number().over(rank_window) == 1
    )


def calibration_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed rate per equal-width score band, numbered from 1.

    If the two differ, calibrate the scores before applying a cost-based threshold.
    """
    band = expr(f"int(least(greatest(floor(score * {bands}), 0), {bands - 1})) + 1")
    return scored_df.groupBy(*by, band.alias("band")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("label").alias("observed_rate"),
    )
