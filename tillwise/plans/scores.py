"""Queries that evaluate and calibrate each model run in ``outcome_log``.

A row is valid if its outcome is 0 or 1 and its score is neither null nor NaN.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import calibration, evaluation
from tillwise.operators.evaluation import Campaign
from tillwise.sources.tables import read_table

RUN_KEYS = ("model_run",)


def _read_valid_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.select_valid_predictions(
        read_table(spark, data_dir, "outcome_log"), "churned", "score"
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _read_valid_outcomes(spark, data_dir), evaluation.predicted_class(), RUN_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), RUN_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1."""
    metrics = evaluation.with_metrics(_compute_confusion_counts(spark, data_dir))
    return metrics.select(*RUN_KEYS, "n", "accuracy", "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class metrics, accuracy, and macro and weighted averages."""
    return evaluation.classification_report(
        _compute_confusion_counts(spark, data_dir), RUN_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return evaluation.roc_curve(_read_valid_outcomes(spark, data_dir), RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return evaluation.roc_auc(_read_valid_outcomes(spark, data_dir), RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC without sorting the scores."""
    return evaluation.estimated_roc_auc(_read_valid_outcomes(spark, data_dir), RUN_KEYS)


def contact_flags(
    spark: SparkSession, data_dir: str, campaign: Campaign = Campaign()
) -> DataFrame:
    """Flag whether each logged account's score meets the break-even threshold for a contact."""
    outcomes = read_table(spark, data_dir, "outcome_log")
    return outcomes.select("outcome_id", *RUN_KEYS, campaign.contact().alias("contact"))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts, precision, recall and F1 at the break-even threshold."""
    return evaluation.threshold_metrics(
        _read_valid_outcomes(spark, data_dir), Campaign(), RUN_KEYS
    )


def threshold_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign's net gain at each threshold and flag each run's best threshold."""
    return evaluation.gain_curve(
        _read_valid_outcomes(spark, data_dir), Campaign(), RUN_KEYS
    )


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per run to calibrate raw scores into churn probabilities."""
    return calibration.fit_sigmoids(_read_valid_outcomes(spark, data_dir), RUN_KEYS)


def calibrated_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's calibrated probability and the resulting contact flag."""
    scored = _read_valid_outcomes(spark, data_dir)
    calibrated = calibration.with_probability(
        scored, calibration.fit_sigmoids(scored, RUN_KEYS), RUN_KEYS
    )
    contact_flag = Campaign().contact("probability").alias("contact")
    return calibrated.select("outcome_id", *RUN_KEYS, "probability", contact_flag)


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve: mean score and observed churn rate in ten score bins."""
    return evaluation.calibration_curve(_read_valid_outcomes(spark, data_dir), RUN_KEYS)
