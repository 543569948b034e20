"""Tests for score evaluation and calibration against hand-computed and brute-force results."""

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, pairwise_auc, collect_tuples
from tillwise.operators import evaluation
from tillwise.operators.evaluation import Campaign
from tillwise.plans import scores
from tillwise.session import create_small_dataframe
from tillwise.sources.tables import read_table

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.1, 0.1, 0.05, 0.02]


def make_scored_df(spark, runs):
    rows = [
        (run, int(y), float(s))
        for run, labels_and_scores in runs.items()
        for y, s in zip(*labels_and_scores)
    ]
    invalid_rows = [
        ("other", -1, 0.5),
        ("other", None, 0.5),
        ("other", 1, NAN),
        ("other", 0, None),
    ]
    log_df = create_small_dataframe(
        spark, rows + invalid_rows, "run string, churned int, score double"
    )
    return evaluation.select_valid_predictions(log_df, "churned", "score")


@pytest.fixture(scope="module")
def scored(spark):
    return make_scored_df(spark, {"worked": (LABELS, SCORES)})


@pytest.fixture(scope="module")
def awkward_runs():
    rng = np.random.default_rng(5)
    risk = rng.random(3_000)
    churned = rng.random(3_000) < risk**2
    return {
        "worked": (LABELS, SCORES),
        "smooth": (churned, risk),
        "inverted": (churned, 1 - risk),
        "coarse": (churned, risk.round(1)),
        "crowded": (churned, 0.5 + risk * 1e-5),
        "outside the unit range": (churned, risk * 80 - 30),
        "separable": (risk > 0.7, risk),
        "rare": (risk > 0.999, risk**8),
        "constant": (LABELS, [0.05] * 10),
        "nobody left": ([0] * 10, SCORES),
        "two rows": ([0, 1], [0.2, 0.4]),
    }


def test_metrics_at_default_threshold(scored):
    counts_df = evaluation.confusion_counts(scored, evaluation.predicted_class())
    assert collect_tuples(evaluation.with_metrics(counts_df)) == [
        (3, 1, 1, 5, 10, 0.8, 0.75, 0.75, 0.75)
    ]


def test_confusion_matrix_and_classification_report(scored):
    counts_df = evaluation.confusion_counts(scored, Campaign().contact())
    matrix_df = evaluation.confusion_matrix(counts_df)
    assert collect_tuples(matrix_df) == [(0, 0, 2), (0, 1, 4), (1, 0, 0), (1, 1, 4)]
    assert_same_rows(
        evaluation.classification_report(counts_df).collect(),
        [
            ("class_0", 1.0, 1 / 3, 0.5, 6),
            ("class_1", 0.5, 1.0, 2 / 3, 4),
            ("accuracy", None, None, 0.6, 10),
            ("macro_avg", 0.75, 2 / 3, 7 / 12, 10),
            ("weighted_avg", 0.8, 0.6, 17 / 30, 10),
        ],
    )


def test_calibration_curve_compares_scores_and_outcomes_per_bin(scored):
    curve_df = evaluation.calibration_curve(scored, bands=2)
    assert_same_rows(curve_df.collect(), [(1, 5, 0.114, 0.2), (2, 5, 0.72, 0.6)])


def test_business_threshold_is_inclusive(scored):
    default_cost_df = evaluation.threshold_metrics(scored, Campaign())
    assert collect_tuples(default_cost_df) == [
        (0.1, 4, 4, 0, 2, 0.5, 1, pytest.approx(2 / 3))
    ]
    high_cost_df = evaluation.threshold_metrics(scored, Campaign(cost=95, gain=100))
    assert collect_tuples(high_cost_df) == [(0.95, 0, 0, 4, 6, 0, 0, 0)]


def test_roc_curve_drops_only_points_between_equal_steps(scored, many_slices):
    curve = collect_tuples(
        evaluation.roc_curve(scored), "false_positives", "true_positives", "threshold"
    )
    assert sorted(curve) == [
        (0, 0, None),
        (0, 1, 0.9),
        (1, 2, 0.8),
        (1, 3, 0.6),
        (3, 3, 0.3),
        (4, 4, 0.1),
        (6, 4, 0.02),
    ]
    assert evaluation.roc_curve(scored, drop_redundant=False).count() == 9


def test_exact_and_estimated_auc_match_pairwise_auc(spark, awkward_runs, many_slices):
    runs_df = make_scored_df(spark, awkward_runs)
    expected = {
        run: pairwise_auc(*labels_and_scores)
        for run, labels_and_scores in awkward_runs.items()
    }
    exact_df = evaluation.roc_auc(runs_df, ["run"])
    estimated_df = evaluation.estimated_roc_auc(runs_df, ["run"])
    assert dict(collect_tuples(exact_df, "run", "auc")) == pytest.approx(
        expected, abs=1e-12
    )
    assert dict(collect_tuples(estimated_df, "run", "auc")) == pytest.approx(
        expected, abs=0.002
    )
    assert_same_rows(estimated_df.drop("auc").collect(), exact_df.drop("auc").collect())


def test_gain_curve_handles_scores_at_threshold_boundaries(spark):
    thresholds = np.arange(101) / 100
    score_values = np.concatenate(
        [thresholds, np.nextafter(thresholds, -1), [-np.inf, 7.0]]
    )
    churned = np.arange(len(score_values)) % 9 == 0
    curve_df = evaluation.gain_curve(
        make_scored_df(spark, {"run": (churned, score_values)}), Campaign()
    )
    contact_masks = [score_values >= threshold for threshold in thresholds]
    gains = [
        450 * (contacted & churned).sum() - 50 * (contacted & ~churned).sum()
        for contacted in contact_masks
    ]
    assert sorted(collect_tuples(curve_df)) == [
        (
            pct,
            contacted.sum(),
            (contacted & churned).sum(),
            gains[pct],
            pct == np.argmax(gains),
        )
        for pct, contacted in enumerate(contact_masks)
    ]


def assert_optimal(fit, labels, raw_scores):
    """Assert that the fit minimizes the loss. The loss is convex, so a near-zero Newton step suffices."""
    labels = np.array(labels, dtype=bool)
    raw_scores = np.array(raw_scores)
    assert (fit.positives, fit.negatives) == (labels.sum(), (~labels).sum())
    targets = np.where(
        labels, (fit.positives + 1) / (fit.positives + 2), 1 / (fit.negatives + 2)
    )
    fitted = 1 / (1 + np.exp(-(fit.slope * raw_scores + fit.intercept)))
    assert fitted.mean() == pytest.approx(targets.mean(), rel=1e-8)
    if np.ptp(raw_scores) == 0 or labels.all() or not labels.any():
        assert fit.slope == 0
        return
    design_matrix = np.column_stack(
        [(raw_scores - raw_scores.mean()) / raw_scores.std(), np.ones(len(raw_scores))]
    )
    hessian = design_matrix.T @ (design_matrix * (fitted * (1 - fitted))[:, None])
    assert (
        np.abs(np.linalg.solve(hessian, design_matrix.T @ (fitted - targets))).max()
        < 1e-8
    )


def test_sigmoid_calibration_and_contact_list_on_outcome_log(spark, data_dir):
    outcome_log = read_table(spark, data_dir, "outcome_log").toPandas()
    outcome_log = outcome_log[
        outcome_log.churned.isin([0, 1]) & outcome_log.score.notna()
    ]
    contacts = (
        scores.calibrated_contact_list(spark, data_dir).toPandas().merge(outcome_log)
    )
    assert len(contacts) == len(outcome_log)
    assert (contacts.contact == (contacts.probability >= 0.1)).all()
    for fit in scores.fit_sigmoid_calibration(spark, data_dir).collect():
        run_contacts = contacts[contacts.model_run == fit.model_run]
        assert_optimal(fit, run_contacts.churned, run_contacts.score)
        log_odds = fit.slope * run_contacts.score + fit.intercept
        assert np.allclose(
            run_contacts.probability, 1 / (1 + np.exp(-log_odds)), rtol=1e-12
        )
