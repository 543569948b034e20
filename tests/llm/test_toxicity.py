"""Tests for ordinal regression and toxicity grading. The insults and texts are synthetic."""

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, collect_tuples
from tillwise.llm import queries
from tillwise.llm.ordinal import SparseMatrix, fit_ordinal
from tillwise.llm.toxicity import train_toxicity
from tillwise.llm.training import labelled_sample
from tillwise.session import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_severity(seed, grade):
    return random_text(seed, 100) + " Zorkwit!" * (0, 2, 6, 14)[grade]


@pytest.fixture(scope="module")
def graded(spark):
    return documents(
        spark,
        [(n, make_text_with_severity(n, n % 4)) for n in range(200)] + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = [(n, n % 4) for n in range(200)] + [
        (None, 3),
        (9001, 3),
        (9002, None),
        (3, 3),
        (3, 0),
    ]
    return train_toxicity(
        with_conflicting_columns(graded),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random((8_000, 3)) * (rng.random((8_000, 3)) < 0.6)
    grades = np.searchsorted(
        [0.5, 2.0, 3.0], x @ [3.0, 1.5, 0.0] + rng.logistic(size=len(x))
    )
    fitted = fit_ordinal(
        SparseMatrix(*x.nonzero(), x[x > 0], x.shape), grades, np.zeros(3)
    )
    assert fitted.weights == pytest.approx([3.0, 1.5, 0.0], abs=0.15)
    assert fitted.thresholds == pytest.approx([0.5, 2.0, 3.0], abs=0.15)


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    unseen_df = documents(
        spark,
        [(grade, make_text_with_severity(1_000 + grade, grade)) for grade in range(4)],
    )
    scored = model.score(unseen_df).orderBy("doc_id").collect()
    assert [(row.grade, row.toxic) for row in scored] == [
        (grade, grade > 0) for grade in range(4)
    ]
    assert [row.severity for row in scored] == pytest.approx(range(4), abs=0.25)


def test_binary_labels_are_graded_by_toxic_word_density(spark, graded):
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    scored_df = train_toxicity(graded, labels_df).score(
        graded.where("doc_id IN (0, 1, 3)")
    )
    assert sorted(collect_tuples(scored_df, "doc_id", "grade")) == [
        (0, 0),
        (1, 1),
        (3, 2),
    ]


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_rows = [
        (1, random_text(1, 200_000)),
        (2, random_text(2, 200_000) + " zorkwit" * 8_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + long_rows), "toxic", "Severity"
    )
    scored = model.score(docs_df).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2 and [
        row.doc_id for row in scored if row.toxic
    ] == [2]
    assert_extra_columns_unchanged(scored)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(0, 0), (1, 1)]], ids=["none", "one", "two"]
)
def test_flags_nothing_as_toxic_with_too_few_labels(spark, graded, labels):
    scored_df = train_toxicity(
        graded, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(graded)
    assert scored_df.where("toxic").count() == 0


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(spark, [(n, random_text(max(n, 50), 30)) for n in range(100)])
    labels_df = create_small_dataframe(
        spark, [(n, 1) for n in range(100)], LABELS_SCHEMA
    )
    assert labelled_sample(docs_df, labels_df, "toxic", 1_000).count() == 50
    assert 0 < labelled_sample(docs_df, labels_df, "toxic", 10).count() <= 10


def test_classifies_held_out_documents(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    docs_df = read_stored_table(spark, large_data_dir)
    labels_df = read_stored_table(spark, large_data_dir, "labels")
    scored_df = train_toxicity(docs_df, labels_df.where("doc_id % 4 > 0")).score(
        docs_df
    )
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    test_pdf = (
        scored_df.join(held_out_df, "doc_id")
        .select("truth", "toxic", "severity")
        .toPandas()
    )
    # A few documents are labelled toxic even though they no longer contain any toxic words.
    assert pairwise_auc(test_pdf.truth, test_pdf.severity) > 0.97
    assert (
        test_pdf.toxic[test_pdf.truth].mean() > 0.9
        and test_pdf.toxic[~test_pdf.truth].mean() < 0.01
    )


def test_query_grades_every_document(spark, data_dir):
    grades_pdf = queries.toxicity_grades(spark, data_dir).toPandas()
    assert (
        len(grades_pdf) == read_stored_table(spark, data_dir).count()
        and grades_pdf.severity.between(0, 2).all()
    )
    assert set(grades_pdf.grade) == {0, 1, 2}
