"""Tests for line labelling and document quality filtering, using synthetic prose and boilerplate."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    spaced_words,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillwise.llm import queries
from tillwise.llm.crf import LinearChainCRF, fit_crf
from tillwise.llm.quality import train_quality
from tillwise.session import create_small_dataframe

STATS_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_stats(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated_indices = {start + offset for start in starts for offset in range(5)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_indices),
        failed,
    )


def paragraph(seed):
    return random_text(seed, 40).capitalize() + "."


def menu(seed):
    return random_text(seed, 12).upper().replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    line_generators = [menu, paragraph] * 40
    rows = [
        (n, "\n".join(make_line(10 * n + k) for k in range(4)))
        for n, make_line in enumerate(line_generators)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return train_quality(docs, create_small_dataframe(spark, labels, LABELS_SCHEMA))


def test_decoding_and_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 7, 2, 7])
    features = rng.normal(size=(lengths.sum(), 3))
    crf = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    best_labels, marginals = [], []
    for emissions in np.split(features @ crf.weights, lengths.cumsum()[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(paths @ emissions + transition_scores)
        best_labels += paths[weights.argmax()].tolist()
        marginals += (weights @ paths / weights.sum()).tolist()
    assert crf.decode(features, lengths).tolist() == best_labels
    assert crf.expectations(features, lengths)[0] == pytest.approx(marginals)


def test_learned_transitions_improve_accuracy_on_noisy_features():
    rng = np.random.default_rng(2)
    lengths = np.full(200, 20)
    labels = np.repeat(rng.random(400) < 0.5, 10)
    signal = labels - 0.5 + rng.normal(0, 0.7, len(labels))
    features = np.column_stack((np.ones(len(labels)), signal))
    decoded = fit_crf(features[:2_000], lengths[:100], labels[:2_000]).decode(
        features, lengths
    )
    assert ((signal > 0) == labels).mean() < 0.8 and (decoded == labels)[
        2_000:
    ].mean() > 0.9


def test_filters_documents_by_content_share(spark, model):
    texts = [
        "\n".join(
            [menu(-1), "", paragraph(-2), paragraph(-3), paragraph(-4), menu(-5)]
        ),
        "\n".join([paragraph(-6), *(menu(seed) for seed in range(-20, -10))]),
    ]
    mostly_prose, mostly_menus = model.assess(
        documents(spark, enumerate(texts))
    ).collect()
    assert mostly_prose.boilerplate_lines == [0, 5] and mostly_prose.kept
    assert mostly_menus.content_share < 0.5 and not (
        mostly_menus.kept or mostly_menus.base_failed
    )


def test_statistics_match_brute_force_on_edge_cases_and_long_texts(spark, model):
    rng = random.Random(6)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é\u00a0",
        "\n",
        "\r\n",
        "<#>",
        "\x0b",
        "💡 ",
        "a b a b a ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "\n".join(random_text(n % 19_000, 8) for n in range(20_000))),
    ]
    assessed = model.assess(
        with_conflicting_columns(documents(spark, rows), "kept")
    ).collect()
    assert [tuple(row[name] for name in STATS_COLUMNS) for row in assessed] == [
        brute_force_quality_stats(text) for _, text in rows
    ]
    assert not any(row.kept and row.base_failed for row in assessed)
    assert_extra_columns_unchanged(assessed)
    assert model.assess(documents(spark, [])).count() == 0
    null_text_result = model.assess(documents(spark, [(1, None)]))
    assert collect_tuples(null_text_result, "content_share", "kept") == [(0, False)]


def test_applies_only_heuristic_rules_without_labels(spark):
    untrained = train_quality(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assessed = untrained.assess(documents(spark, [(1, menu(1)), (2, "too short")]))
    assert collect_tuples(assessed, "content_share", "kept") == [(1, True), (1, False)]


def test_predictions_match_held_out_labels(spark, data_dir):
    docs = read_stored_table(spark, data_dir)
    labels = read_stored_table(spark, data_dir, "labels")
    assessed = train_quality(docs, labels.where("doc_id % 2 = 0")).assess(docs)
    test_labels = labels.where("doc_id % 2 = 1")
    test_pdf = assessed.where("NOT base_failed").join(test_labels, "doc_id").toPandas()
    assert (
        test_pdf.kept[test_pdf.quality == 1].mean() > 0.97
        and test_pdf.kept[test_pdf.quality == 0].mean() < 0.1
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_tuples(read_stored_table(spark, data_dir), "doc_id", "text")
    result = collect_tuples(
        queries.quality_verdicts(spark, data_dir), "doc_id", *STATS_COLUMNS
    )
    assert_same_rows(
        result, [(doc_id, *brute_force_quality_stats(text)) for doc_id, text in rows]
    )
