"""Tests for license scanning, using notices embedded in synthetic documents."""

import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillwise.llm import queries
from tillwise.llm.license_notices import LICENSE_NAMES, NOTICES, Notice
from tillwise.llm.licenses import scan_licenses


def find_license_name_positions(text):
    words = alphanumeric_words(text)
    return [
        (notice.label, start)
        for notice in LICENSE_NAMES
        for phrase in [alphanumeric_words(notice.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def matches(spark, texts, notices=LICENSE_NAMES + NOTICES):
    scanned = scan_licenses(documents(spark, enumerate(texts)), notices).orderBy(
        "doc_id"
    )
    return [row.matches for row in scanned.collect()]


def test_finds_all_exact_phrases_within_document_boundaries(spark):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "MIT",
        "License",
        "licenseé",
        "apache",
        "GNU general",
        "public",
        "K",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -_\n")
            for _ in range(rng.randint(0, 30))
        )
        for _ in range(300)
    ]
    result = [
        [(match.label, match.start) for match in doc_matches]
        for doc_matches in matches(spark, texts, LICENSE_NAMES)
    ]
    assert result == [find_license_name_positions(text) for text in texts]


def test_each_notice_matches_its_own_text(spark):
    texts = [
        f"{random_text(1, 7)} {notice.text.upper()} {random_text(2, 9)}"
        for notice in NOTICES
    ]
    for index, doc_matches in enumerate(matches(spark, texts, NOTICES)):
        assert [match for match in doc_matches if match.notice == index] == [
            (index, NOTICES[index].label, 7, 1.0)
        ]


def test_reworded_notices_match_unless_key_phrase_is_missing(spark):
    (original,) = [notice.text for notice in NOTICES if notice.label == "mit"]
    reworded = original.replace("hereby ", "").replace(
        "any person", "each and every firm"
    )
    without_key_phrase = original.replace("free of charge", "for a fee")
    texts = [reworded, without_key_phrase, "free of charge without restriction"]
    (match,), *other_matches = matches(spark, texts)
    assert (match.label, match.start) == ("mit", 0) and 0.85 < match.score < 1
    assert other_matches == [[], []]


def test_matches_notice_when_rarest_words_are_missing(spark):
    notice = Notice("own", "rare1 rare2 a b c d e f", ("c d",), 0.75)
    doc_matches, *_ = matches(
        spark, ["x y a b c d e f", *["f e d c b a"] * 5], [notice]
    )
    assert doc_matches == [(0, "own", 2, 0.75)]


def test_distinguishes_license_versions_and_variants(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "Under the GNU General Public License, version 3.",
    ]
    labels = [
        sorted(match.label for match in doc_matches)
        for doc_matches in matches(spark, texts)
    ]
    assert labels == [["cc-by", "cc-by-nc"], ["gpl", "gpl-3.0"]]


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, random_text(1, 300_000) + " mit license" * 2_000)]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "matches")
    ).collect()
    assert [row.n_words for row in scanned] == [
        len(alphanumeric_words(text)) for _, text in rows
    ]
    assert [len(row.matches) for row in scanned] == [0] * len(EDGE_CASE_ROWS) + [2_000]
    assert_extra_columns_unchanged(scanned)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_notice_without_words(spark):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents(spark, []), [Notice.exact("none", "!")])


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in collect_tuples(
        read_stored_table(spark, data_dir), "doc_id", "text"
    ):
        labels, starts = (
            zip(*positions)
            if (positions := find_license_name_positions(text))
            else ((), ())
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        labels_csv = ",".join(sorted(set(labels)))
        expected.append(
            (
                doc_id,
                len(alphanumeric_words(text)),
                len(positions),
                *start_bounds,
                labels_csv,
            )
        )
    report = queries.license_report(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
