"""Tests for benchmark contamination detection, using synthetic items and documents."""

import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    shingle_set,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillwise.llm import decontamination, queries
from tillwise.llm.decontamination import flag_contamination
from tillwise.session import create_small_dataframe


def benchmark(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id long, text string")


def brute_force_contamination(rows, items, threshold=0.8):
    item_shingles = [
        (item_id, shingle_set(alphanumeric_words(text), 5)) for item_id, text in items
    ]
    for doc_id, text in rows:
        doc_shingles = shingle_set(alphanumeric_words(text), 5)
        containment = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles
            if shingles
        }
        matches = {
            item_id: score
            for item_id, score in containment.items()
            if score >= threshold
        }
        yield doc_id, bool(matches), sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 2**24), (0.5, 10_000)])
def test_full_and_partial_overlaps_match_brute_force(
    spark, monkeypatch, threshold, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    items = [
        (n, random_text(n, rng.choice([5, 6, 9, 14, 20, 21, 37, 90, 300])))
        for n in range(40)
    ]
    items.append((40, "again and " * 500))

    def random_excerpt():
        words = rng.choice(items)[1].split()
        return ", ".join(words[: round(len(words) * rng.uniform(0.5, 1.2))]).upper()

    rows = [
        (
            n,
            ". ".join(
                [
                    random_text(100 + n, prefix_len),
                    random_excerpt(),
                    random_excerpt(),
                    random_text(500 + n, n % 50),
                ]
            ),
        )
        for n, prefix_len in enumerate(rng.choices([0, 3, 900], k=300))
    ]
    result = flag_contamination(
        documents(spark, rows), benchmark(spark, items), threshold=threshold
    )
    assert_same_rows(
        result.drop("text").collect(), brute_force_contamination(rows, items, threshold)
    )


def test_detects_short_item_at_end_of_long_text(spark):
    item = random_text(1, 8)
    long_text = random_text(2, 400_000)
    docs = documents(spark, [(1, long_text), (2, f"{long_text} {item}")])
    result = flag_contamination(docs, benchmark(spark, [(7, item)]))
    assert sorted(collect_tuples(result, "doc_id", "item_ids")) == [(1, []), (2, [7])]


def test_handles_edge_case_rows_and_items_with_conflicting_columns(spark):
    items = [
        (1, None),
        (2, " ?"),
        (None, "No id here!"),
        (5, "row"),
        *[(4, "two texts")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "contaminated", "item_id"
    )
    result = flag_contamination(
        docs, with_conflicting_columns(benchmark(spark, items))
    ).collect()
    flagged = {row.text: row.item_ids for row in result if row.contaminated}
    assert len(result) == len(EDGE_CASE_ROWS) and flagged == {
        "no id here": [],
        "two texts": [4],
    }
    assert_extra_columns_unchanged(result)


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    result = flag_contamination(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert collect_tuples(result, "contaminated") == [(False,)] * len(EDGE_CASE_ROWS)


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_tuples(read_stored_table(spark, data_dir), "doc_id", "text")
    expected = list(
        brute_force_contamination(
            rows, collect_tuples(read_stored_table(spark, data_dir, "benchmark"))
        )
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).collect(), expected
    )
