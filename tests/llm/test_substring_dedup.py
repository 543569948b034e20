"""Tests for suffix arrays and exact substring deduplication. All texts are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    read_stored_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillwise.llm import queries, substring_dedup
from tillwise.llm.substring_dedup import remove_repeated_substrings
from tillwise.llm.suffix_array import suffix_arrays


def brute_force_substring_dedup(rows, width):
    """Return each document's removed spans and kept bytes by tracking all previous windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return results


def collect_dedup_results(df):
    return {
        row.doc_id: (row.removed_spans, bytes(row.kept_bytes)) for row in df.collect()
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    expected = []
    for text in texts:
        base = len(expected)
        expected += [
            base + start for start in sorted(range(len(text)), key=lambda i: text[i:])
        ]
    codes = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)), int)
    assert suffix_arrays(codes, lengths).tolist() == expected


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = random_text(1, 40)[:150]
    parts = passage[:60], passage[60:]
    texts = [passage, f"<{passage[:99]}>", f"[{passage[10:110]}]", *parts, "z" * 101]
    deduped_df = remove_repeated_substrings(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in deduped_df.collect()] == [
        *texts[:2],
        "[]",
        *texts[3:5],
        "z",
    ]


@pytest.mark.parametrize("width", [1, 7, 30, 100])
def test_dedup_with_small_shards_and_blocks_matches_brute_force(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 3)
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 150)
    rng = random.Random(width)
    shared_text = random_text(0, 60)

    def make_fragment():
        start = rng.randrange(60)
        noise = "".join(rng.choices("abé\n\x00", k=rng.randrange(40)))
        excerpt = shared_text[start : start + rng.randrange(250)]
        return rng.choice([excerpt, "ab" * rng.randrange(80), noise])

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randrange(7))))
        for n in range(-10, 110)
    ]
    deduped_df = remove_repeated_substrings(documents(spark, rows[::-1]), width)
    assert collect_dedup_results(deduped_df) == brute_force_substring_dedup(rows, width)


def test_handles_edge_case_rows_split_characters_and_conflicting_columns(spark):
    shared = random_text(2, 30)
    rows = [
        *EDGE_CASE_ROWS,
        (1, shared + "é"),
        (1, shared + "é"),
        (2, shared + "è!"),
        (None, shared),
    ]
    deduped_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "removed_spans")
    )
    actual = deduped_df.collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in actual], [*rows[:-2], (2, "!"), (None, "")]
    )
    assert [row.kept_bytes for row in actual if row.doc_id == 2] == [b"\xa8!"]
    assert_extra_columns_unchanged(actual)
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_deduplicates_very_long_texts(spark):
    long_text = random_text(3, 150_000)
    rows = [(1, long_text), (2, f"!{long_text}?"), (3, "a" * 200_000)]
    deduped_df = remove_repeated_substrings(documents(spark, rows))
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == [
        (1, long_text),
        (2, "!?"),
        (3, "a"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    rows = collect_tuples(read_stored_table(spark, data_dir), "doc_id", "text")
    for doc_id, (spans, kept_bytes) in brute_force_substring_dedup(rows, 100).items():
        num_removed = sum(end - start for start, end in spans)
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, num_removed + len(kept_bytes), num_removed, len(spans), digest)
        )
    assert_same_rows(queries.substring_dedup(spark, data_dir).collect(), expected)
