"""Tests that vectorised tokenisation and shingling match pure-Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import alphanumeric_words, shingle_set, spaced_words
from tillwise.llm.arrays import HashIndex, coverage_mask, lengths_to_offsets
from tillwise.llm.words import ALPHANUMERIC, NOT_SPACE, Texts, distinct

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", " ", "\n", "\x00", "-", "é", "\u00a0", "abcdefgh"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    cases = [
        (batch.words(NOT_SPACE), spaced_words),
        (batch.lower().words(ALPHANUMERIC), alphanumeric_words),
    ]
    for actual, tokenise in cases:
        words = [word for text in texts for word in tokenise(text)]
        assert actual.counts.tolist() == [len(tokenise(text)) for text in texts]
        assert (
            len(set(zip(words, actual.hashes)))
            == len(set(words))
            == len(set(actual.hashes))
        )


@deterministic_settings
@given(TEXTS, st.integers(1, 7))
def test_hashed_shingle_intersection_sizes_match_reference(texts, width):
    words = Texts.of(pa.array(texts, pa.string())).words(NOT_SPACE)
    hashes, sizes = distinct(*words.shingles(width))
    hashed_sets = [
        set(part) for part in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]
    reference_sets = [shingle_set(spaced_words(text), width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_coverage_mask_handles_overlapping_and_adjacent_spans():
    mask = coverage_mask(np.array([5, 1, 2, 6]), np.array([6, 3, 4, 7]), 8)
    assert np.flatnonzero(mask).tolist() == [1, 2, 3, 5, 6]


def test_hash_index_returns_all_matching_entries():
    query_indices, entry_indices = HashIndex(np.array([7, 3, 7], np.uint64)).find(
        np.array([1, 7, 3], np.uint64)
    )
    assert list(zip(query_indices, entry_indices)) == [(1, 0), (1, 2), (2, 1)]
