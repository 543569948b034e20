"""Tests for the Chosen Path similarity join and connected components, using synthetic text."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    lower,
    random_text,
    shingle_set,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_tuples
from tillwise.llm import components, near_dedup, queries, queries_sql
from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.chosen_path import PathForest
from tillwise.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import working_tables


def brute_force_components(ids, pairs):
    groups = {doc_id: {doc_id} for doc_id in ids}
    for left_id, right_id in pairs:
        if groups[left_id] is not groups[right_id]:
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_near_dedup(rows, width=5, threshold=Fraction(4, 5)):
    shingles = {
        doc_id: shingle_set(spaced_words(lower(text)), width) for doc_id, text in rows
    }
    pairs = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    roots = brute_force_components(shingles, pairs)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_path_forest_meets_target_recall_at_threshold():
    rng = np.random.default_rng(8)
    forest = PathForest(0.8, 0.9, depth=10)
    n_pairs = 1_000
    tokens = rng.integers(2**64, size=(n_pairs, 100), dtype=np.uint64)
    shingles = np.hstack((tokens[:, :90], tokens[:, 10:])).ravel()
    nodes, counts = forest.descend(
        shingles, np.full(2 * n_pairs, 90), *forest.roots(2 * n_pairs), 10
    )
    node_sets = [
        set(doc_nodes)
        for doc_nodes in np.split(nodes, lengths_to_offsets(counts)[1:-1])
    ]
    assert (
        np.mean([bool(a & b) for a, b in zip(node_sets[::2], node_sets[1::2])]) >= 0.87
    )
    assert not any(a & b for a, b in zip(node_sets[1::2], node_sets[2::2]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_paths_have_unique_node_ids(threshold):
    forest = PathForest(threshold, 0.999, depth=15)
    shingles = np.random.default_rng(8).integers(2**64, size=50, dtype=np.uint64)
    nodes, _ = forest.descend(shingles, np.array([50]), *forest.roots(1), 5)
    assert len(set(nodes)) == len(nodes)


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [
        (SimilarityConfig(), near_dedup.TILE_SHINGLES),
        (SimilarityConfig(leaf_size=2, levels=1), 9_000),
    ],
    ids=["roomy", "crowded"],
)
def test_groups_near_threshold_match_brute_force(spark, monkeypatch, similarity, tile):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)
    rng = random.Random(8)
    texts = [
        apply_random_edits(random_text(n % 6, 120), rng.randrange(4), rng)
        for n in range(180)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng).upper())
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = near_duplicate_groups(documents(spark, rows), similarity)
    assert_same_rows(result.collect(), brute_force_near_dedup(rows))


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    result = near_duplicate_groups(documents(spark, rows))
    assert sorted(collect_tuples(result)) == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 79, 3, True),
    ]


def test_handles_large_near_duplicate_group_and_long_texts(spark):
    rng = random.Random(9)
    base_text = random_text(1, 200)
    long_text = random_text(2, 150_000)
    rows = [(n, apply_random_edits(base_text, n % 2, rng)) for n in range(3_000)]
    rows += [
        (-1, apply_random_edits(base_text, 12, rng)),
        (5_000, long_text),
        (5_001, apply_random_edits(long_text, 900, rng)),
    ]
    rows.append((5_002, long_text[: len(long_text) // 2]))
    groups = (
        near_duplicate_groups(documents(spark, rows)).groupBy("component_id").count()
    )
    assert dict(groups.collect()) == {-1: 1, 0: 3_000, 5_000: 2, 5_002: 1}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "TWO  texts"),
        (9_500, "one id"),
        (9_600, "no id here"),
        (9_700, ""),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    ).collect()
    dropped = [
        (9003, "twice the same row"),
        (9004, "one id"),
        (9004, "two texts"),
        (9_500, "one id"),
    ]
    assert_same_rows([(row.doc_id, row.text) for row in result] + dropped, rows)
    assert_extra_columns_unchanged(result)
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_merges_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    ids = random.Random(10).sample(range(1_000), 240)
    pairs = [
        *zip(ids[:149], ids[1:150]),
        *((ids[150], neighbor) for neighbor in ids[151:]),
    ]
    edges = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], components.LINKS
    )
    with working_tables(spark, "components") as checkpoint:
        result = collect_tuples(components.connected_components(edges, checkpoint))
    expected = brute_force_components(ids, pairs).items()
    assert sorted(result) == sorted(pair for pair in expected if pair[0] != pair[1])


def test_query_matches_sql(spark, data_dir):
    result = queries.near_duplicates(spark, data_dir)
    expected = run_duckdb_query(data_dir, queries_sql.NEAR_DUPLICATES, result.columns)
    assert_same_rows(result.collect(), expected)


def test_tie_break_on_same_id_and_text_is_order_independent(spark):
    rows = [(1, "the same text", source) for source in ("feed", "crawl", None)]
    deduped_rows = []
    for input_rows in (rows, rows[::-1]):
        docs = create_small_dataframe(
            spark, input_rows, "doc_id long, text string, source string"
        ).coalesce(1)
        deduped_rows += drop_near_duplicates(
            docs.selectExpr("*", "map(1, source) AS tags")
        ).collect()
    assert len(deduped_rows) == 2 and deduped_rows[0] == deduped_rows[1]


def test_skewed_doc_id_does_not_create_oversized_tiles(spark, monkeypatch):
    original_similar_pairs = near_dedup.similar_pairs

    def similar_pairs_with_size_limit(shingles, sizes, *args):
        if len(sizes) > 10:
            raise MemoryError(f"a tile of {len(sizes)} sets")
        return original_similar_pairs(shingles, sizes, *args)

    monkeypatch.setattr(near_dedup, "similar_pairs", similar_pairs_with_size_limit)
    rows = [(0 if n < 300 else n, random_text(n, 80)) for n in range(800)]
    rows += [(1_000 + n, random_text(n, 80) + " postscript") for n in range(100)]
    expected = [(doc_id, doc_id if doc_id < 1_000 else 0) for doc_id, _ in rows]
    groups = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(collect_tuples(groups, "doc_id", "component_id"), expected)
