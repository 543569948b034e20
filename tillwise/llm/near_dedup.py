"""Near-duplicate detection with a chosen-path set similarity join.

Documents with identical shingle sets are collapsed to one representative, which then traverses the
trees of a ``PathForest``, a few levels per pass. In each pass:

- a node whose members are already in one connected component is skipped;
- a node with few members outside its largest component compares those against all members;
- any other node compares its members against a single pivot, which connects a large cluster of
  near duplicates in linear time, and is split further. At the last level it falls back to a full
  comparison.

Comparisons use the full shingle sets, run in bounded-size tiles, and return only spanning edges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    min_by,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.arrays import mix64, lengths_to_offsets
from tillwise.llm.batches import list_column, list_lengths, map_slices
from tillwise.llm.chosen_path import PathForest, similar_pairs
from tillwise.llm.components import LINKS, connected_components, build_star_edges
from tillwise.llm.words import NOT_SPACE, Texts, distinct
from tillwise.operators.joins import join_to_aggregate
from tillwise.operators.ordering import get_top_n
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import materialize, working_tables

# Approximate number of shingles per side of a tile, including a fixed overhead for each set.
TILE_SHINGLES = 500_000
_SET_OVERHEAD = 1_000

# Texts that share an id traverse the trees as separate members, so that no id becomes a hot key.
_MEMBER = ["doc_id", "variant"]
_PATHS = "doc_id long, variant int, n_shingles long, nodes array<long>"
_SKETCHES = f"{_PATHS}, high long, low long"
_SETS = "doc_id long, variant int, shingles array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. ``recall`` is the minimum probability of finding a match; the worst case is a
    pair exactly at the threshold whose nodes stay crowded for all ``passes`` of ``levels`` each. A
    node is crowded if it has more than ``leaf_size`` members outside its largest component.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 250
    levels: int = 5
    passes: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if min(self.shingle_words, self.leaf_size, self.levels, self.passes) < 1:
            raise ValueError(
                "shingle_words, leaf_size, levels and passes must be positive"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in the connected component, and that document is kept. Words
    are split on ASCII whitespace, with A to Z lowercased. A text with too few words is one shingle;
    a null or blank text has none and matches nothing. Rows that share an id are treated as one
    document with the matches of all its texts. A row with a null id matches nothing, has a null
    component and is kept.
    """
    depth = similarity.levels * similarity.passes
    forest = PathForest(similarity.threshold, similarity.recall, depth)
    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )
    with working_tables(docs.sparkSession, "near-dedup") as keep:
        sketches = keep(
            map_slices(texts, partial(_compute_sketches, similarity, forest), _SKETCHES)
        )
        representatives, duplicate_edges = _collapse_exact_duplicates(sketches, keep)
        edges = _similarity_join(representatives, texts, similarity, forest, keep)
        roots = connected_components(edges.union(duplicate_edges), keep)
        rows_with_id = sketches.filter("doc_id IS NOT NULL").join(
            roots, "doc_id", "left"
        )
        rows = rows_with_id.unionByName(
            sketches.filter("doc_id IS NULL"), allowMissingColumns=True
        )
        component_id = coalesce("root", "doc_id").alias("component_id")
        groups = rows.select(
            "doc_id", "n_shingles", component_id, isnull("root").alias("kept")
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated by non-null ``doc_id``.

    The first row by text, then by a hash of the other columns, is kept regardless of partitioning.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduplicated = get_top_n(rows, ["row.text", tiebreaker], 1, by=["doc_id"]).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _collapse_exact_duplicates(
    sketches: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the paths of each shingle set's lowest-id document, and its duplicates' edges to it."""
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    shared_aggs = (first(name).alias(name) for name in ("n_shingles", "nodes"))
    root_aggs = F.min("doc_id").alias("root"), min_by("variant", "doc_id").alias(
        "variant"
    )
    representatives = keep(
        eligible.groupBy("high", "low").agg(*root_aggs, *shared_aggs)
    )
    duplicates = eligible.join(representatives, ["high", "low"]).filter(
        "doc_id != root"
    )
    paths = representatives.selectExpr(
        "root AS doc_id", "variant", "n_shingles", "nodes"
    )
    return paths, keep(duplicates.select("doc_id", "root"))


def _similarity_join(
    paths: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    forest: PathForest,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges that connect all similar documents, starting from each one's current nodes."""
    # The label is the member's component id. Each document starts in its own component.
    members = keep(_node_members(paths, having=count("*") > 1)).withColumn(
        "label", col("doc_id")
    )
    candidate_texts = texts.join(
        members.select(_MEMBER).distinct(), _MEMBER, "left_semi"
    ).distinct()
    shingle_sets = keep(
        map_slices(candidate_texts, partial(_shingle_set_columns, similarity), _SETS)
    )
    edges = create_small_dataframe(texts.sparkSession, [], LINKS)
    for passes_left in reversed(range(similarity.passes)):
        is_crowded = (col("outsiders") > similarity.leaf_size) & lit(passes_left > 0)
        members = join_to_aggregate(members, _select_pivots(members), ["node"])
        members = keep(members.withColumn("crowded", is_crowded))
        edges = edges.unionByName(
            keep(_compare_candidates(members, shingle_sets, similarity.threshold))
        )
        pending = members.filter("crowded")
        if not pending.count():
            break
        edges = connected_components(edges, keep)
        frontier = pending.groupBy(_MEMBER).agg(collect_set("node").alias("nodes"))
        expanded = map_slices(
            frontier.join(shingle_sets, _MEMBER),
            partial(_expand_paths, similarity, forest),
            _PATHS,
            "shingles",
        )
        labelled = expanded.join(edges, "doc_id", "left").withColumn(
            "label", nvl("root", "doc_id")
        )
        members = _node_members(
            keep(labelled.drop("root")), having=F.min("label") < F.max("label")
        )
    return edges


def _node_members(paths: DataFrame, having: Column) -> DataFrame:
    """Explode to one row per document and node, keeping nodes that pass the ``having`` aggregate."""
    members = paths.withColumn("node", explode("nodes")).drop("nodes")
    selected_nodes = (
        members.groupBy("node")
        .agg(having.alias("chosen"))
        .filter("chosen")
        .select("node")
    )
    return join_to_aggregate(members, selected_nodes, ["node"], "left_semi")


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select a pivot from each node's largest component.

    ``main`` is that component's label, ``pivot`` is the hash of its first member, and ``outsiders``
    is the number of members in the node's other components.
    """
    components = members.groupBy("node", "label").agg(
        count("*").alias("size"), F.min(struct(_MEMBER)).alias("first")
    )
    sort_key = struct(-col("size"), "first")
    return components.groupBy("node").agg(
        min_by("label", sort_key).alias("main"),
        xxhash64(min_by("first", sort_key)).alias("pivot"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )


def _compare_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare each node's probes with all its members.

    The same documents co-occur in many nodes, so nodes with the same pivot are grouped and each
    shingle set is shuffled per group rather than per node. Probes and members are hash-partitioned
    into blocks, and each pair of blocks is one tile.
    """
    group_keys = ["pivot", "crowded"]
    member_hash = xxhash64(struct(_MEMBER))
    is_probe = when(col("crowded"), member_hash == col("pivot")).otherwise(
        expr("label != main")
    )
    group_members = members.groupBy(*group_keys, *_MEMBER).agg(
        F.max(is_probe).alias("probe"),
        (F.max("n_shingles") + _SET_OVERHEAD).alias("weight"),
    )
    block_counts = group_members.groupBy(*group_keys).agg(
        ceil(F.sum(when(col("probe"), col("weight"))) / TILE_SHINGLES).alias("rows"),
        ceil(F.sum("weight") / TILE_SHINGLES).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row = pmod(member_hash, n_rows)
    column = pmod(member_hash, n_columns)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiled = join_to_aggregate(group_members, block_counts, group_keys).withColumn(
        "tile", explode(tiles)
    )
    assignments = tiled.select(
        *group_keys,
        "tile",
        *_MEMBER,
        (col("probe") & (expr("tile div columns") == row)).alias("left"),
        (col("tile") % n_columns == column).alias("right"),
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        side_indices = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        left, right = similar_pairs(
            *_flatten_hash_lists(tile["shingles"].combine_chunks()),
            *side_indices,
            threshold,
        )
        ids = tile["doc_id"].to_numpy()
        return build_star_edges(ids[left], ids[right])

    return (
        assignments.join(shingle_sets, _MEMBER)
        .groupBy(*group_keys, "tile")
        .applyInArrow(find_edges, LINKS)
    )


def _compute_sketches(
    similarity: SimilarityConfig, forest: PathForest, rows: pa.RecordBatch
) -> list:
    """Compute each shingle set's size, first-pass nodes and 128-bit fingerprint."""
    shingles, sizes = _shingle_sets(similarity, rows["text"])
    non_empty = np.flatnonzero(sizes)
    node_counts, high, low = np.zeros((3, len(sizes)), np.int64)
    roots = forest.roots(len(non_empty))
    nodes, node_counts[non_empty] = forest.descend(
        shingles, sizes[non_empty], *roots, similarity.levels
    )
    starts = lengths_to_offsets(sizes)[non_empty]
    high[non_empty] = np.add.reduceat(shingles, starts).view(np.int64)
    low[non_empty] = np.add.reduceat(mix64(shingles), starts).view(np.int64)
    return [
        *map(rows.column, _MEMBER),
        sizes,
        list_column(node_counts, nodes.view(np.int64)),
        high,
        low,
    ]


def _expand_paths(
    similarity: SimilarityConfig, forest: PathForest, rows: pa.RecordBatch
) -> list:
    shingles, sizes = _flatten_hash_lists(rows["shingles"])
    nodes, node_counts = forest.descend(
        shingles, sizes, *_flatten_hash_lists(rows["nodes"]), similarity.levels
    )
    return [
        *map(rows.column, _MEMBER),
        sizes,
        list_column(node_counts, nodes.view(np.int64)),
    ]


def _shingle_set_columns(similarity: SimilarityConfig, rows: pa.RecordBatch) -> list:
    shingles, sizes = _shingle_sets(similarity, rows["text"])
    return [*map(rows.column, _MEMBER), list_column(sizes, shingles.view(np.int64))]


def _shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return distinct(
        *Texts.of(texts).lower().words(NOT_SPACE).shingles(similarity.shingle_words)
    )


def _flatten_hash_lists(hash_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_lists.flatten().to_numpy().view(np.uint64), list_lengths(hash_lists)
