"""Connected components of a document graph given as an edge list."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillwise.operators.joins import join_to_aggregate

# Each edge points from a document to one with a smaller id.
LINKS = "doc_id long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each document to its root, the smallest id in its component. Roots have no output row.

    ``edges`` must be materialized, and ``keep`` materializes intermediate results. Each task first
    contracts a bounded partition of the edges. Pointer jumping then merges components across
    partitions using only aggregations and joins, so no task has to hold a whole component.
    """
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    edges = keep(edges.repartition(n_partitions).mapInArrow(_contract_partition, LINKS))
    while not _is_star_forest(edges):
        edges = keep(_jump_pointers(edges))
    return edges


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce id pairs to one edge from each non-root id to the smallest id in its component."""
    ids, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = inverse.reshape(2, -1)
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    has_parent = ids[roots] != ids
    return pa.table({"doc_id": ids[has_parent], "root": ids[roots[has_parent]]})


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield from build_star_edges(
            edges["doc_id"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = edges.selectExpr(
        "stack(2, doc_id, 1, 0, root, 0, 1) AS (node, source, target)"
    )
    roles_df = endpoints_df.groupBy("node").agg(
        (F.sum("source") + F.max("target")).alias("roles")
    )
    return roles_df.filter("roles > 1").count() == 0


def _jump_pointers(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's parent, and move a node's extra edges to its parent."""
    parents_df = edges.groupBy("doc_id").agg(F.min("root").alias("parent"))
    joined_df = join_to_aggregate(edges, parents_df, ["doc_id"])
    joined_df = join_to_aggregate(
        joined_df, parents_df.toDF("root", "above"), ["root"], "left"
    )
    source = when(col("root") == col("parent"), col("doc_id")).otherwise(col("parent"))
    target = coalesce("above", "root")
    redirected_df = joined_df.select(greatest(source, target), least(source, target))
    return redirected_df.toDF("doc_id", "root").filter("doc_id != root").distinct()
