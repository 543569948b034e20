"""Shared training utilities for text classifiers: labelled document sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.batches import with_computed_columns
from tillwise.llm.words import NOT_SPACE, Texts
from tillwise.operators.ordering import get_top_n

_FAMILY_SHINGLE_WORDS = 5


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Rows with a null id, label or text are dropped, and each document takes its highest label. Texts
    are deduplicated by label and minimum shingle hash, so that a model does not overfit to the
    wording of a heavily duplicated document.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    unique_docs = get_top_n(labelled_docs, ["text"], 1, by=["doc_id"])
    docs_with_minhash = with_computed_columns(
        unique_docs, _min_shingle_hashes, "family long"
    )
    return get_top_n(docs_with_minhash, ["doc_id"], 1, by=["family", "label"]).drop(
        "family", "place"
    )


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping each parameter to its lower bound."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / steps) * direction, lower_bound
        )
    return params


def _min_shingle_hashes(texts: pa.Array) -> list[np.ndarray]:
    shingles, counts = (
        Texts.of(texts).lower().words(NOT_SPACE).shingles(_FAMILY_SHINGLE_WORDS)
    )
    min_hashes = np.zeros(len(counts), np.uint64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        shingles, lengths_to_offsets(counts)[:-1][counts > 0]
    )
    return [min_hashes.view(np.int64)]
