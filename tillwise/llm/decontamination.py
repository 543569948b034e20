"""Detect benchmark items in training documents using MinHash containment search.

A short item in a long document has a Jaccard similarity near 0, so plain MinHash misses it.
Following Zhu et al., "LSH Ensemble" (VLDB 2016), items are partitioned by size in powers of two,
and each partition is matched against overlapping document windows of twice its size. Containment
then implies a lower bound on Jaccard similarity, which determines the partition's number of hash
functions. Every candidate is verified against the whole document's shingles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tillwise.llm import minhash
from tillwise.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tillwise.llm.batches import map_slices
from tillwise.llm.documents import DOC_KEY, keyed_texts, join_document_results
from tillwise.llm.words import ALPHANUMERIC, Texts, distinct
from tillwise.operators.joins import union_tables
from tillwise.sources.scratch import materialize, working_tables

# Approximate benchmark bytes per index shipped to tasks. Larger benchmarks are split into blocks.
BLOCK_BYTES = 16 * 1024**2
_BYTES_PER_ITEM = 256
_HASHES_AT_ONCE = 8
_MATCHES = "id long, variant long, item_id long, containment double"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their maximum ``containment``.

    ``benchmark`` has ``item_id`` and ``text``. Containment is the fraction of an item's distinct
    word shingles present in the document. Items match at or above ``threshold``, and documents with
    no match get a containment of 0. Punctuation and ASCII case are ignored. An item quoted
    contiguously is found with probability at least ``recall``, and every match is verified exactly.

    An item shorter than one shingle matches only documents with exactly the same words. Null texts
    and texts without words never match. Each row is evaluated on its own text, regardless of id.
    Item ids are deduplicated; an item with a null id flags the document but is not listed.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    items_df = benchmark.select(col("item_id").cast("long"), "text").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    n_blocks = total_bytes // BLOCK_BYTES + 1
    block_col = when(
        isnotnull("text"), pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    texts_df = keyed_texts(docs)
    with working_tables(docs.sparkSession, "decontamination") as checkpoint:
        match_dfs = []
        for block in range(n_blocks):
            block_items = items_df.filter(block_col == block).toArrow()
            index = _ItemIndex(block_items, shingle_words, threshold, recall)
            match_dfs.append(checkpoint(map_slices(texts_df, index.search, _MATCHES)))
        by_document = union_tables(match_dfs).groupBy(*DOC_KEY)
        results_df = by_document.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
        return join_document_results(
            docs, materialize(results_df, "contamination"), _contamination_columns
        )


def _contamination_columns(found: Column) -> dict[str, Column]:
    return {
        "contaminated": found.isNotNull(),
        "item_ids": coalesce(found["item_ids"], array()),
        "containment": coalesce(found["containment"], lit(0.0)),
    }


@dataclass(frozen=True)
class _Partition:
    """MinHash index of the items whose distinct shingles all occur within ``reach`` positions."""

    reach: int
    n_hashes: int
    items: np.ndarray
    minima: HashIndex

    def matches(
        self, block_minima: np.ndarray, hash_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and item index for each two-block window sharing a MinHash with an item.

        ``block_minima`` holds the minimum of every ``reach`` shingles, one row per hash function.
        """
        window_minima = np.minimum(block_minima[:, :-1], block_minima[:, 1:])
        keys = _minhash_keys(
            window_minima, hash_offset + np.arange(len(block_minima))[:, None]
        )
        positions, entries = self.minima.find(keys.ravel())
        return (
            positions % window_minima.shape[1] * self.reach,
            self.items[entries // self.n_hashes],
        )


class _ItemIndex:
    """Search index for one benchmark block, with exact shingle sets and size partitions."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: float, recall: float
    ):
        self._width = shingle_words
        self._threshold = threshold
        self._ids = items["item_id"].combine_chunks()
        shingles, counts = self._shingles(items["text"].combine_chunks())
        self._sets, self._sizes = distinct(shingles, counts)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        offsets = lengths_to_offsets(counts)
        block_sizes = np.array(
            [_shingle_window_size(shingles[a:b]) for a, b in zip(offsets, offsets[1:])],
            np.int64,
        )
        self._partitions = [
            self._partition(
                block_size, np.flatnonzero(block_sizes == block_size), recall
            )
            for block_size in np.unique(block_sizes[block_sizes > 0]).tolist()
        ]

    def search(self, batch: pa.RecordBatch) -> list:
        """Return the document key, item id and containment of every verified match."""
        shingles, counts = self._shingles(batch["text"])
        offsets = lengths_to_offsets(counts)
        doc_indices, item_indices = self._candidates(shingles, offsets)
        containment = np.empty(len(item_indices))
        for doc_idx in np.unique(doc_indices):
            doc_slice = slice(*doc_indices.searchsorted((doc_idx, doc_idx + 1)))
            sizes = self._sizes[item_indices[doc_slice]]
            in_doc = np.isin(
                self._sets_of(item_indices[doc_slice]),
                shingles[offsets[doc_idx] : offsets[doc_idx + 1]],
            )
            containment[doc_slice] = (
                segment_sums(in_doc, lengths_to_offsets(sizes)) / sizes
            )
        is_match = containment >= self._threshold
        keys = (batch[name].take(doc_indices[is_match]) for name in DOC_KEY)
        return [*keys, self._ids.take(item_indices[is_match]), containment[is_match]]

    def _partition(
        self, block_size: int, item_indices: np.ndarray, recall: float
    ) -> _Partition:
        sizes = self._sizes[item_indices]
        min_overlap = self._threshold * sizes.min()
        min_jaccard = min_overlap / (2 * block_size + sizes.min() - min_overlap)
        n_hashes = math.ceil(math.log(1 - recall) / math.log(1 - min_jaccard))
        signatures = minhash.compute_signatures(
            self._sets_of(item_indices), sizes, n_hashes
        )
        keys = _minhash_keys(signatures, np.arange(n_hashes))
        return _Partition(block_size, n_hashes, item_indices, HashIndex(keys.ravel()))

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return distinct (document, item) pairs. A window counts for every document it spans."""
        pairs = [np.empty((2, 0), np.int64)]
        max_block_size = max(
            (partition.reach for partition in self._partitions), default=1
        )
        values = np.pad(
            minhash.upper_32_bits(shingles),
            (0, 2 * max_block_size - len(shingles) % max_block_size),
        )
        values[len(shingles) :] = values[len(shingles) - 1]
        multipliers = minhash.hash_multipliers(
            max((p.n_hashes for p in self._partitions), default=0)
        )
        for hash_offset in range(
            0, len(multipliers) if len(shingles) else 0, _HASHES_AT_ONCE
        ):
            minima = (
                multipliers[hash_offset : hash_offset + _HASHES_AT_ONCE, None] * values
            )
            block_size = 1
            for partition in (p for p in self._partitions if hash_offset < p.n_hashes):
                while block_size < partition.reach:
                    minima = np.minimum(minima[:, ::2], minima[:, 1::2])
                    block_size = 2 * block_size
                starts, item_indices = partition.matches(minima, hash_offset)
                first_doc, last_doc = offsets[1:-1].searchsorted(
                    (starts, starts + 2 * block_size), "right"
                )
                n_docs = last_doc - first_doc + 1
                pairs.append(
                    np.stack(
                        (
                            concat_ranges(first_doc, n_docs),
                            np.repeat(item_indices, n_docs),
                        )
                    )
                )
        return np.unique(np.concatenate(pairs, axis=1), axis=1)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Texts.of(texts).lower().words(ALPHANUMERIC).shingles(self._width)

    def _sets_of(self, item_indices: np.ndarray) -> np.ndarray:
        return self._sets[
            concat_ranges(self._starts[item_indices], self._sizes[item_indices])
        ]


def _shingle_window_size(shingles: np.ndarray) -> int:
    """Return the smallest power-of-two prefix length covering all distinct shingles; 0 if empty."""
    if not len(shingles):
        return 0
    return 2 ** int(np.unique(shingles, return_index=True)[1].max()).bit_length()


def _minhash_keys(minima: np.ndarray, hash_indices: np.ndarray) -> np.ndarray:
    return minima + (hash_indices << 32)
