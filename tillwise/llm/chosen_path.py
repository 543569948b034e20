"""Candidate generation and exact verification for the chosen-path set similarity join.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
node of a random tree samples 1 / threshold MinHash functions on average, and assigns each of its
sets to one child per function, keyed by the set's MinHash value. Two sets at the threshold share
one node per level in expectation, while collisions between less similar sets decay exponentially.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np

from tillwise.llm import minhash
from tillwise.llm.arrays import hash_numbers, mix64, parent_indices, concat_ranges

SIGNATURE_LENGTH = 128
_MAX_CELLS_PER_CHUNK = 2**22


@dataclass(frozen=True)
class PathForest:
    """Independent chosen-path trees, with the tree count chosen to meet a target recall.

    ``recall`` is the probability that a pair at the threshold shares a node at ``depth``. Pairs
    that are more similar, or are compared nearer the root, have a much lower false negative rate.
    """

    threshold: float
    recall: float
    depth: int

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for the target recall, allowing for MinHash sampling error."""
        n_hashes = SIGNATURE_LENGTH
        threshold = self.threshold
        n_matches = np.arange(n_hashes + 1)
        binomial_coeffs = np.array(
            [math.comb(n_hashes, k) for k in range(n_hashes + 1)], float
        )
        pmf = (
            binomial_coeffs
            * threshold**n_matches
            * (1 - threshold) ** (n_hashes - n_matches)
        )
        min_branches, extra_prob = divmod(1 / threshold, 1)
        survival_prob = np.ones(n_hashes + 1)
        for _ in range(self.depth):
            miss_prob = 1 - n_matches / n_hashes * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return next(
            n for n in count(1) if pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def roots(self, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the root node ids, repeated for each set, and the number of roots per set."""
        # Hash once more than branch indices, or (tree a, branch b) would equal (tree b, branch a).
        root_ids = mix64(hash_numbers(np.arange(self.trees)))
        return np.tile(root_ids, n_sets), np.full(n_sets, self.trees)

    def descend(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        nodes: np.ndarray,
        node_counts: np.ndarray,
        n_levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend ``n_levels`` from each set's nodes. Return the new nodes and counts per set."""
        signatures = minhash.compute_signatures(shingles, sizes, SIGNATURE_LENGTH)
        set_indices = parent_indices(node_counts)
        for _ in range(n_levels):
            # The node id is a hash that seeds the sampling, so all its sets use the same functions.
            n_branches = (1 / self.threshold + (nodes >> 11) / 2.0**53).astype(np.int64)
            set_indices = np.repeat(set_indices, n_branches)
            seeds = mix64(
                np.repeat(nodes, n_branches)
                + hash_numbers(concat_ranges(0, n_branches))
            )
            nodes = mix64(
                seeds + hash_numbers(signatures[set_indices, seeds % SIGNATURE_LENGTH])
            )
        return nodes, np.bincount(set_indices, minlength=len(sizes))


def similar_pairs(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) set index pairs with exact Jaccard similarity >= ``threshold``."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_duplicate = sorted_shingles[1:] == sorted_shingles[:-1]
    equals_prev = np.insert(is_duplicate, 0, False)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    rows = parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    # Compute intersection sizes as products of the set-by-shingle incidence matrix, in chunks.
    intersection = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(_MAX_CELLS_PER_CHUNK // len(sizes), 1)
    for offset in range(0, n_columns, chunk_width):
        start, end = columns.searchsorted((offset, offset + chunk_width))
        chunk = np.zeros((len(sizes), min(chunk_width, n_columns - offset)), np.float32)
        chunk[rows[start:end], columns[start:end] - offset] = 1
        intersection += (chunk[left] @ chunk[right].T).astype(np.int64)

    ratio = Fraction(threshold).limit_denominator(1_000_000)
    union = sizes[left, None] + sizes[right] - intersection
    left_indices, right_indices = np.nonzero(
        intersection * ratio.denominator >= union * ratio.numerator
    )
    return left[left_indices], right[right_indices]
