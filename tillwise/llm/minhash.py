"""MinHash hash functions and signature computation."""

import numpy as np

from tillwise.llm.arrays import hash_numbers, lengths_to_offsets


def hash_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each a pseudorandom permutation of well-mixed hashes."""
    return upper_32_bits(hash_numbers(np.arange(count))) | 1


def upper_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the upper halves of 64-bit hashes, which are twice as fast to multiply and compare."""
    return (hashes >> 32).astype(np.uint32)


def compute_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return MinHash signatures of length ``n_hashes``, one row per set. Sets must be non-empty."""
    hashes = upper_32_bits(shingles)
    starts = lengths_to_offsets(set_sizes)[:-1]
    signatures = np.empty((n_hashes, len(set_sizes)), np.uint32)
    for row, multiplier in zip(signatures, hash_multipliers(n_hashes)):
        np.minimum.reduceat(hashes * multiplier, starts, out=row)
    return signatures.T
