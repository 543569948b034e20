"""NumPy helpers for hashing and for ragged arrays (many short sequences in one flat array)."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_numbers(numbers: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    return mix64((numbers.astype(np.uint64) + 1) * GOLDEN_RATIO_64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` values, in about log2(width) passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(GOLDEN_RATIO_64, current_width, 2**64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + values[current_width:]
            current_width += 1
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each flattened element, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(change_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a mask of where adjacent elements differ."""
    bounds = np.flatnonzero(np.concatenate(([True], change_mask, [True])))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    edges = np.concatenate((starts, ends))
    order = np.argsort(edges, kind="stable")
    depth = lengths_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(depth > 0, np.diff(edges[order], prepend=0, append=size))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


class HashIndex:
    """A static index of hashes. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._mask = 2 ** min(len(hashes).bit_length() + 6, 24) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[hashes & self._mask] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of all matches in ``queries`` (ascending) and the indexed array."""
        candidates = np.flatnonzero(
            self._present.take((queries & self._mask).astype(np.intp))
        )
        starts = np.searchsorted(self._sorted, queries[candidates], "left")
        counts = np.searchsorted(self._sorted, queries[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
