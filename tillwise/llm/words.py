"""Tokenization of text batches into words and shingles, represented as 64-bit hashes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_numbers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes for tokenization. Both treat all non-ASCII bytes as word characters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: word byte spans, word hashes, and the offset of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return (
            window_hashes(self.hashes, width)[concat_ranges(self.offsets[:-1], counts)],
            counts,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``windows``, but a text with 1 to ``width - 1`` words yields a single shingle."""
        hashes, counts = self.windows(width)
        is_short = (counts == 0) & (self.counts > 0)
        if not is_short.any():
            return hashes, counts
        lengths = self.counts[is_short]
        word_hashes = self.hashes[concat_ranges(self.offsets[:-1][is_short], lengths)]
        positional_hashes = mix64(word_hashes + hash_numbers(concat_ranges(0, lengths)))
        text_hashes = np.add.reduceat(
            positional_hashes, lengths_to_offsets(lengths)[:-1]
        )
        return (
            np.insert(hashes, lengths_to_offsets(counts)[:-1][is_short], text_hashes),
            counts + is_short,
        )


@dataclass(frozen=True)
class Texts:
    """A batch of newline-terminated texts in one UTF-8 buffer. Nulls are treated as empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array."""
        items = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        return cls(b"\n".join([*items, b""]), lengths_to_offsets(lengths + 1))

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def words(self, class_table: bytes) -> Words:
        """Tokenize into maximal runs of bytes in a ``byte_class``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(self.flags(class_table), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            starts,
            ends,
            self.hash_spans(starts, ends),
            starts.searchsorted(self.offsets),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            chunk_counts = (lengths[long_spans] - 1) // 8
            chunk_indices = concat_ranges(1, chunk_counts)
            chunk_starts = (
                np.repeat(starts[long_spans], chunk_counts) + 8 * chunk_indices
            )
            chunk_lengths = np.minimum(
                np.repeat(ends[long_spans], chunk_counts) - chunk_starts, 8
            )
            chunk_hashes = mix64(
                (chunks[chunk_starts] & _LOW_BYTE_MASKS[chunk_lengths])
                + hash_numbers(chunk_indices)
            )
            hashes[long_spans] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
            )
        return hashes


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes. Return the unique hashes and their count per text."""
    offsets = lengths_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_hashes[is_first], segment_sums(is_first, offsets)
