"""SentencePiece BPE encoding and decoding, using dynamic programming over word prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two pieces. Each prefix of a word
therefore has a unique last piece: of the pieces ending there, the one compatible with the last
piece of the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each position, a
table stores each prefix's last piece, and backtracking from the end of the word gives the ids.

Text is split into words wherever no piece contains the two adjacent bytes. Each task caches its
word encodings.
"""

import math
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillwise.llm.arrays import lengths_to_offsets, segment_sums
from tillwise.llm.batches import with_computed_columns, list_column, list_lengths

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REMEMBERED = 500_000
_NO_PIECE = -1
# Map each surrogateescape code point (one per undecodable byte) to a replacement character.
_STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


@dataclass(frozen=True)
class PieceModel:
    """A BPE tokeniser for DataFrame columns. Its vocabulary stores space marks as plain spaces.

    Rows are processed independently and texts are never truncated. A null text is treated as empty
    and has no ids, and null ids decode to an empty string. Each invalid UTF-8 byte is treated as a
    replacement character.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    prefix: str

    @classmethod
    def load(cls, name: str, model_dir: str | None = None) -> "PieceModel":
        """Load a model from ``model_dir`` (default: the ``TOKENIZER_DIR`` environment variable).

        The model must use BPE with byte fallback and apply no normalisation except to spaces.
        """
        path = os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, byte_ids, surfaces = {}, [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        model = cls(
            ids, scores, sorted(byte_ids, key=surfaces.__getitem__), surfaces, prefix
        )
        if not _is_supported(model, processor):
            raise ValueError(
                f"{name} is not a plain merge-type model with byte fallback"
            )
        return model

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column, without BOS or EOS tokens."""
        codec = _Codec(self)
        return with_computed_columns(
            docs, lambda texts: [codec.encode(texts)], "token_ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, skipping control, null and invalid ids."""
        codec = _Codec(self)
        return with_computed_columns(
            encoded, lambda ids: [codec.decode(ids)], "decoded string", ["token_ids"]
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
        codec = _Codec(self)

        def encode_and_decode(texts: pa.Array) -> list:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return with_computed_columns(
            docs, encode_and_decode, "token_ids array<int>, decoded string"
        )


class _BoundedCache(dict):
    """A memoisation cache that is cleared when it reaches its size limit."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self._function(key)
        return value


class _Codec:
    """A per-task encoder and decoder with lazily built lookup tables and caches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._word_ids = _BoundedCache(self._encode_word)
        self._compatible = _BoundedCache(self._is_compatible)

    def encode(self, texts: pa.Array) -> pa.Array:
        space_mark = SPACE_MARK.encode()
        prefix = self._model.prefix.encode()
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalised = [
            prefix + text.replace(space_mark, b" ") if text else b""
            for text in raw_texts
        ]
        data = b"".join(normalised)
        offsets = lengths_to_offsets(np.array([len(text) for text in normalised]))
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            codes[:-1].astype(np.intp) << 8 | codes[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        packed_ids = map(
            self._word_ids.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
        )
        encoded_words = pa.array(packed_ids, pa.binary()).take(words.indices)
        byte_lengths = segment_sums(
            pc.binary_length(encoded_words).to_numpy(),
            word_offsets.searchsorted(offsets),
        )
        ids = np.frombuffer(encoded_words.buffers()[2][: byte_lengths.sum()], np.intc)
        return list_column(byte_lengths // ids.itemsize, ids)

    def decode(self, id_lists: pa.Array) -> list[str]:
        surfaces, has_prefix = self._surfaces
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
        pieces = list_column(list_lengths(id_lists), surfaces.take(ids))
        joined = pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
        # Strip the dummy prefix space added during encoding from the first non-empty piece.
        non_empty = np.append(
            np.flatnonzero(pc.binary_length(pieces.values).to_numpy()), len(ids)
        )
        first_indices = non_empty[
            non_empty.searchsorted(pieces.offsets.to_numpy()[:-1])
        ]
        prefix_lengths = np.append(has_prefix[ids], False)[first_indices].tolist()
        return [
            _decode_utf8(data[start:]) for data, start in zip(joined, prefix_lengths)
        ]

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """Each id's bytes and whether they start with the prefix, plus an entry for invalid ids."""
        model = self._model
        has_prefix = np.zeros(len(model.surfaces) + 1, bool)
        for piece, piece_id in model.ids.items():
            has_prefix[piece_id] = piece[0] == model.prefix
        return pa.array([*model.surfaces, b""]), has_prefix

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table of the byte pairs that span a character boundary and occur in no piece."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        pieces = map(str.encode, self._model.ids)
        for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            table[pair] = False
        return table.ravel()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._model.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def _encode_word(self, data: bytes) -> bytes:
        word = _decode_utf8(data)
        # last_piece[i] is the final piece of word[:i + 1], or empty if word[i] is out of vocabulary.
        # last_piece[-1] is also empty and is a sentinel for the empty prefix.
        last_piece = [""] * (len(word) + 1)
        compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            if not last_piece[end] and (
                len(piece) == 1 or compatible[last_piece[end - len(piece)], piece]
            ):
                last_piece[end] = piece
        model, ids, end = self._model, array("i"), len(word) - 1
        while end >= 0:
            if piece := last_piece[end]:
                ids.append(model.ids[piece])
            else:
                ids.extend(
                    model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
            end -= len(piece) or 1
        ids.reverse()
        return ids.tobytes()

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Check that BPE reproduces the pair, merging by highest score and then leftmost first."""
        left, right = pair
        get_score = self._model.scores.get
        no_merge = -math.inf
        symbols = list(left + right)
        boundary = len(left) - 1
        merge_scores = [
            get_score(merged, no_merge) for merged in map(add, symbols, symbols[1:])
        ]
        while (best_score := max(merge_scores, default=no_merge)) > no_merge:
            index = merge_scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], no_merge
                )
        return symbols[-1] == right


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_STRAY_BYTES)


def _is_supported(
    model: PieceModel, source: sentencepiece.SentencePieceProcessor
) -> bool:
    """Check that the vocabulary is supported and that encoding agrees with SentencePiece.

    The sample text is one that a normaliser would change, so normalising models are rejected.
    """
    sample_text = "  Unbelievably \N{LATIN SMALL LIGATURE FI}ne\N{NO-BREAK SPACE}tokenisations\t 12\n"
    return (
        len(model.byte_ids) == 256
        and set("".join(model.ids)) <= model.ids.keys()
        and _Codec(model).encode(pa.array([sample_text])).to_pylist()
        == [source.encode(sample_text)]
    )
