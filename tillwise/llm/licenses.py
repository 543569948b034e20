"""Detect licence notices in documents using a positional inverted index of rare words.

Spark first computes the document frequency of each template word. Only the words with the highest
inverse document frequency are indexed for each template, but enough that any match must contain
two. A document's words are looked up in the index, and each posting votes for a template start
position. Candidates with enough votes are verified against the key phrases and required coverage.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import HashIndex
from tillwise.llm.batches import with_computed_columns, map_slices
from tillwise.llm.license_notices import LICENSE_NAMES, NOTICES, Notice
from tillwise.llm.words import ALPHANUMERIC, Texts

# Maximum positional shift allowed within a notice due to inserted or deleted words.
MAX_WORD_DRIFT = 4
_MIN_VOTES = 2
_MATCHES_SCHEMA = (
    "matches array<struct<notice int, label string, start long, score double>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NAMES + NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``matches`` columns, with matches ordered by notice and then position.

    Each match has the ``notice`` index, the ``label``, the zero-based word offset as ``start``, and
    the fraction of the notice's words matched as ``score``. Words are runs of letters, digits and
    non-ASCII characters, with ASCII letters lowercased. Each row is scanned in full and
    independently, regardless of id; a null or empty text has no words and no matches.
    """
    templates = [_Template.of(notice) for notice in notices]
    index = _RareWordIndex(templates, _document_frequencies(docs, templates))
    return with_computed_columns(docs, index.scan, f"n_words long, {_MATCHES_SCHEMA}")


@dataclass(frozen=True)
class _Template:
    """A notice tokenized into word hashes. A match must contain at least ``needed`` of them."""

    label: str
    words: list[int]
    key_phrases: list[list[int]]
    needed: int

    @classmethod
    def of(cls, notice: Notice) -> "_Template":
        words, *phrases = (
            Texts.of(pa.array([text])).lower().words(ALPHANUMERIC).hashes.tolist()
            for text in (notice.text, *notice.key_phrases)
        )
        if not (words and all(phrases) and 0 < notice.coverage <= 1):
            raise ValueError(
                f"the notice for {notice.label} needs words and a coverage in (0, 1]"
            )
        return cls(
            notice.label, words, phrases, math.ceil(notice.coverage * len(words))
        )

    @property
    def drift(self) -> int:
        return 0 if self.needed == len(self.words) else MAX_WORD_DRIFT

    def match(self, doc_words: np.ndarray, start: int) -> tuple[int, float] | None:
        """Return the word offset and score of a match near ``start``, or None."""
        window_start = max(start - self.drift, 0)
        window = doc_words[
            window_start : max(start + len(self.words) + self.drift, 0)
        ].tolist()
        if window == self.words:
            return window_start, 1.0
        if not all(_contains_phrase(window, phrase) for phrase in self.key_phrases):
            return None
        blocks = SequenceMatcher(
            None, window, self.words, autojunk=False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        return (
            (window_start + blocks[0].a, n_matched / len(self.words))
            if n_matched >= self.needed
            else None
        )


class _RareWordIndex:
    """Inverted index from each template's rarest words to (template, position) postings."""

    def __init__(self, templates: list[_Template], frequencies: Mapping[int, int]):
        self._templates = templates
        words, postings = [], []
        for template_idx, template in enumerate(templates):
            by_frequency = sorted(
                enumerate(template.words), key=lambda pair: frequencies[pair[1]]
            )
            for position, word in by_frequency[
                : len(by_frequency) - template.needed + _MIN_VOTES
            ]:
                words.append(word)
                postings.append(
                    (
                        template_idx,
                        position,
                        template.drift,
                        min(_MIN_VOTES, template.needed),
                    )
                )
        self._words = HashIndex(np.array(words, np.uint64))
        self._postings = np.array(postings, np.int64).reshape(-1, 4)

    def scan(self, texts: pa.Array) -> list:
        words = Texts.of(texts).lower().words(ALPHANUMERIC)
        doc_scores = [{} for _ in range(len(texts))]
        for doc_idx, template_idx, start in self._candidates(
            words.hashes, words.offsets
        ):
            doc_words = words.hashes[
                words.offsets[doc_idx] : words.offsets[doc_idx + 1]
            ]
            if match := self._templates[template_idx].match(doc_words, start):
                key = (template_idx, self._templates[template_idx].label, match[0])
                doc_scores[doc_idx][key] = max(
                    doc_scores[doc_idx].get(key, 0), match[1]
                )
        return [
            words.counts,
            [sorted((*key, scores[key]) for key in scores) for scores in doc_scores],
        ]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield each (document, template, start) with enough votes within the drift tolerance."""
        hit_positions, entries = self._words.find(hashes)
        template_indices, template_positions, drifts, min_votes = self._postings[
            entries
        ].T
        doc_indices = offsets.searchsorted(hit_positions, "right") - 1
        votes = np.stack(
            (
                doc_indices,
                template_indices,
                hit_positions - offsets[doc_indices] - template_positions,
            ),
            axis=1,
        )
        order = np.lexsort(votes.T[::-1])
        votes = votes[order]
        is_candidate = min_votes[order] == 1
        deltas = np.diff(votes, axis=0)
        is_candidate[:-1] |= ~deltas[:, :2].any(axis=1) & (
            deltas[:, 2] <= drifts[order][:-1]
        )
        yield from np.unique(votes[is_candidate], axis=0).tolist()


def _document_frequencies(
    docs: DataFrame, templates: list[_Template]
) -> dict[int, int]:
    """Count the documents that contain each template word."""
    vocabulary = sorted({word for template in templates for word in template.words})
    index = HashIndex(np.array(vocabulary, np.uint64))

    def count_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(batch["text"]).lower().words(ALPHANUMERIC)
        positions, entries = index.find(words.hashes)
        word_doc_pairs = np.unique(
            entries << 32 | words.offsets.searchsorted(positions, "right")
        )
        return np.unique(word_doc_pairs >> 32, return_counts=True)

    partial_counts = map_slices(
        docs.select("text"), count_documents, "word int, texts long"
    )
    counts = dict(partial_counts.groupBy("word").sum("texts").collect())
    return {word: counts.get(word_idx, 0) for word_idx, word in enumerate(vocabulary)}


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (start for start, word in enumerate(words) if word == phrase[0])
    return any(words[start : start + len(phrase)] == phrase for start in starts)
