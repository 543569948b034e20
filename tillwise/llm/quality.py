"""Document quality filtering based on line-level boilerplate detection.

A conditional random field (CRF) labels each line as content or boilerplate from its surface
features and its neighbours' labels. Two heuristic rules also apply: a minimum word count and a
limit on repetition. Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, xxhash64

from tillwise.llm.arrays import (
    HashIndex,
    coverage_mask,
    hash_numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from tillwise.llm.batches import with_computed_columns, list_column, map_slices
from tillwise.llm.crf import LinearChainCRF, fit_crf
from tillwise.llm.training import labelled_sample
from tillwise.llm.words import NOT_SPACE, Texts, byte_class
from tillwise.operators.joins import join_to_aggregate
from tillwise.sources.scratch import working_tables

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_UPPER, _DIGIT, _PUNCTUATION = map(
    byte_class, (rb"[A-Z]", rb"[0-9]", rb"[!-/:-@\[-`{-~]")
)
_SENTENCE_ENDS = tuple(b".?")
_SHORT_WORD = 3
_SHORT_LINE = 20
_NUM_FEATURES = 16
_CHAIN_LINES = 64

_ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, boilerplate_lines array<int>, content_share double, kept boolean"""
_EXAMPLES_SCHEMA = (
    "doc_id long, label int, line int, hash long, n_words long, features array<double>"
)


@dataclass(frozen=True)
class QualityModel:
    """A quality filter backed by a CRF that labels lines as content (true) or boilerplate."""

    labeller: LinearChainCRF

    def assess(self, docs: DataFrame, min_content_share: float = 0.5) -> DataFrame:
        """Add text statistics, line labels and a ``kept`` flag to each row.

        Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. The
        statistics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
        ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated
        5-grams). ``base_failed`` is true if a heuristic rule fails. ``boilerplate_lines`` holds
        zero-based line numbers, and ``content_share`` is the fraction of word characters that are
        in content lines.

        Each row is scored independently on its full text, regardless of its id. A null or blank
        text has all-zero statistics and is not kept.
        """

        def assess_batch(texts: pa.Array) -> list:
            lines = _Lines(texts)
            is_content = self.labeller.decode(
                lines.features(), lines.counts[lines.counts > 0]
            )
            (
                n_words,
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
                content_chars,
            ) = (
                segment_sums(values, lengths_to_offsets(lines.counts))
                for values in (*lines.statistics(), lines.chars * is_content)
            )
            base_failed = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
            )
            content_share = content_chars / np.maximum(word_chars, 1)
            n_boilerplate = segment_sums(~is_content, lengths_to_offsets(lines.counts))
            boilerplate = list_column(n_boilerplate, lines.numbers[~is_content])
            kept = ~base_failed & (content_share >= min_content_share)
            return [
                n_words,
                word_chars,
                n_symbols,
                n_dup_lines,
                n_repeat_words,
                base_failed,
                boilerplate,
                content_share,
                kept,
            ]

        return with_computed_columns(docs, assess_batch, _ASSESSMENT_SCHEMA)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    min_template_docs: int = 3,
    max_rows: int = 5_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF on up to ``max_lines`` lines from a ``training.labelled_sample`` of ``max_rows``.

    ``label_col`` is 0 for a low-quality document, whose lines are all labelled boilerplate. Other
    lines are content unless they are short and occur in at least ``min_template_docs`` sampled
    documents. If either class has no examples, the model labels every line as content.
    """
    with working_tables(docs.sparkSession, "quality") as keep:
        sample = labelled_sample(docs, labels, label_col, max_rows)
        lines = keep(map_slices(sample, _build_training_examples, _EXAMPLES_SCHEMA))
        doc_frequencies = lines.groupBy("hash").agg(
            count_distinct("doc_id").alias("documents")
        )
        is_template = (col("documents") >= min_template_docs) & (
            col("n_words") <= _SHORT_LINE
        )
        # Split long documents into several chains so that no single one dominates the sample.
        chain_id = xxhash64("doc_id", expr(f"line div {_CHAIN_LINES}")).alias("chain")
        content_label = ((col("label") > 0) & ~is_template).alias("content")
        examples = join_to_aggregate(lines, doc_frequencies, ["hash"]).select(
            chain_id, "line", content_label, "features"
        )
        table = examples.orderBy("chain", "line").limit(max_lines).toArrow()
    chain_ids = table["chain"].to_numpy()
    is_content = table["content"].to_numpy()
    if is_content.all() or not is_content.any():
        return QualityModel(LinearChainCRF(np.eye(_NUM_FEATURES)[0], np.zeros((2, 2))))
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(
        fit_crf(features, find_runs(chain_ids[1:] != chain_ids[:-1])[1], is_content)
    )


class _Lines:
    """Statistics and features for the non-blank lines in a batch of texts."""

    def __init__(self, column: pa.Array):
        self._texts = texts = Texts.of(column)
        self._words = words = texts.words(NOT_SPACE)
        line_offsets = np.append(0, np.flatnonzero(texts.codes == ord("\n")) + 1)
        word_offsets = words.starts.searchsorted(line_offsets)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self._starts = line_offsets[non_blank]
        self._first_words = word_offsets[non_blank]
        self.n_words = word_offsets[non_blank + 1] - self._first_words
        self.owners = texts.offsets.searchsorted(self._starts, "right") - 1
        self.counts = np.bincount(self.owners, minlength=len(column))
        self.numbers = non_blank - line_offsets.searchsorted(texts.offsets)[self.owners]
        self.hashes = texts.hash_spans(self._starts, line_offsets[non_blank + 1] - 1)
        self.chars = self._over_words(words.ends - words.starts) - self._count(
            _CONTINUATION
        )
        self._symbols = self._count(_SYMBOL)
        self._repeated_words = self._over_words(self._in_repeated_window())
        self._is_duplicate = np.ones(len(non_blank), bool)
        _, first_indices = np.unique(
            self.hashes + hash_numbers(self.owners), return_index=True
        )
        self._is_duplicate[first_indices] = False

    def statistics(self) -> tuple[np.ndarray, ...]:
        """Return per-line word, character and symbol counts, duplicate flags and repeated words."""
        return (
            self.n_words,
            self.chars,
            self._symbols,
            self._is_duplicate,
            self._repeated_words,
        )

    def features(self) -> np.ndarray:
        """Return one feature row per line, with a bias term first and values near unit scale."""
        words = self._words
        position = concat_ranges(0, self.counts)
        last_bytes = self._texts.codes[
            words.ends[self._first_words + self.n_words - 1] - 1
        ]
        n_short_words = self._over_words(words.ends - words.starts <= _SHORT_WORD)
        char_class_counts = (
            self._symbols,
            *map(self._count, (_UPPER, _DIGIT, _PUNCTUATION)),
        )
        return np.column_stack(
            (
                np.ones(len(position)),
                np.minimum(np.log(self.n_words), 4) - 3,
                self.n_words <= _SHORT_LINE,
                np.minimum(np.log(self.chars / self.n_words / 5), 2),
                n_short_words / self.n_words,
                *(2 * np.sqrt(count / self.chars) for count in char_class_counts),
                self._symbols > 0,
                np.isin(last_bytes, _SENTENCE_ENDS),
                self._is_duplicate,
                self._repeated_words / self.n_words,
                position == 0,
                position == self.counts[self.owners] - 1,
                np.sqrt(self.n_words / words.counts[self.owners]),
            )
        )

    def _in_repeated_window(self) -> np.ndarray:
        hashes, counts = self._words.windows(REPEAT_WINDOW)
        keys = hashes + hash_numbers(np.arange(len(counts)))[parent_indices(counts)]
        sorted_keys = np.sort(keys)
        repeated, _ = HashIndex(
            np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        ).find(keys)
        starts = concat_ranges(self._words.offsets[:-1], counts)[repeated]
        return coverage_mask(starts, starts + REPEAT_WINDOW, len(self._words.starts))

    def _count(self, char_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(self._texts.flags(char_class))
        return np.diff(positions.searchsorted(self._starts), append=len(positions))

    def _over_words(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, np.append(self._first_words, len(values)))


def _build_training_examples(rows: pa.RecordBatch) -> list:
    lines = _Lines(rows["text"])
    features = list_column(
        np.full(len(lines.owners), _NUM_FEATURES), lines.features().ravel()
    )
    doc_columns = (rows[name].take(lines.owners) for name in ("doc_id", "label"))
    return [
        *doc_columns,
        lines.numbers,
        lines.hashes.view(np.int64),
        lines.n_words,
        features,
    ]
