"""Document toxicity scoring using ordinal regression on sparse word features.

Spark counts every word and word prefix in the labelled sample and selects those associated with
toxic documents. The model is fitted on their densities, and scoring is one pass with no shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, when

from tillwise.llm.arrays import HashIndex, parent_indices
from tillwise.llm.batches import (
    with_computed_columns,
    list_column,
    list_lengths,
    map_slices,
)
from tillwise.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from tillwise.llm.training import labelled_sample
from tillwise.llm.words import ALPHANUMERIC, Texts, distinct
from tillwise.sources.scratch import working_tables

# Word prefixes of these byte lengths serve as language-independent approximations of stems.
_STEM_BYTES = (4, 5, 6)
# Density is the term count per this many words, smoothed by adding a constant to the text length.
_DENSITY_WORDS = 200
_SMOOTHING_WORDS = 100
# A term's toxic rate must exceed the sample's base rate by this fraction of (1 - base rate).
_MIN_LIFT = 0.25
_PENALTY = 0.5
_COUNTING_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and an ordinal regression model fitted on their densities."""

    terms: np.ndarray
    regression: OrdinalModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the expected ``severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

        ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it is at least
        ``threshold``. Each row is scored independently on its full text, regardless of its id. Null
        and empty texts get the same score as any text without toxic terms.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            p_above = self.regression.exceedance(_term_densities(texts, self.terms))
            return [
                p_above.sum(1),
                (p_above >= 0.5).sum(1),
                p_above[:, 0],
                p_above[:, 0] >= threshold,
            ]

        return with_computed_columns(
            docs,
            score_batch,
            "severity double, grade int, p_toxic double, toxic boolean",
        )


_ALWAYS_CLEAN_MODEL = ToxicityModel(
    np.empty(0, np.uint64), OrdinalModel(np.empty(0), thresholds=np.array([np.inf]))
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    flag_grades: int = 2,
    max_rows: int = 20_000,
    max_terms: int = 2_048,
) -> ToxicityModel:
    """Fit a model with up to ``max_terms`` terms on a ``training.labelled_sample`` of ``max_rows``.

    ``label_col`` holds 0 for clean documents and a severity grade otherwise. For binary labels, the
    flagged documents are ranked by toxic term density and split into ``flag_grades`` quantiles. If
    no term separates toxic from clean examples, the model classifies every document as clean.
    """
    valid_labels = labels.filter(col(label_col).cast("int") >= 0)
    with working_tables(docs.sparkSession, "toxicity") as materialize_temp:
        sample = materialize_temp(
            labelled_sample(docs, valid_labels, label_col, max_rows)
        )
        base_rate = sample.agg(avg((col("label") > 0).cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return _ALWAYS_CLEAN_MODEL
        vocabulary, llr = _select_toxic_terms(sample, base_rate, max_terms)
        if not len(vocabulary):
            return _ALWAYS_CLEAN_MODEL
        features, grades = _build_training_examples(sample, vocabulary)
    # Terms with a lower log-likelihood ratio get stronger regularisation.
    fit = partial(fit_ordinal, features, penalties=_PENALTY / llr)
    model = ToxicityModel(vocabulary, fit(grades))
    if grades.max() > 1 or flag_grades == 1:
        return model
    density = features.times(model.regression.weights > 0)
    bin_edges = np.quantile(
        density[grades > 0], np.arange(1, flag_grades) / flag_grades
    )
    return replace(
        model, regression=fit(grades * (1 + bin_edges.searchsorted(density)))
    )


def _select_toxic_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms overrepresented in toxic documents and their log-likelihood ratios."""
    toxic, total = col("toxic"), col("total")

    def llr_component(count: Column, expected_rate: float) -> Column:
        return when(count > 0, count * log(count / total / expected_rate)).otherwise(
            0.0
        )

    llr = llr_component(toxic, base_rate) + llr_component(total - toxic, 1 - base_rate)
    top_terms = (
        map_slices(
            sample,
            _count_terms,
            "term long, total long, toxic long",
            size=_COUNTING_BYTES,
        )
        .groupBy("term")
        .agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic > 1) & (toxic > total * (base_rate + _MIN_LIFT * (1 - base_rate)))
        )
        .select("term", llr.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        top_terms["term"].to_numpy().view(np.uint64),
        top_terms["evidence"].to_numpy(),
    )


def _count_terms(rows: pa.RecordBatch) -> list[np.ndarray]:
    terms, doc_indices, _ = _extract_terms(rows["text"])
    terms_by_doc = terms[np.argsort(doc_indices, kind="stable")]
    term_sets, set_sizes = distinct(
        terms_by_doc, np.bincount(doc_indices, minlength=rows.num_rows)
    )
    unique_terms, inverse, doc_frequencies = np.unique(
        term_sets, return_inverse=True, return_counts=True
    )
    toxic_term_indices = inverse[np.repeat(rows["label"].to_numpy() > 0, set_sizes)]
    return [
        unique_terms.view(np.int64),
        doc_frequencies,
        np.bincount(toxic_term_indices, minlength=len(unique_terms)),
    ]


def _build_training_examples(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        densities = _term_densities(texts, vocabulary)
        sizes = np.bincount(densities.rows, minlength=len(texts))
        return [
            list_column(sizes, densities.columns),
            list_column(sizes, densities.values),
        ]

    features_df = with_computed_columns(
        sample, extract_features, "terms array<int>, densities array<double>"
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    columns = table["terms"].combine_chunks()
    values = table["densities"].combine_chunks()
    features = SparseMatrix(
        parent_indices(list_lengths(columns)),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(vocabulary)),
    )
    return features, table["label"].to_numpy()


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word and prefix hashes, their document indices, and the word count per document."""
    texts = Texts.of(column).lower()
    words = texts.words(ALPHANUMERIC)
    lengths = words.ends - words.starts
    terms = [words.hashes]
    doc_indices = [parent_indices(words.counts)]
    for prefix_length in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths > prefix_length)
        starts = words.starts[word_indices]
        terms.append(~texts.hash_spans(starts, starts + prefix_length))
        doc_indices.append(doc_indices[0][word_indices])
    return np.concatenate(terms), np.concatenate(doc_indices), words.counts


def _term_densities(column: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    terms, doc_indices, n_words = _extract_terms(column)
    match_indices, columns = HashIndex(vocabulary).find(terms)
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        doc_indices[match_indices] * n_columns + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    values = _DENSITY_WORDS * counts / (n_words[rows] + _SMOOTHING_WORDS)
    return SparseMatrix(rows, columns, values, (len(column), len(vocabulary)))
