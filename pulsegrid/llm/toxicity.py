"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely non-toxic ones. Unlabelled text contains both, so the
negative-class risk is estimated as the unlabelled risk minus the contribution of toxic documents.
The estimate is kept non-negative to prevent overfitting. See Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log

from pulsegrid.llm.arrays import (
    distinct,
    from_lists,
    offsets_to_row_indices,
    split_text_batches,
)
from pulsegrid.llm.joins import semi_join
from pulsegrid.llm.memory import with_memory_release
from pulsegrid.llm.sampling import sample_documents, join_texts
from pulsegrid.llm.words import tokenize_alphanumeric, sanitize_text, apply_text_udf

TOXICITY_THRESHOLD = 0.5

# Word prefixes are used as terms alongside whole words, so inflected forms share features.
_STEM_LENGTHS = (4, 5, 6, 7)
# Added to the word count in length normalisation, so no single word dominates a short text.
_LENGTH_SMOOTHING_WORDS = 50
# Minimum log-likelihood ratio for a term to be significantly overrepresented in toxic documents.
_MIN_EVIDENCE = 3.0
_MIN_LIFT = 0.5
# Pseudo-label a document as toxic above this fraction of the bias-to-decision-boundary distance.
_LIKELY_TOXIC_THRESHOLD = 2 / 3
_STEPS = 600
_STEP_SIZE = 0.1
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99


class SparseMatrix(NamedTuple):
    """Sparse matrix with `n_rows` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model over `terms`, which are whole words or stems marked by a trailing hyphen."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score toxicity from 0 to 1. Null or empty text is scored as having no matching terms."""
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _compute_term_frequencies(self.terms, texts).times(self.weights)
                + self.bias
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model with the ids in `confirmed_toxic` as positives and all `documents` as unlabelled.

    `prior` is the assumed fraction of toxic documents. Feature selection runs on the full corpus
    and keeps every term that is significantly overrepresented in the positives. Weights are fitted
    on the full `text` of random samples of up to `max_confirmed` and `max_unlabelled` documents,
    deduplicated by `doc_id`. Null ids are dropped. With no positives, every text scores 0.

    A single fit raises weights only as far as its positives require, leaving borderline documents
    just below the threshold. A second fit therefore pseudo-labels likely toxic ones as positives.
    """
    if not 0 < prior < 1:
        raise ValueError(
            f"The prior must lie strictly between 0 and 1, not at {prior}."
        )
    documents = documents.select("doc_id", sanitize_text("text").alias("text")).dropna(
        subset="doc_id"
    )
    toxic_documents = semi_join(documents, confirmed_toxic.select("doc_id").distinct())
    if toxic_documents.isEmpty():
        return ToxicityModel([], np.zeros(0), -np.inf)
    llr_by_term = _select_toxic_terms(toxic_documents, documents, prior)
    terms = list(llr_by_term)

    doc_ids = documents.select("doc_id").distinct()
    positives = doc_ids.join(confirmed_toxic.select("doc_id"), "doc_id", "semi")
    positives = sample_documents(
        positives, max_confirmed, "confirmed", seed
    ).withColumn("toxic", lit(True))
    unlabelled = sample_documents(
        doc_ids, max_unlabelled, "unlabelled", seed
    ).withColumn("toxic", lit(False))
    examples = join_texts(positives.union(unlabelled), documents)
    term_frequencies = apply_text_udf(
        partial(_compute_term_frequency_lists, terms),
        "columns array<bigint>, values array<double>",
        col("text"),
    )
    features_df = examples.select("toxic", "doc_id", term_frequencies.alias("cells"))
    features_df = features_df.groupBy("toxic", "doc_id").agg(
        F.min("cells").alias("cells")
    )
    table = features_df.select("toxic", "doc_id", "cells.*").toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    (col_idx, offsets), (values, _) = from_lists(table["columns"]), from_lists(
        table["values"]
    )
    features = SparseMatrix(
        len(table), offsets_to_row_indices(offsets), col_idx, values
    )
    # Regularise highly significant terms less, so weaker terms only fit the residual.
    penalties = np.array(list(llr_by_term.values())) ** -2.0
    is_confirmed = table["toxic"].to_numpy()
    weights, bias = minimise_risk(
        features, is_confirmed, ~is_confirmed, prior, penalties
    )
    is_likely_toxic = is_confirmed | (
        features.times(weights) > _LIKELY_TOXIC_THRESHOLD * abs(bias)
    )
    return ToxicityModel(
        terms,
        *minimise_risk(features, is_likely_toxic, ~is_confirmed, prior, penalties),
    )


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run `fit_toxicity_model` with `labels` (`toxic` 1 or 0) for a random sample of the corpus.

    Negative labels are used only to estimate the class prior, not as training targets.
    """
    labels = labels.filter("toxic IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    n_toxic, n_labelled = labels.agg(count_if(col("toxic") == 1), count("*")).first()
    prior = (n_toxic + 1) / (n_labelled + 2)
    return fit_toxicity_model(documents, labels.filter("toxic = 1"), prior)


def minimise_risk(
    features: SparseMatrix,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk under sigmoid loss with Adam; return the weights and bias.

    Weights are clipped at 0 so that benign words cannot offset a toxic one. `penalties` holds the
    per-weight L2 coefficients, in units of the loss on a single example.
    """
    n_features = len(penalties)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    params = np.append(np.zeros(n_features), -1.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        scores = _sigmoid(features.times(params[:-1]) + params[-1])
        # A negative-class risk below zero indicates overfitting; correct it by gradient ascent.
        is_overfitting = negative_weights @ scores < 0
        example_grads = (
            -negative_weights if is_overfitting else negative_weights - positive_weights
        )
        example_grads = example_grads * scores * (1 - scores)
        gradient = np.bincount(
            features.columns, features.values * example_grads[features.rows], n_features
        )
        gradient = np.append(
            gradient + penalties * params[:-1] / features.n_rows, example_grads.sum()
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        params -= (
            _STEP_SIZE
            * first_moment
            / np.sqrt(second_moment / (1 - _SCALE_MEMORY**step) + 1e-24)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _select_toxic_terms(
    toxic_documents: DataFrame, documents: DataFrame, prior: float
) -> dict[str, float]:
    """Return the terms that indicate toxicity and their log-likelihood ratios, highest first."""
    n_positive = toxic_documents.count()
    n_unlabelled = documents.count()
    examples = toxic_documents.withColumn("toxic", lit(True))
    examples = examples.unionByName(documents.withColumn("toxic", lit(False)))
    doc_freqs = examples.select("toxic", "text").mapInArrow(
        with_memory_release(_count_document_frequencies),
        "term string, positive bigint, unlabelled bigint",
    )
    doc_freqs = (
        doc_freqs.groupBy("term").sum("positive", "unlabelled").toDF(*doc_freqs.columns)
    )
    positive_freq = col("positive")
    unlabelled_freq = col("unlabelled")
    pooled_rate = (positive_freq + unlabelled_freq) / (n_positive + n_unlabelled)
    llr = sum(
        freq * log(greatest(freq, lit(1)) / n / pooled_rate)
        for freq, n in ((positive_freq, n_positive), (unlabelled_freq, n_unlabelled))
    )
    # A term's estimated precision must close at least `_MIN_LIFT` of the gap from the prior to 1.
    min_precision = prior + _MIN_LIFT * (1 - prior)
    meets_min_precision = (
        prior * positive_freq / n_positive
        >= min_precision * unlabelled_freq / n_unlabelled
    )
    selected_terms = doc_freqs.filter(meets_min_precision & (llr >= _MIN_EVIDENCE))
    selected_terms = selected_terms.select("term", llr.alias("evidence")).toArrow()
    selected_terms = selected_terms.sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return dict(
        zip(selected_terms["term"].to_pylist(), selected_terms["evidence"].to_pylist())
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = tokenize_alphanumeric(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        n_texts = np.int64(len(batch))
        token_ids, row_idx = np.divmod(
            distinct(tokens.ids * n_texts + tokens.rows), n_texts
        )
        for terms in _extract_terms(tokens.vocabulary):
            terms = terms.dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1).to_numpy().astype(np.int64)[token_ids]
            )
            term_ids, term_rows = np.divmod(
                distinct((term_ids * n_texts + row_idx)[term_ids >= 0]), n_texts
            )
            counts = np.bincount(
                2 * term_ids + is_toxic[term_rows], minlength=2 * len(terms.dictionary)
            )
            columns = [terms.dictionary, counts[1::2], counts[::2]]
            yield pa.record_batch(columns, ["term", "positive", "unlabelled"])


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length, with null where a word is too short."""
    yield vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _compute_term_frequencies(terms: list[str], texts: pa.Array) -> SparseMatrix:
    """Return term counts per text, normalised by the square root of the smoothed text length."""
    tokens = tokenize_alphanumeric(texts)
    feature_terms = pa.array(terms, pa.string())
    token_rows, flat_indices = tokens.rows, []
    for batch_terms in _extract_terms(tokens.vocabulary):
        col_idx = (
            pc.index_in(batch_terms, feature_terms).fill_null(-1).to_numpy()[tokens.ids]
        )
        flat_indices.append(
            token_rows[col_idx >= 0] * len(terms) + col_idx[col_idx >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_idx, col_idx = np.divmod(flat_indices, max(len(terms), 1))
    length_norm = np.sqrt(1 + tokens.counts[row_idx] / _LENGTH_SMOOTHING_WORDS)
    return SparseMatrix(len(texts), row_idx, col_idx, counts / length_norm)


def _compute_term_frequency_lists(terms: list[str], texts: pa.Array) -> pa.Array:
    matrix = _compute_term_frequencies(terms, texts)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (matrix.columns, matrix.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
