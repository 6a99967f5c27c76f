"""Word-based language identification with backoff to progressively shorter character n-grams.

A word found in any language's model is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its longest character n-grams known to some language. A text's
score is the mean over its words. See Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff
Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, struct

from pulsegrid.llm.arrays import (
    lengths_to_offsets,
    get_value_indices,
    offsets_to_row_indices,
    is_run_start,
    split_text_batches,
)
from pulsegrid.llm.joins import lookup_join
from pulsegrid.llm.words import (
    hash_strings,
    hash_ngrams,
    tokenize_letters,
    sanitize_text,
    apply_text_udf,
)
from pulsegrid.sources.storage import checkpoint

UNDETERMINED = "und"
# Bounds the model's memory use per task, at 20 bytes per entry.
MOST_MODEL_ENTRIES = 10_000_000

# Features are keyed by their order `n`: the character n-gram length, or this value for a word.
_WHOLE_WORD_ORDER = 0
# Smoothing: a feature unseen in a language counts as this many times rarer than the cutoff.
_UNSEEN_DISCOUNT = 10


@dataclass(frozen=True, eq=False)
class _FeatureFrequencies:
    """Each feature's languages and gains (log frequency relative to an unseen feature)."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, hashes: np.ndarray, owners: np.ndarray, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending word indices (`owners`) with known features and their mean gains."""
        feature_indices = self.features.get_indexer(hashes)
        owners = owners[feature_indices >= 0]
        is_first = is_run_start(owners)
        rows = is_first.cumsum() - 1
        value_indices, lengths = get_value_indices(
            self.offsets, feature_indices[feature_indices >= 0]
        )
        flat_indices = (
            np.repeat(rows * n_languages, lengths) + self.languages[value_indices]
        )
        sums = np.bincount(
            flat_indices, self.gains[value_indices], is_first.sum() * n_languages
        )
        return (
            owners[is_first],
            sums.reshape(-1, n_languages) / np.bincount(rows)[:, None],
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Frequencies of the common words and character n-grams in each of `languages`."""

    languages: tuple[str, ...]
    frequencies: dict[int, _FeatureFrequencies]

    def identify(self, text: Column) -> Column:
        """Return a struct with the predicted `lang` of the full text and its softmax `score`.

        Ties are broken alphabetically. A text that is null or has no letters is `und` with score 0,
        as is every text if the model has no languages.
        """
        return apply_text_udf(self._identify, "lang string, score double", text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = tokenize_letters(texts)
        labels = pa.array([*self.languages, UNDETERMINED])
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_words = words.counts > 0
            totals = np.column_stack(
                [words.total(g) for g in self._gains(words.vocabulary).T]
            )
            means = totals[has_words] / words.counts[has_words, None]
            best[has_words] = means.argmax(axis=1)
            score[has_words] = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(score)], ["lang", "score"]
        )

    def _gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word in each language, using the first backoff order with a known feature."""
        gains = np.zeros((len(vocabulary), len(self.languages)))
        unscored = np.arange(len(vocabulary))
        for n in sorted(self.frequencies, key=lambda n: (n != _WHOLE_WORD_ORDER, -n)):
            hashes, word_indices = _extract_features(vocabulary.take(unscored), n)
            matched, means = self.frequencies[n].mean_gains(
                hashes, word_indices, len(self.languages)
            )
            gains[unscored[matched]] = means
            unscored = np.delete(unscored, matched)
        return gains


def fit_language_model(
    documents: DataFrame, max_ngram_length: int = 5, min_share: float = 5e-6
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of `text` per `lang`, skipping nulls in either.

    Each language keeps features with a relative frequency of at least `min_share` within their
    order. It therefore has at most `1 / min_share` features per order, regardless of corpus size.
    """
    labelled = documents.where("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    counts = word_counts.mapInArrow(
        partial(_count_features, max_ngram_length),
        "lang string, n int, feature bigint, count bigint",
    )
    counts = checkpoint(
        counts.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count"))
    )

    counts = counts.withColumn("level", struct("lang", "n"))
    totals = counts.groupBy("level").agg(F.sum("count").alias("total"))
    ratio_to_cutoff = col("count") / col("total") / min_share
    entries = lookup_join(counts, totals, "level").where(ratio_to_cutoff >= 1)
    if entries.count() > MOST_MODEL_ENTRIES:
        raise ValueError(
            "The model is too large to send to every task. Raise min_share."
        )
    gain = log(ratio_to_cutoff * _UNSEEN_DISCOUNT).alias("gain")
    return _model(entries.select("lang", "n", "feature", gain).toArrow())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = tokenize_letters(batch["text"])
        langs = batch["lang"].dictionary_encode()
        n_words = max(len(words.vocabulary), 1)
        keys = np.repeat(
            langs.indices.to_numpy().astype(np.int64) * n_words, words.counts
        )
        keys, counts = np.unique(keys + words.ids, return_counts=True)
        columns = langs.dictionary.take(keys // n_words), words.vocabulary.take(
            keys % n_words
        )
        yield pa.record_batch([*columns, counts], ["lang", "word", "count"])


def _count_features(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for n in range(_WHOLE_WORD_ORDER, longest + 1):
                hashes, word_indices = _extract_features(lang_batch["word"], n)
                codes, features = pd.factorize(hashes.view(np.int64))
                counts = np.bincount(
                    codes, lang_batch["count"].to_numpy()[word_indices]
                ).astype(np.int64)
                key_cols = pa.repeat(lang, len(features)), np.full(
                    len(features), n, np.int32
                )
                yield pa.record_batch(
                    [*key_cols, features, counts], ["lang", "n", "feature", "count"]
                )


def _extract_features(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word or n-gram hashes and the word index of each. Spaces mark word boundaries."""
    if n == _WHOLE_WORD_ORDER:
        return hash_strings(words), np.arange(len(words))
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    characters = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes, offsets = hash_ngrams(
        characters, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2), n
    )
    return hashes, offsets_to_row_indices(offsets)


def _model(entries: pa.Table) -> LanguageModel:
    entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
    languages = pc.unique(entries["lang"]).sort()
    frequencies = {}
    for n in pc.unique(entries["n"]).to_pylist():
        order_entries = entries.filter(pc.equal(entries["n"], n))
        features = order_entries["feature"].to_numpy().view(np.uint64)
        run_starts = np.flatnonzero(is_run_start(features))
        frequencies[n] = _FeatureFrequencies(
            pd.Index(features[run_starts]),
            np.append(run_starts, len(features)),
            pc.index_in(order_entries["lang"], languages).to_numpy(),
            order_entries["gain"].to_numpy(),
        )
    return LanguageModel(tuple(languages.to_pylist()), frequencies)
