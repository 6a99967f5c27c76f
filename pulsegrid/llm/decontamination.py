"""Detect training documents that leak benchmark items.

Items are indexed for BM25 by their word bigrams. Every passage of every document queries the index,
and each item above the threshold is verified by measuring how much of its question and answer the
passage contains. A long n-gram match counts as a leak regardless of score, so long n-grams are
looked up as well. Matching ignores case, punctuation and whitespace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pulsegrid.llm.arrays import (
    distinct,
    lengths_to_offsets,
    get_value_indices,
    concat_ranges,
    offsets_to_row_indices,
    split_text_batches,
)
from pulsegrid.llm.bm25 import Bm25Index, CollectionStats
from pulsegrid.llm.joins import broadcast_if_small, exclude_documents
from pulsegrid.llm.memory import with_memory_release
from pulsegrid.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    tokenize_alphanumeric,
    sanitize_text,
)
from pulsegrid.sources.storage import checkpoint

_TERM_WORDS, _PHRASE_WORDS = 2, 3
_ITEM_OVERHEAD_BYTES = 32
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "first_word")]
    + [(name, pa.float64()) for name in _METRIC_COLUMNS]
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and size limits for leak detection.

    Attributes:
        min_score: Minimum BM25 score to retrieve an item, as a fraction of its self-score.
        min_overlap: A retrieved item is a leak if both question and answer reach this overlap.
        min_question_overlap: Question overlap that counts as a leak regardless of the answer.
        min_item_words: Minimum item length. Shorter items match by chance and are never reported.
        passage_words: Stride between passages. Passages overlap by the longest item's length, so
            every occurrence of an item is fully contained in one passage.
        index_bytes: Target size of the item text per index. Larger benchmarks take multiple passes.
        min_run_words: Length of an n-gram match that is a leak regardless of score and overlap.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_item_words: int = 4
    passage_words: int = 128
    index_bytes: int = 16 * 2**20
    min_run_words: int = 13


def to_completion_items(
    benchmark: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each item's `text` into a `question` prefix and an `answer` of its trailing words."""
    words = regexp_extract_all(sanitize_text("text"), lit(r"\S+"), 0)
    items = benchmark.select("item_id", words.alias("words"))
    split_index = ceil(size("words") * (1 - answer_fraction)).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice("words", 1, split_index), " ").alias("question"),
        array_join(F.slice("words", split_index + 1, size("words")), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best-matching passage for each `doc_id` and leaked `item_id`.

    The passage starts at `first_word` and has a BM25 `score`, a `question_overlap` and an
    `answer_overlap`. Overlap is the fraction of a field's words covered by n-grams in the passage.
    Items have an `item_id`, a `question` and an `answer`. If either text field is null or has no
    words, its overlap is null and only the other is checked. Null texts never match, and duplicate
    rows have no effect. The result does not depend on how the items are sharded across indexes.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = checkpoint(
        items.select(col("item_id").cast("bigint"), *text_columns).distinct()
    )
    matches = [
        checkpoint(
            texts.mapInArrow(
                with_memory_release(finder.scan), from_arrow_schema(_MATCH_SCHEMA)
            )
        )
        for finder in _build_leak_finders(items, rules)
    ]
    best_match = F.max(struct(*_METRIC_COLUMNS, "first_word")).alias("best")
    leaks = (
        reduce(DataFrame.union, matches).groupBy("doc_id", "item_id").agg(best_match)
    )
    return leaks.select("doc_id", "item_id", "best.*")


def flag_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leak count `n_items` and top-scoring leak.

    The leak columns match those of `find_leaks` and are null for clean documents. Rows with the
    same id, including a null id, get the same result.
    """
    worst_leak = F.max(struct(*_METRIC_COLUMNS, "item_id", "first_word")).alias("worst")
    leaks = find_leaks(documents, items, rules).groupBy(col("doc_id").alias("leaker"))
    leaks = broadcast_if_small(leaks.agg(count("*").alias("n"), worst_leak))
    joined = documents.select("doc_id").join(leaks, expr("doc_id <=> leaker"), "left")
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "worst.*",
    )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    contaminated_ids = find_leaks(documents, items, rules).select("doc_id").distinct()
    return exclude_documents(documents, contaminated_ids)


def _build_leak_finders(
    items: DataFrame, rules: ContaminationConfig
) -> Iterator["_LeakFinder"]:
    """Yield one finder per shard of items, each using the global term weights and passage size."""
    item_bytes = (
        octet_length("question") + octet_length("answer") + _ITEM_OVERHEAD_BYTES
    )
    n_shards = max(
        1, math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / rules.index_bytes)
    )
    items = items.withColumn("part", pmod(xxhash64(*items.columns), lit(n_shards)))
    item_terms = items.mapInArrow(
        partial(_extract_terms, rules),
        "part bigint, n_words bigint, terms array<bigint>",
    )
    stats = item_terms.agg(count("*"), F.sum(size("terms")), F.max("n_words")).first()
    n_items, total_length, max_item_words = (value or 0 for value in stats)
    terms = item_terms.select("part", explode(array_distinct("terms")).alias("term"))
    terms = terms.groupBy("term").agg(
        count("*").alias("n"), collect_set("part").alias("parts")
    )
    terms = checkpoint(terms)
    for shard in range(n_shards):
        shard_terms = (
            terms.where(array_contains("parts", shard)).select("term", "n").toArrow()
        )
        doc_freqs = pd.Series(
            shard_terms["n"].to_numpy(), shard_terms["term"].to_numpy().view(np.uint64)
        )
        shard_items = items.where(col("part") == shard).toArrow().sort_by("question")
        yield _LeakFinder(
            shard_items,
            rules,
            CollectionStats(n_items, total_length, doc_freqs),
            max_item_words,
        )


def _extract_terms(
    rules: ContaminationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, words = _filter_eligible_items(pa.table(batch), rules)
        terms, offsets = hash_ngrams(words.hashes, words.offsets, _TERM_WORDS)
        term_lists = pa.ListArray.from_arrays(offsets, terms.view(np.int64))
        columns = [items["part"].combine_chunks(), words.counts, term_lists]
        yield pa.record_batch(columns, ["part", "n_words", "terms"])


def _filter_eligible_items(
    items: pa.Table, rules: ContaminationConfig
) -> tuple[pa.Table, TokenizedTexts]:
    """Return the items with at least `min_item_words` words, along with their tokenized text."""
    text_columns = (items[name].combine_chunks() for name in ("question", "answer"))
    texts = pc.binary_join_element_wise(*text_columns, " ")
    is_eligible = pa.array(tokenize_alphanumeric(texts).counts >= rules.min_item_words)
    return items.filter(is_eligible), tokenize_alphanumeric(texts.filter(is_eligible))


class _NgramIndex:
    """An inverted index from n-grams to items. N-gram ids index the distinct hashes in `runs`."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        ngram_ids, ngrams = pd.factorize(hashes)
        self.runs = pd.Index(ngrams)
        self._offsets = lengths_to_offsets(np.bincount(ngram_ids))
        self._items = offsets_to_row_indices(offsets)[np.argsort(ngram_ids)]

    def search_all(
        self, ngram_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each (query, item) pair sharing an n-gram. Queries are rows of distinct n-grams."""
        for query in np.flatnonzero(np.diff(offsets)):
            indices, _ = get_value_indices(
                self._offsets, ngram_ids[offsets[query] : offsets[query + 1]]
            )
            yield from ((query, item) for item in distinct(self._items[indices]))


class _LeakFinder:
    """Indexes over one shard of items, plus their tokens for verification. Serialized to tasks."""

    def __init__(
        self,
        items: pa.Table,
        rules: ContaminationConfig,
        collection: CollectionStats,
        max_item_words: int,
    ):
        items, words = _filter_eligible_items(items, rules)
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._question_lengths = tokenize_alphanumeric(
            items["question"].combine_chunks()
        ).counts
        self._index = Bm25Index(
            *hash_ngrams(self._words, self._offsets, _TERM_WORDS), collection
        )
        self._runs = _NgramIndex(
            *hash_ngrams(self._words, self._offsets, rules.min_run_words)
        )
        self._overlap = max_item_words
        self._stride = max(rules.passage_words, max_item_words)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches for each batch of documents."""
        for batch in split_text_batches(batches):
            yield pa.RecordBatch.from_pylist(list(self._matches(batch)), _MATCH_SCHEMA)

    def _matches(self, batch: pa.RecordBatch) -> Iterator[dict]:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes
        n_passages = -(-words.counts // self._stride)
        passage_offsets = lengths_to_offsets(n_passages)
        rows = offsets_to_row_indices(passage_offsets)
        passage_starts = (
            concat_ranges(np.zeros_like(n_passages), n_passages) * self._stride
        )
        for passage, item, score, has_ngram_match in self._retrieve(
            hashes, words.offsets, passage_offsets
        ):
            row = rows[passage]
            start = passage_starts[passage]
            doc_words = hashes[words.offsets[row] : words.offsets[row + 1]]
            overlaps = self._overlaps(
                item, doc_words[start:][: self._stride + self._overlap]
            )
            if has_ngram_match or self._is_leak(*overlaps):
                match_key = batch["doc_id"][row].as_py(), self._item_ids[item], start
                yield dict(
                    zip(_MATCH_SCHEMA.names, (*match_key, round(score, 9), *overlaps))
                )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray, passage_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        """Yield (passage, item, score, has_ngram_match) for each candidate to verify."""
        ngrams = hash_ngrams(words, offsets, self._rules.min_run_words)
        ngram_matches = set(
            self._runs.search_all(
                *self._queries(self._runs.runs, *ngrams, passage_offsets)
            )
        )
        bigrams = hash_ngrams(words, offsets, _TERM_WORDS)
        terms, query_offsets = self._queries(
            self._index.terms, *bigrams, passage_offsets
        )
        for passage, item, score in self._index.search_all(
            terms, query_offsets, self._rules.min_score
        ):
            yield passage, item, score, (passage, item) in ngram_matches
            ngram_matches.discard((passage, item))
        for passage, item in ngram_matches:
            passage_terms = terms[query_offsets[passage] : query_offsets[passage + 1]]
            yield passage, item, self._index.score(passage_terms, item), True

    def _queries(
        self,
        vocabulary: pd.Index,
        hashes: np.ndarray,
        offsets: np.ndarray,
        passage_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert each document's term hashes to distinct in-vocabulary term ids per passage."""
        terms = vocabulary.get_indexer(hashes)
        n_terms = max(len(vocabulary), 1)
        indices = np.flatnonzero(terms >= 0)
        rows = np.searchsorted(offsets, indices, "right") - 1
        passage_in_doc, offset_in_passage = np.divmod(
            indices - offsets[rows], self._stride
        )
        keys = (passage_offsets[rows] + passage_in_doc) * n_terms + terms[indices]
        previous_passage_keys = (
            keys[(passage_in_doc > 0) & (offset_in_passage < self._overlap)] - n_terms
        )
        passages, terms = np.divmod(
            distinct(np.concatenate([keys, previous_passage_keys])), n_terms
        )
        return terms, np.searchsorted(passages, np.arange(passage_offsets[-1] + 1))

    def _overlaps(self, item: int, passage: np.ndarray) -> list[float | None]:
        words = self._words[self._offsets[item] : self._offsets[item + 1]]
        return [
            _overlap(field_words, passage)
            for field_words in np.split(words, [self._question_lengths[item]])
        ]

    def _is_leak(
        self, question_overlap: float | None, answer_overlap: float | None
    ) -> bool:
        lowest_overlap = min(
            overlap
            for overlap in (question_overlap, answer_overlap)
            if overlap is not None
        )
        rules = self._rules
        return (
            lowest_overlap >= rules.min_overlap
            or (question_overlap or 0) >= rules.min_question_overlap
        )


def _overlap(field_words: np.ndarray, passage: np.ndarray) -> float | None:
    """Return the fraction of `field_words` covered by n-grams that also occur in the passage."""
    n = min(_PHRASE_WORDS, len(field_words))
    if not n:
        return None
    field_ngrams, passage_ngrams = (
        hash_ngrams(w, np.array([0, len(w)]), n)[0] for w in (field_words, passage)
    )
    return float(
        np.mean(np.convolve(np.isin(field_ngrams, passage_ngrams), np.ones(n)) > 0)
    )
