"""Vectorized word tokenization. Expensive operations run once per distinct token in a batch."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from pulsegrid.llm.arrays import (
    lengths_to_offsets,
    get_value_indices,
    concat_ranges,
    offsets_to_row_indices,
    slice_texts,
)
from pulsegrid.llm.memory import release_memory

_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text i has `vocabulary` indices `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each token."""
        return offsets_to_row_indices(self.offsets)

    @property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token."""
        return hash_strings(self.vocabulary)[self.ids]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values` (one value per vocabulary entry) over the tokens of each text."""
        totals = np.zeros(len(self.offsets) - 1)
        has_tokens = self.counts > 0
        token_values = vocab_values.astype(np.float64)[self.ids]
        totals[has_tokens] = np.add.reduceat(
            token_values, self.offsets[:-1][has_tokens]
        )
        return totals


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to sanitized text as an Arrow UDF, a few megabytes of whole texts at a time."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batch_slices = list(slice_texts(texts)) or [slice(0)]
        results = pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices]
        )
        release_memory()
        return results

    return apply_in_batches(sanitize_text(text))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, leaving the tokens unchanged."""
    token_lists = pc.ascii_split_whitespace(texts)
    return _encode_tokens(token_lists, pc.not_equal(token_lists.flatten(), ""))


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphabetic tokens, preserving combining marks."""
    return _split_tokens(tokenize_whitespace(texts), _NON_LETTER_PATTERN, r"\p{L}")


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return _split_tokens(
        tokenize_whitespace(texts), _NON_ALPHANUMERIC_PATTERN, r"[\p{L}\p{N}]"
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    return (
        prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    ) * _HASH_MULTIPLIER + next_hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams within each row, along with their row offsets."""
    ngram_hashes = hashes
    for shift in range(1, n):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], hashes[shift:])
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return ngram_hashes[concat_ranges(offsets[:-1], ngram_counts)], lengths_to_offsets(
        ngram_counts
    )


def _encode_tokens(token_lists: pa.ListArray, is_valid: pa.Array) -> TokenizedTexts:
    encoded = token_lists.flatten().filter(is_valid).dictionary_encode()
    cumulative_counts = lengths_to_offsets(is_valid.to_numpy(zero_copy_only=False))
    offsets = cumulative_counts[
        lengths_to_offsets(pc.list_value_length(token_lists).fill_null(0).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _split_tokens(
    tokens: TokenizedTexts, separator_pattern: str, required_pattern: str
) -> TokenizedTexts:
    subtoken_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), separator_pattern
    )
    subtokens = _encode_tokens(
        subtoken_lists,
        pc.match_substring_regex(subtoken_lists.flatten(), required_pattern),
    )
    indices, lengths = get_value_indices(subtokens.offsets, tokens.ids)
    return TokenizedTexts(
        subtokens.vocabulary,
        subtokens.ids[indices],
        lengths_to_offsets(lengths)[tokens.offsets],
    )
