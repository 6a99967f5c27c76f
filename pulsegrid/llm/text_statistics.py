"""Language-independent, document-level text statistics for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pulsegrid.llm.arrays import distinct, lengths_to_offsets, offsets_to_row_indices
from pulsegrid.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    tokenize_whitespace,
    apply_text_udf,
)

STATISTICS = {
    "n_words": "words, as separated by white space",
    "word_length": "characters per word",
    "line_length": "words per line",
    "letter_share": "letters among the characters of the words",
    "capital_share": "capitals among the letters",
    "digit_share": "digits among the characters of the words",
    "symbol_share": "characters that are no letter, digit, full stop or comma",
    "short_word_share": "words of one to three letters, as most function words are",
    "letterless_word_share": "words without any letter",
    "sentence_end_share": "words that end in a full stop or question mark",
    "distinct_word_share": "distinct words per word",
    "top_word_share": "occurrences of the commonest word per word",
    "repeated_phrase_share": "runs of three words that occurred earlier in the text",
}
_NGRAM_SIZE = 3
_NGRAM_HASH_BITS = np.uint64(40)


def text_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` as a struct. All fields are 0 if the text is null or has no words."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(texts)
    characters = _split_into_characters(words.vocabulary)

    def count_characters(pattern: str) -> np.ndarray:
        return characters.total(_matches(characters.vocabulary, pattern))

    letter_counts = count_characters(r"[\p{L}\p{M}]")
    n_words, n_characters, n_letters = words.counts, *map(
        words.total, (characters.counts, letter_counts)
    )
    n_distinct, top_word_counts = _count_word_repeats(words)
    ratios = {
        "n_words": (n_words, 1),
        "word_length": (n_characters, n_words),
        "line_length": (n_words, pc.count_substring(texts, "\n").to_numpy() + 1),
        "letter_share": (n_letters, n_characters),
        "capital_share": (words.total(count_characters(r"\p{Lu}")), n_letters),
        "digit_share": (words.total(count_characters(r"\p{N}")), n_characters),
        "symbol_share": (
            words.total(count_characters(r"[^\p{L}\p{M}\p{N}.,]")),
            n_characters,
        ),
        "short_word_share": (
            words.total((letter_counts > 0) & (letter_counts <= 3)),
            n_words,
        ),
        "letterless_word_share": (words.total(letter_counts == 0), n_words),
        "sentence_end_share": (
            words.total(_matches(words.vocabulary, "[.?]$")),
            n_words,
        ),
        "distinct_word_share": (n_distinct, n_words),
        "top_word_share": (top_word_counts, n_words),
        "repeated_phrase_share": _count_ngram_repeats(words),
    }
    values = [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in STATISTICS]
    return pa.StructArray.from_arrays(values, list(STATISTICS))


def _split_into_characters(vocabulary: pa.Array) -> TokenizedTexts:
    """Tokenize the vocabulary into characters, treating each word as a separate text."""
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = pa.array(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    alphabet = pa.array(map(chr, code_points.dictionary.to_pylist()), pa.string())
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    return TokenizedTexts(alphabet, code_points.indices.to_numpy(), offsets)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _count_word_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    n_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    pairs, counts = np.unique(words.rows * vocab_size + words.ids, return_counts=True)
    max_counts = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(max_counts, pairs // vocab_size, counts)
    return np.bincount(pairs // vocab_size, minlength=n_texts), max_counts


def _count_ngram_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of n-grams that repeat an earlier one, and its total n-gram count."""
    hashes, offsets = hash_ngrams(words.hashes, words.offsets, _NGRAM_SIZE)
    rows = offsets_to_row_indices(offsets).astype(np.uint64)
    distinct_keys = distinct(
        rows << _NGRAM_HASH_BITS | hashes >> (np.uint64(64) - _NGRAM_HASH_BITS)
    )
    n_ngrams = np.diff(offsets)
    n_distinct = np.bincount(
        (distinct_keys >> _NGRAM_HASH_BITS).astype(np.int64), minlength=len(n_ngrams)
    )
    return n_ngrams - n_distinct, n_ngrams
