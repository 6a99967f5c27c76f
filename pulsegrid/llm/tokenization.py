"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pulsegrid.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_text_batches,
    to_blobs,
)
from pulsegrid.llm.memory import with_memory_release
from pulsegrid.llm.words import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_MOST_CACHED_BYTES = 96 * 2**20
_BYTES_PER_CACHE_ENTRY = 150

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_OTHER_ASCII = ~_IS_LETTER & (_BYTES < 128)
_IS_WHITESPACE = np.isin(_BYTES, list(string.whitespace.encode()))
# UTF-8 leading bytes of all characters that may be whitespace.
_MAY_START_SPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek or Cyrillic letters with an optional leading space.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-level BPE maps visible Latin-1 bytes to themselves and the rest to code points from 256 up.
_PLACEHOLDER_CHARS = map(chr, count(256))
_BYTE_SYMBOLS = "".join(
    char if char.isprintable() and char != " " else next(_PLACEHOLDER_CHARS)
    for char in map(chr, range(256))
)


def tokenize_documents(
    documents: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id` and return one row per chunk of token ids.

    Only documents longer than `max_tokens` are split, and only the first chunk may be partial.
    The output columns are `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32). Null or empty text yields only `end_id`.
    Special token strings are encoded as plain text. Rows with a null or duplicate `doc_id` are kept.

    The tokenizer file is read on the driver, from `TOKENIZER_DIR` by default.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    tokenizer_json = Path(path).read_text("utf-8")
    new_encoder = partial(
        _Encoder, tokenizer_json, _never_merges_across_words(json.loads(tokenizer_json))
    )
    tokenize_partition = partial(_tokenize_and_chunk, new_encoder, max_tokens, end_id)
    texts = documents.select(
        documents["doc_id"].cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(with_memory_release(tokenize_partition), _CHUNKS_SCHEMA)


def _tokenize_and_chunk(
    new_encoder: Callable[[], "_Encoder"],
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches):
        encoder = encoder or new_encoder()
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // max_tokens)
        row_idx = offsets_to_row_indices(lengths_to_offsets(n_chunks))
        chunk_idx = concat_ranges(np.zeros_like(doc_lengths), n_chunks)
        chunk_ends = (
            doc_lengths[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * max_tokens
        )
        chunk_lengths = np.minimum(chunk_ends, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_ends - chunk_lengths,
                "length": chunk_lengths,
                "ids": to_blobs(ids, lengths_to_offsets(chunk_lengths)),
            }
        )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = by_word
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        utf8_bytes, text_offsets = from_blobs(texts, np.uint8)
        boundaries = (
            _find_word_starts(utf8_bytes, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        segments = (
            to_blobs(utf8_bytes, boundaries).view(pa.string()).dictionary_encode()
        )
        encoded = self._encode_each(segments.dictionary).take(segments.indices)
        ids, offsets = from_blobs(encoded, np.uintc)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        if self._cached_bytes > _MOST_CACHED_BYTES:
            self._cache, self._cached_bytes = {}, 0
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, strings))
        for idx in [idx for idx, ids in enumerate(encoded) if ids is None]:
            segment = strings[idx]
            encoded[idx] = self._cache[segment] = array(
                "I", self._encode(segment)
            ).tobytes()
            self._cached_bytes += (
                _BYTES_PER_CACHE_ENTRY + len(segment) + len(encoded[idx])
            )
        return pa.array(encoded, pa.large_binary())

    def _encode(self, segment: str) -> list[int]:
        # Skip pre-tokenization for single words; it takes longer than the BPE merges.
        if self._by_word and _SINGLE_WORD_PATTERN.fullmatch(segment):
            symbols = codecs.charmap_decode(segment.encode(), "strict", _BYTE_SYMBOLS)[
                0
            ]
            return [token.id for token in self._model.tokenize(symbols)]
        return self._tokenizer.encode(segment, add_special_tokens=False).ids


def _find_word_starts(utf8_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which a byte-level tokenizer always starts a new token."""
    is_start = np.zeros(len(utf8_bytes) + 1, dtype=bool)
    # An ASCII letter never merges with a following ASCII non-letter.
    is_start[1:-1] = _IS_LETTER[utf8_bytes[:-1]] & _IS_OTHER_ASCII[utf8_bytes[1:]]
    # The last whitespace character before a word is its own token, but a space prefixes the word.
    is_last_whitespace = np.append(
        _IS_WHITESPACE[utf8_bytes[:-1]] & ~_MAY_START_SPACE[utf8_bytes[1:]], [False] * 2
    )
    is_last_whitespace[text_offsets - 1] = False
    is_start |= is_last_whitespace[: len(is_start)]
    is_start[1:] |= is_last_whitespace[: len(utf8_bytes)] & (utf8_bytes != ord(" "))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _never_merges_across_words(tokenizer_config: dict) -> bool:
    """Return whether plain text is split by the byte-level rules `_find_word_starts` assumes."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", []))
    )
