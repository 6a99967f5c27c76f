"""Compute word shingle sets and count the shingles that are unique to each document.

Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set contains each distinct
n-gram of `n_words` words. A shorter, non-empty text yields a single shingle of all its words.
Shingles are identified by 64-bit fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from pulsegrid.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    is_run_start,
    split_text_batches,
    to_blobs,
)
from pulsegrid.llm.memory import with_memory_release
from pulsegrid.llm.words import (
    hash_ngrams,
    sanitize_text,
    tokenize_whitespace,
    apply_text_udf,
)

# Number of shingles each counting task holds in memory, at about 50 bytes each.
_SHINGLES_PER_BUCKET = 2_000_000
_HALF_HASH_BITS = np.uint64(32)


def shingle_set(text: Column, n_words: int) -> Column:
    """Return an array of the text's distinct shingle fingerprints."""

    def compute(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, n_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    return apply_text_udf(compute, "array<bigint>", text)


def shingle_set_summary(text: Column, n_words: int) -> Column:
    """Return a struct with the `size` and 128-bit `digest` of the text's shingle set."""

    def compute(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, n_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        fields = [pa.array(np.diff(offsets)), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["size", "digest"])

    return apply_text_udf(compute, "size bigint, digest binary", text)


def count_singleton_shingles(
    documents: DataFrame, n_words: int, n_shingles: int
) -> DataFrame:
    """Return `n_private` per `doc_id`: the number of shingles guaranteed to occur in no other row.

    This is the only step that shuffles all `n_shingles` shingles in the corpus, so they are packed
    into binary blocks and truncated to 32 bits within each bucket. A hash collision makes a
    singleton look shared, which adds downstream work but never drops a matching pair. Documents
    with no singleton shingles are omitted.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, -(-n_shingles // _SHINGLES_PER_BUCKET))
    return (
        documents.where("doc_id IS NOT NULL")
        .select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(
            with_memory_release(partial(_partition_shingles, n_words, n_buckets)),
            "bucket int, keys binary, owners binary, repeated binary",
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            with_memory_release(partial(_find_singleton_shingles, n_buckets)),
            "bucket int, owners binary, counts binary",
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(with_memory_release(_sum_counts), "doc_id bigint, n_private bigint")
    )


def _compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the per-text offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(n_words - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles, offsets = hash_ngrams(
        padded, lengths_to_offsets(words.counts + pad_lengths), n_words
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _partition_shingles(
    n_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles, deduplicating each batch so frequent ones do not skew a bucket."""
    for batch in split_text_batches(batches):
        shingles, offsets = _compute_shingle_sets(batch["text"], n_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        order = np.argsort(shingles)
        is_first = is_run_start(shingles[order])
        emit, is_duplicate = np.zeros((2, len(shingles)), dtype=bool)
        emit[order], is_duplicate[order[:-1]] = is_first, ~is_first[1:]
        buckets = (shingles[emit] >> _HALF_HASH_BITS) % np.uint64(n_buckets)
        keys = shingles[emit].astype(np.uint32)
        yield _blocks(
            buckets,
            n_buckets,
            keys=keys,
            owners=doc_ids[emit],
            repeated=is_duplicate[emit],
        )


def _find_singleton_shingles(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, doc_ids, is_duplicate in _read_bucket(
        batches, keys=np.uint32, owners=np.int64, repeated=bool
    ):
        indexed_keys = np.sort(
            keys.astype(np.uint64) << _HALF_HASH_BITS
            | np.arange(len(keys), dtype=np.uint64)
        )
        is_first = is_run_start(indexed_keys >> _HALF_HASH_BITS)
        singleton_idx = indexed_keys[is_first & np.append(is_first[1:], True)].astype(
            np.uint32
        )
        doc_ids, counts = np.unique(
            doc_ids[singleton_idx[~is_duplicate[singleton_idx]]], return_counts=True
        )
        buckets = pd.util.hash_array(doc_ids) % np.uint64(n_buckets)
        yield _blocks(
            buckets, n_buckets, owners=doc_ids, counts=counts.astype(np.int32)
        )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, counts in _read_bucket(batches, owners=np.int64, counts=np.int32):
        totals = pa.table({"doc_id": doc_ids, "n": counts}).group_by(
            "doc_id", use_threads=False
        )
        totals = totals.aggregate([("n", "sum")]).select(["doc_id", "n_sum"])
        yield from totals.rename_columns(["doc_id", "n_private"]).to_batches()


def _blocks(
    buckets: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per non-empty bucket, packing its values for each column into a binary block."""
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(is_run_start(buckets[order]))
    offsets = np.append(starts, len(buckets))
    blocks = {
        name: to_blobs(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **blocks}
    )


def _read_bucket(
    batches: Iterator[pa.RecordBatch], **dtypes
) -> Iterator[list[np.ndarray]]:
    """Unpack a partition's `_blocks` into one list of columns. Yield nothing if it is empty."""
    arrays = [
        [from_blobs(b[name], dtype)[0] for name, dtype in dtypes.items()]
        for b in batches
    ]
    if arrays:
        arrays = [np.concatenate(column) for column in zip(*arrays)]
        yield arrays
