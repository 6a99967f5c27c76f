"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into m segments, each with its own hash table. Two codes within distance m * r + j
differ by at most r bits in one of the first j + 1 segments, or by fewer in another. Probing the
tables round-robin at an increasing radius therefore extends the search distance by one per step,
and a query finishes once its k-th verified match is within that distance. See Norouzi, Punjani and
Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from pulsegrid.llm.arrays import (
    distinct,
    from_blobs,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    is_run_start,
)
from pulsegrid.sources.storage import checkpoint

# Maximum number of probes, and of candidates, that a task holds in memory at once.
_STEP = 2**20
_MIN_QUERIES_PER_BLOCK = 256


def binary_quantize(vector: Column) -> Column:
    """Encode each value as one bit (1 if positive), padded to whole bytes. Null and NaN give 0."""
    bits = array_join(transform(vector, lambda x: when(-x < 0, "1").otherwise("0")), "")
    octets = regexp_extract_all(bits, lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_bytes, ""))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    codes_per_shard: int = 2**20,
    queries_per_block: int = 2**16,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, 1-based `rank`, `vec_id` and `distance`.

    Both inputs have a `vec_id` and a binary `code`. Ties are broken by lowest id, and a query that
    is also in `codes` matches itself. Only codes of equal length are compared, so a query may have
    fewer than `k` results. Rows without an id or code are skipped, and duplicate ids keep only
    their smallest code.

    Codes are hash-partitioned into shards by id, so identical codes do not cause skew. Each task
    indexes one shard, searches one block of queries, and emits at most `k` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    codes = checkpoint(_filter_valid_codes(codes))
    queries = checkpoint(_filter_valid_codes(queries))
    n_shards = max(1, math.ceil(codes.count() / codes_per_shard))
    n_queries = queries.count()
    cores_per_shard = codes.sparkSession.sparkContext.defaultParallelism // n_shards
    n_parallel_blocks = min(cores_per_shard, n_queries // _MIN_QUERIES_PER_BLOCK)
    n_blocks = max(1, math.ceil(n_queries / queries_per_block), n_parallel_blocks)

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_block(tile, k)

    codes = codes.select(
        "*", hash_partition(n_shards).alias("shard"), replicate(n_blocks).alias("block")
    )
    queries = queries.select(
        "*", replicate(n_shards).alias("shard"), hash_partition(n_blocks).alias("block")
    )
    tiles = codes.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    tiles = tiles.withColumn(
        "tile", (col("shard") * n_blocks + col("block")).cast("int")
    )
    # Tiles are compute-heavy for their size, so Spark must not coalesce several into one task.
    tiles = tiles.repartitionById(n_shards * n_blocks, "tile")
    candidates = tiles.groupBy("tile", "n_bytes").applyInArrow(
        search, "query_id bigint, vec_id bigint, distance int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k)


class MultiIndex:
    """An index with one hash table per code segment. Each code is given as a row of bytes."""

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._n_bits = 8 * codes.shape[1]
        # Segments of log2(n) bits give about one code per bucket.
        n_segments = math.ceil(self._n_bits / len(codes).bit_length())
        self._segments = np.array_split(np.arange(self._n_bits), n_segments)
        self._tables = []
        for segment in self._segments:
            keys = _compute_segment_keys(codes, segment)
            sizes = np.bincount(keys, minlength=2 ** len(segment))
            self._tables.append((np.argsort(keys), lengths_to_offsets(sizes), sizes))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and rows of each query's nearest codes, breaking ties by lowest row."""
        n_codes = len(self._words)
        query_words = _to_uint64_words(queries)
        # Matches are encoded as distance * n_codes + row. The sentinels exceed any real distance.
        sentinels = (self._n_bits + 1) * n_codes + np.arange(min(k, n_codes))
        top_k = np.tile(sentinels, (len(queries), 1))
        keys = [_compute_segment_keys(queries, segment) for segment in self._segments]
        pending = np.arange(len(queries))
        search_distance = 0
        while len(pending):
            radius, table = divmod(search_distance, len(self._tables))
            flip_masks = np.arange(2 ** len(self._segments[table]))
            flip_masks = flip_masks[np.bitwise_count(flip_masks) == radius]
            for batch in slice_by_weight(np.full(len(pending), len(flip_masks)), _STEP):
                query_rows = pending[batch]
                buckets = (keys[table][query_rows, None] ^ flip_masks).ravel()
                self._probe(
                    table,
                    buckets,
                    np.repeat(query_rows, len(flip_masks)),
                    query_words,
                    top_k,
                )
            pending = pending[top_k[pending, -1] // n_codes > search_distance]
            search_distance += 1
        return np.divmod(top_k, n_codes)

    def _probe(
        self,
        table: int,
        buckets: np.ndarray,
        query_rows: np.ndarray,
        query_words: np.ndarray,
        top_k: np.ndarray,
    ) -> None:
        """Compute the distance to every code in each query's bucket and update `top_k` in place."""
        code_rows, offsets, sizes = self._tables[table]
        sizes = sizes[buckets]
        for batch in slice_by_weight(sizes, _STEP):
            rows = code_rows[concat_ranges(offsets[buckets[batch]], sizes[batch])]
            match_queries = np.repeat(query_rows[batch], sizes[batch])
            word_distances = np.bitwise_count(
                self._words[rows] ^ query_words[match_queries]
            )
            matches = (
                word_distances.sum(axis=1, dtype=np.int64) * len(self._words) + rows
            )
            is_better = matches < top_k[match_queries, -1]
            self._enter(top_k, match_queries[is_better], matches[is_better])

    def _enter(
        self, top_k: np.ndarray, owners: np.ndarray, matches: np.ndarray
    ) -> None:
        stride = (self._n_bits + 2) * len(self._words)
        query_rows = distinct(owners)
        existing = (query_rows[:, None] * stride + top_k[query_rows]).ravel()
        merged = distinct(np.concatenate([existing, owners * stride + matches]))
        starts = np.searchsorted(merged, query_rows * stride)
        top_k[query_rows] = merged[starts[:, None] + np.arange(top_k.shape[1])] % stride


def _filter_valid_codes(codes: DataFrame) -> DataFrame:
    columns = col("vec_id").cast("bigint"), "code", length("code").alias("n_bytes")
    return codes.select(*columns).filter("vec_id IS NOT NULL AND n_bytes > 0")


def _search_block(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by([("vec_id", "ascending"), ("code", "ascending")])
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    codes = from_blobs(tile["code"], np.uint8)[0].reshape(len(tile), -1)
    query_rows, code_rows = (
        rows[is_run_start(ids[rows])]
        for rows in map(np.flatnonzero, (is_query, ~is_query))
    )
    distances = rows = np.zeros((len(query_rows), 0), dtype=np.int64)
    if len(query_rows) and len(code_rows):
        # Ties are broken by lowest id, so only the first k copies of a code can appear in a result.
        code_rows = code_rows[_count_prior_duplicates(codes[code_rows]) < k]
        distances, rows = MultiIndex(codes[code_rows]).search(codes[query_rows], k)
    return pa.table(
        {
            "query_id": np.repeat(ids[query_rows], rows.shape[1]),
            "vec_id": ids[code_rows[rows.ravel()]],
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _count_prior_duplicates(codes: np.ndarray) -> np.ndarray:
    """For each row, count the preceding rows that have the same code."""
    words = _to_uint64_words(codes)
    order = np.lexsort(words.T)
    positions = np.arange(len(codes))
    is_first = np.append(True, (words[order[1:]] != words[order[:-1]]).any(axis=1))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return counts


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _compute_segment_keys(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(codes), dtype=np.int64)
    for bit in bits.tolist():
        keys = keys << 1 | (codes[:, bit // 8] >> bit % 8 & 1)
    return keys
