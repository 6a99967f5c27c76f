"""Tests for multi-index hashing against a brute-force scan of all codes."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pulsegrid.llm import hamming_search
from pulsegrid.llm.hamming_search import MultiIndex, find_nearest_codes, binary_quantize
from tests.llm.made_up import table

CODES_SCHEMA = "vec_id bigint, code binary"


def make_clustered_codes(n: int, n_bytes: int) -> np.ndarray:
    """Generate random codes, a third of which differ from one base code by at most a few bits."""
    rng = np.random.default_rng(n)
    bits = rng.random((n, 8 * n_bytes)) < 0.5
    bits[::3] = bits[0] ^ (rng.random(bits[::3].shape) < 0.02)
    return np.packbits(bits, axis=1)


def scan(
    codes: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.unpackbits(queries[:, None] ^ codes, axis=2).sum(axis=2)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(distances, indices, axis=1), indices


@pytest.mark.parametrize(
    "n, n_bytes, k", [(1, 1, 3), (7, 2, 7), (600, 1, 5), (900, 8, 10), (300, 17, 1)]
)
def test_index_search_matches_brute_force(n, n_bytes, k, monkeypatch):
    monkeypatch.setattr(hamming_search, "_STEP", 500)
    codes = make_clustered_codes(n, n_bytes)
    queries = np.concatenate([codes[:20], ~codes[:20]])
    assert np.array_equal(MultiIndex(codes).search(queries, k), scan(codes, queries, k))


def test_search_stops_early_with_close_neighbours(monkeypatch):
    def record_probe(index, hash_table, *args):
        probe_calls.append(hash_table)
        original_probe(index, hash_table, *args)

    probe_calls = []
    original_probe = MultiIndex._probe
    codes = make_clustered_codes(900, 8)
    monkeypatch.setattr(MultiIndex, "_probe", record_probe)
    distances, _ = MultiIndex(codes).search(codes[:1], 10)
    assert len(probe_calls) == distances.max() + 1 <= 4


def test_sharding_and_query_blocks_do_not_affect_results(spark):
    codes = make_clustered_codes(500, 4)
    codes_df = table(spark, enumerate(map(bytes, codes)), CODES_SCHEMA)
    result_df = find_nearest_codes(
        codes_df, codes_df.filter("vec_id % 20 = 0"), 6, 70, 9
    )
    expected = [
        (20 * query_idx, rank, neighbour_id, distance)
        for query_idx, (distances, neighbours) in enumerate(
            zip(*scan(codes, codes[::20], 6))
        )
        for rank, (distance, neighbour_id) in enumerate(zip(distances, neighbours), 1)
    ]
    assert sorted(result_df.collect()) == expected


def test_handles_nulls_duplicates_mixed_lengths_and_empty_inputs(spark):
    codes = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x07"),
        (2, b"\x03"),
        (3, b"\x00\x00"),
        (4, None),
    ]
    codes = table(spark, [*codes, (5, b""), (None, b"\x00")], CODES_SCHEMA)
    expected = [(1, 1, 1, 0), (1, 2, 2, 2), (2, 1, 2, 0), (2, 2, 1, 2), (3, 1, 3, 0)]
    assert sorted(find_nearest_codes(codes, codes).collect()) == expected
    assert find_nearest_codes(codes.limit(0), codes).isEmpty()
    assert find_nearest_codes(codes, codes.limit(0)).isEmpty()


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 1e-30, -0.0, 2.0],
        [],
        None,
    ]
    vectors_df = table(spark, enumerate(vectors), "vec_id bigint, vector array<float>")
    codes_df = vectors_df.select("vec_id", binary_quantize(col("vector")))
    assert dict(codes_df.collect()) == {
        0: bytes([0b10000110, 0b10000000]),
        1: b"",
        2: None,
    }
