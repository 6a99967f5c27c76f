"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import jaccard_join
from pulsegrid.llm.arrays import lengths_to_offsets
from pulsegrid.llm.divide_skip import InvertedIndex, merge_skip
from pulsegrid.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from pulsegrid.llm.shingles import count_singleton_shingles
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, apply_random_edits, prose, table

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12
)


def make_corpus(seed: int) -> dict[int, str | None]:
    """Build a corpus with exact duplicates, near duplicates (with and without their original),
    a chain of successive edits and a shared passage.
    """
    rng = random.Random(seed)
    original, omitted_original, passage, chain_text = (prose(rng, 90) for _ in range(4))
    texts = [original] * 8 + [original.upper(), original.replace(" ", "\t\r\n")]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 4))
        for text in (original, omitted_original) * 30
    ]
    texts += [f"{prose(rng, rng.randint(0, 14))} {passage}" for _ in range(30)]
    texts += [" ".join(text.split()[: rng.randint(70, 89)]) for text in texts[5:45:2]]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [prose(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [None, None, "", " \n", "a b", "A  b", "a b c", "é b", "É b", "a\xa0b"]
    texts += ["x " * 9, "x " * 5]
    return dict(zip(rng.sample(range(-50, 900), len(texts)), texts))


def compute_expected_pairs(texts: dict, config: SimilarityConfig) -> tuple[dict, dict]:
    shingle_sets = {
        doc_id: brute_force.shingles(text, config.n_words)
        for doc_id, text in texts.items()
    }
    return shingle_sets, brute_force.similar(shingle_sets, Fraction(*config.ratio))


def assert_groups(spark, texts: dict, config: SimilarityConfig) -> None:
    shingle_sets, edges = compute_expected_pairs(texts, config)
    component_ids = brute_force.lowest_in_reach(edges)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id in sorted(texts)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts.items()), config
    )
    assert sorted(groups_df.collect()) == expected


@given(SETS_STRATEGY, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_merge_skip_returns_all_values_meeting_min_count(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted((value, n) for value, n in counts.items() if n >= min_count)
    assert list(merge_skip(list(map(sorted, sets)), min_count)) == expected


@given(SETS_STRATEGY, st.sets(st.integers(0, 30), min_size=1), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_search_returns_all_candidates_meeting_min_overlap(sets, query, min_overlap):
    index = InvertedIndex(
        np.concatenate([[*s] for s in sets]), lengths_to_offsets(list(map(len, sets)))
    )
    is_candidate = np.arange(len(sets)) % 4 != 3
    actual = zip(*index.search(np.array([*query]), min_overlap, is_candidate))
    overlaps = [
        (row, len(values & query))
        for row, values in enumerate(sets)
        if is_candidate[row]
    ]
    assert list(actual) == [
        (row, overlap) for row, overlap in overlaps if overlap >= min_overlap
    ]


def test_groups_match_brute_force(spark):
    assert_groups(spark, make_corpus(1), SimilarityConfig())


def test_groups_match_brute_force_with_chunking_and_salted_joins(
    spark, nothing_is_small
):
    assert_groups(spark, make_corpus(2), SimilarityConfig(4, 0.85, chunk_shingles=900))


def test_search_workload_is_linear_in_group_size(spark):
    rng = random.Random(7)
    original = prose(rng, 100)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(3000)),
    ]
    texts += [text.rsplit(" ", 5)[0] for text in texts[:30]]
    with patch.object(
        jaccard_join, "_search", wraps=jaccard_join._search
    ) as search_spy:
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), SimilarityConfig(4, 0.85)
        )
    counts_per_call = [
        call.args[1].groupBy("tile").count().collect()
        for call in search_spy.call_args_list
    ]
    tile_sizes = [size for tile_counts in counts_per_call for _, size in tile_counts]
    assert (
        len(counts_per_call) == 2
        and sum(tile_sizes) < 3 * len(texts)
        and max(tile_sizes) < 700
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_corpus(3)
    config = SimilarityConfig(3, 0.75, chunk_shingles=2000)
    shingle_sets, edges = compute_expected_pairs(texts, config)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), config
    )
    assert dict(membership_df.collect()) == {
        doc_id: canonical_ids.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= {*canonical_ids.values()}
    ]
    assert sorted(pairs_df.collect()) == expected


def test_handles_threshold_boundary_and_very_long_texts(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    long_text = " ".join(f"v{i}" for i in range(120_000))
    texts = [words[:23], words[:20], words[30:53], words[30:49]]
    texts = [
        *map(" ".join, texts),
        long_text,
        apply_random_edits(rng, long_text, 900),
        long_text[: len(long_text) // 2],
    ]
    assert_groups(spark, dict(enumerate(texts)), SimilarityConfig(4, 0.85))


def test_counts_singleton_shingles_across_all_documents(spark):
    texts = make_corpus(5)
    shingle_sets = {
        doc_id: brute_force.shingles(text, 2) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    expected = Counter(
        doc_id
        for doc_id, shingles in shingle_sets.items()
        for shingle in shingles
        if doc_freqs[shingle] == 1
    )
    assert (
        dict(
            count_singleton_shingles(
                make_documents_df(spark, texts.items()), 2, 1
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rng = random.Random(6)
    text, other_text = prose(rng, 200), prose(rng, 50)
    docs = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (8, other_text),
        (8, other_text),
    ]
    docs += [(None, text), (9, None)]
    docs = make_documents_df(
        spark, [*docs, (11, text), (11, "a smaller set under the same id")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        3: 1,
        8: 1,
        None: 1,
        9: 1,
    }


def test_empty_input_produces_no_groups(spark):
    assert_groups(spark, {}, SimilarityConfig())


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


@pytest.mark.parametrize("order", [1, -1])
def test_duplicate_id_keeps_the_row_used_for_comparison(spark, order):
    rng = random.Random(5)
    short_text = prose(rng, 20)
    long_text = prose(rng, 60)
    rows = [
        (short_text, 1),
        (short_text, 2),
        (long_text, 2),
        (long_text, 2),
        (None, 2),
        (short_text, None),
        (short_text, None),
    ]
    input_df = table(spark, rows[::order], "text string, doc_id bigint").coalesce(1)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(short_text, 1), (long_text, 2), (short_text, None), (short_text, None)]
    assert Counter(deduplicated_df.select("text", "doc_id").collect()) == Counter(
        expected
    )
