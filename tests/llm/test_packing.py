"""Tests for tokenization and packing against the underlying tokenizer and a reference best-two-fit."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsegrid.llm import arrays, tokenization
from pulsegrid.llm.packing import best_two_fit, pack_chunks, assemble_sequences
from pulsegrid.llm.tokenization import tokenize_documents
from tests.llm.made_up import make_documents_df, prose, table

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        free_space = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]:
            if len(current_bin) > 1:
                best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
                remaining = sorted(
                    (
                        Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                    ).elements()
                )[::-1]
                current_bin += best_pair
        bins.append(current_bin)
    return bins


@given(st.lists(st.integers(1, 40), max_size=40))
@settings(deadline=None, database=None, max_examples=300)
def test_best_two_fit_matches_reference(lengths):
    bins = list(best_two_fit(lengths, 40))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert [
        [lengths[item] for item in bin_items] for bin_items in bins
    ] == reference_best_two_fit(lengths, 40)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert len(list(best_two_fit([4, 4, 3, 3, 3, 3], 10))) == 2


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_tokenizer_ids(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(arrays, "TEXT_BYTES_PER_STEP", 3000)
    monkeypatch.setattr(tokenization, "_MOST_CACHED_BYTES", 50_000)
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    parts = [
        *"     \n\t\r\xa0\x85 　\x1c",
        "'s",
        "it",
        "É",
        "42",
        "...",
        "—",
        "中",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "a <|endoftext|> b", " a" * 15, " a" * 16, prose(rng, 5000)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    tokens_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_documents(
            make_documents_df(spark, enumerate(texts)), 16, 0, path
        ).collect()
    ):
        assert (
            row.start == len(tokens_by_doc[row.doc_id])
            and row.length == len(row.ids) / 4
        )
        assert row.length == 16 or row.piece == 0 and 0 < row.length < 16
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(tokens_by_doc.values()) == [
        [*encoding.ids, 0] for encoding in encodings
    ]


def test_sequences_contain_each_chunk_once_and_are_nearly_full(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, int(rng.expovariate(1 / 25)))) for i in range(900)]
    chunks_df = tokenize_documents(
        make_documents_df(spark, [*rows, rows[0], (None, "no id"), (None, None)]),
        128,
        0,
    )
    packed_df = pack_chunks(chunks_df, 128, pieces_per_pool=400)
    packed_rows = packed_df.collect()
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == Counter(
        map(tuple, chunks_df.collect())
    )
    for row in packed_rows:
        assert (
            sequences_by_id[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        )
    sequence_lengths = [len(row.ids) // 4 for row in sequences_by_id.values()]
    assert max(sequence_lengths) <= 128 and sum(sequence_lengths) == sum(
        row.length for row in packed_rows
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 128 * 1.02


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    chunks_df = table(spark, [(i, 0, 1 + i * 7 % 10) for i in range(90)], PIECES_SCHEMA)
    baseline_df, repartitioned_df = (
        pack_chunks(df, 10, 40) for df in (chunks_df, chunks_df.repartition(5))
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    assert sorted(baseline_df.columns) == sorted(chunks_df.columns)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_documents(make_documents_df(spark, []), 8, 0), 8)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_chunks(table(spark, [(1, 0, length)], PIECES_SCHEMA), 8)
