"""Tests for BM25 retrieval against brute-force scoring and leak detection on a synthetic benchmark."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pulsegrid.llm import bm25
from pulsegrid.llm.arrays import lengths_to_offsets
from pulsegrid.llm.decontamination import (
    ContaminationConfig,
    to_completion_items,
    flag_contamination,
    decontaminate,
    find_leaks,
)
from tests.llm.made_up import make_documents_df, apply_random_edits, prose, table

RNG = random.Random(1)
BENCHMARK_ITEMS = [
    (i, prose(RNG, RNG.randint(15, 40)), prose(RNG, 8)) for i in range(60)
]
BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"


def inside(passage: str, before: int = 70) -> str:
    return f"{prose(RNG, before)} {passage} {prose(RNG, 70)}"


@pytest.mark.parametrize("threshold", [0.1, 0.4, 1.0])
def test_pruning_keeps_all_items_above_threshold(threshold, monkeypatch):
    def compute_term_weights(item: np.ndarray) -> dict[int, float]:
        norm = 1.2 * (0.25 + 0.75 * len(item) / np.mean(list(map(len, items))))
        return {
            term: math.log1p((150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * n
            / (n + norm)
            for term, n in Counter(item).items()
        }

    monkeypatch.setattr(bm25, "_BOUNDS_PER_STEP", 300)
    rng = np.random.default_rng(1)
    items = [rng.zipf(1.3, rng.integers(1, 25)) % 300 for _ in range(150)]
    doc_freqs = Counter(term for item in items for term in set(item))
    queries = [np.union1d(items[i], items[i + 1][:4]) for i in range(40)] + [
        np.zeros(0, int)
    ]
    all_scores = {
        (query_id, item_id): sum(weights.get(term, 0) for term in query)
        / sum(weights.values())
        for item_id, weights in enumerate(map(compute_term_weights, items))
        for query_id, query in enumerate(queries)
    }
    index = bm25.Bm25Index(
        np.concatenate(items), lengths_to_offsets(list(map(len, items)))
    )
    term_ids = index.terms.get_indexer(np.concatenate(queries))
    hits = index.search_all(
        term_ids, lengths_to_offsets(list(map(len, queries))), threshold
    )
    expected = {
        pair: score for pair, score in all_scores.items() if score >= threshold - 1e-9
    }
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


def test_finds_leaks_across_passage_boundaries(spark):
    rows = [
        (i, inside(" ".join(BENCHMARK_ITEMS[i % 60][1:]), before=i)) for i in range(140)
    ]
    rows.append((140, inside(" ".join(BENCHMARK_ITEMS[20][1:]), before=100_000)))
    config = ContaminationConfig(passage_words=50, index_bytes=6000)
    leaks = find_leaks(
        make_documents_df(spark, rows),
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        config,
    ).collect()
    assert [leak[:5] for leak in sorted(leaks)] == [
        (i, i % 60, 1, 1, 1) for i in range(141)
    ]


def test_leaks_do_not_depend_on_the_number_of_indexes(spark):
    rng = random.Random(2)
    shared_prefix = prose(rng, 6)
    rows = [
        (i, f"{shared_prefix} {question}", answer)
        for i, question, answer in BENCHMARK_ITEMS
    ]
    texts = [
        inside(apply_random_edits(rng, " ".join(row[1:]), 7), before=9 * row[0])
        for row in rows
    ]
    corpus_df = make_documents_df(spark, enumerate(texts))
    items_df = table(spark, [*rows, (60, prose(rng, 300), "")], BENCHMARK_SCHEMA)
    single_index_leaks = sorted(find_leaks(corpus_df, items_df).collect())
    assert len(single_index_leaks) > 30
    assert (
        sorted(
            find_leaks(
                corpus_df, items_df, ContaminationConfig(index_bytes=6000)
            ).collect()
        )
        == single_index_leaks
    )


def test_flags_contamination_by_question_and_answer_overlap(spark):
    _, question, answer = max(BENCHMARK_ITEMS, key=lambda item: len(item[1]))
    words = f"{question} {answer}".split()
    word_pairs = [" ".join(words[i : i + 2]) for i in range(0, len(words), 2)]
    expected_by_passage = {
        f"{question}\n\n{answer}".upper().replace(" ", ", "): True,
        f"{apply_random_edits(RNG, question, 4)} {answer}": True,
        question: True,
        answer: False,
        " ".join(words[:12]): False,
        " ".join(reversed(word_pairs)): False,
        "": False,
    }
    corpus_df = make_documents_df(spark, enumerate(map(inside, expected_by_passage)))
    rows = sorted(
        flag_contamination(
            corpus_df, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [row.contaminated for row in rows] == list(expected_by_passage.values())
    assert (rows[2].question_overlap, rows[2].answer_overlap, rows[3].score) == (
        1,
        0,
        None,
    )


def test_long_verbatim_span_is_a_leak_regardless_of_item_length(spark):
    short_item, long_item = ([f"w{n}x{i}" for i in range(n)] for n in (59, 200))
    items_df = table(
        spark,
        enumerate(map(" ".join, (short_item, long_item))),
        "item_id bigint, text string",
    )
    spans = [
        short_item[:35],
        short_item[-36:],
        short_item[9:50],
        long_item[:119],
        long_item[144:157],
        long_item[50:62],
    ]
    texts = [inside(" ".join(span)) for span in spans]
    texts += [inside(" ".join(long_item[-13:]), offset) for offset in range(185, 205)]
    leaks = sorted(
        find_leaks(
            make_documents_df(spark, enumerate(texts)), to_completion_items(items_df)
        ).collect()
    )
    assert [leak[:2] for leak in leaks] == [
        (i, int(i > 2)) for i in range(26) if i != 5
    ]
    assert [leak.score for leak in leaks[3:5]] == pytest.approx([118 / 199, 12 / 199])


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    text = BENCHMARK_ITEMS[0][1]
    items = [
        (1, text, None),
        (1, text, None),
        (None, None, text),
        (2, None, None),
        (3, "ka", "ko"),
    ]
    items = table(spark, items, BENCHMARK_SCHEMA)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "ka ko")]
    corpus_df = make_documents_df(spark, rows)
    actual = Counter(row[:3] for row in flag_contamination(corpus_df, items).collect())
    assert actual == {(1, True, 2): 2, (None, True, 2): 1} | {
        (i, False, 0): 1 for i in (2, 3, 4)
    }
    clean_df = decontaminate(corpus_df, items)
    assert clean_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4]
    assert decontaminate(corpus_df, items.limit(0)).count() == 6
    assert flag_contamination(corpus_df.limit(0), items).collect() == []


def test_splits_plain_text_items_into_prompt_and_completion(spark):
    rows = [(1, "a b\nc d e f g h"), (2, "a"), (3, None)]
    items_df = to_completion_items(table(spark, rows, "item_id bigint, text string"))
    assert sorted(items_df.collect()) == [
        (1, "a b c d e f", "g h"),
        (2, "a", ""),
        (3, "", ""),
    ]
