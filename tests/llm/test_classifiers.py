"""Tests for the language, quality and toxicity models on held-out synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, struct

from pulsegrid.llm import arrays, language_id
from pulsegrid.llm.language_id import fit_language_model
from pulsegrid.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from pulsegrid.llm.rule_ensemble import fit_rule_ensemble, logistic_lasso
from pulsegrid.llm.text_statistics import STATISTICS, text_statistics
from pulsegrid.llm.toxicity import (
    TOXICITY_THRESHOLD,
    SparseMatrix,
    fit_from_labels,
    fit_toxicity_model,
    minimise_risk,
)
from tests.llm.made_up import (
    INSULTS,
    SYLLABLES,
    make_documents_df,
    apply_random_edits,
    junk,
    prose,
    table,
)

LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def apply_to_texts(spark, column_fn, texts: list) -> list:
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", column_fn(col("text"))
    )
    return [value for _, value in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def teaching_texts() -> list[tuple]:
    rng = random.Random(1)
    rows = [(i, prose(rng, 30, lang), lang) for i, lang in enumerate([*SYLLABLES] * 5)]
    return [
        *rows,
        rows[0],
        (None, None, "kor"),
        (90, "unlabelled", None),
        (91, "12 !", "nil"),
    ]


@pytest.fixture(scope="module")
def language_model(spark, teaching_texts):
    return fit_language_model(
        table(spark, teaching_texts, LANGUAGE_SCHEMA), 4, min_share=0.001
    )


def test_language_scoring_backs_off_from_words_to_shorter_ngrams(
    spark, teaching_texts, language_model
):
    def extract_features(word: str, n: int) -> list[str]:
        return (
            [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]
        )

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"\p{L}+", (text or "").lower())

    def score_word(word: str) -> np.ndarray:
        for n in (0, 4, 3, 2, 1):
            rows = [
                [frequencies[lang, n].get(f, 0) for lang in SYLLABLES]
                for f in extract_features(word, n)
            ]
            if log_probs := [
                np.log(np.maximum(row, 0.0001)) for row in rows if any(row)
            ]:
                return np.mean(log_probs, axis=0)

    frequencies = {}
    for lang in SYLLABLES:
        words = [
            w
            for _, text, label in teaching_texts
            if label == lang
            for w in tokenize(text)
        ]
        for n in range(5):
            counts = Counter(
                feature for word in words for feature in extract_features(word, n)
            )
            total = counts.total()
            frequencies[lang, n] = {
                f: c / total for f, c in counts.items() if c / total >= 0.001
            }

    rng = random.Random(2)
    texts = [prose(rng, 4, lang) for lang in [*SYLLABLES] * 4]
    texts += ["QQQ kaQ, bréß", "ko-ung 7 eux"]
    for text, prediction in zip(
        texts, apply_to_texts(spark, language_model.identify, texts), strict=True
    ):
        likelihoods = np.exp(np.mean(list(map(score_word, tokenize(text))), axis=0))
        assert prediction == (
            [*SYLLABLES][likelihoods.argmax()],
            pytest.approx(likelihoods.max() / likelihoods.sum()),
        )


def test_language_id_uses_full_text_and_returns_und_without_letters(
    spark, language_model, monkeypatch
):
    monkeypatch.setattr(arrays, "TEXT_BYTES_PER_STEP", 1000)
    rng = random.Random(3)
    long_text = f"{prose(rng, 30_000, 'kor')} {prose(rng, 70_000, 'zum')}"
    predictions = apply_to_texts(
        spark, language_model.identify, [long_text, None, "", "1 2 ?", "́"]
    )
    assert predictions[0].lang == "zum" and predictions[1:] == [("und", 0.0)] * 4


def test_language_id_handles_ties_and_empty_training_data(spark):
    train_df = table(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LANGUAGE_SCHEMA
    )
    assert apply_to_texts(spark, fit_language_model(train_df).identify, ["same"]) == [
        ("a", 0.5)
    ]
    assert apply_to_texts(
        spark, fit_language_model(train_df.limit(0)).identify, ["same"]
    ) == [("und", 0.0)]


def test_rejects_oversized_language_model(spark, teaching_texts, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_MODEL_ENTRIES", 10)
    with pytest.raises(ValueError, match="min_share"):
        fit_language_model(table(spark, teaching_texts, LANGUAGE_SCHEMA))


def test_computes_text_statistics(spark):
    stats, *blank_stats = apply_to_texts(
        spark, text_statistics, ["Äb 12 $$ Äb 12 $$\nlonger word.", None, " \n"]
    )
    expected = [8, 23 / 8, 4, 14 / 23, 2 / 14, 4 / 23, 4 / 23]
    expected += [2 / 8, 4 / 8, 1 / 8, 5 / 8, 2 / 8, 1 / 6]
    assert list(stats) == pytest.approx(expected)
    assert blank_stats == [(0.0,) * len(STATISTICS)] * 2


def test_text_statistics_handles_invalid_utf8(spark):
    malformed_df = spark.createDataFrame(pa.table({"raw": [b"made up \xff\xfe bytes"]}))
    assert (
        malformed_df.select(text_statistics(col("raw").cast("string")))
        .first()[0]
        .n_words
        == 4
    )


def test_logistic_lasso_converges_to_optimum():
    rng = np.random.default_rng(1)
    design = np.column_stack([np.ones(600, bool), rng.random((600, 12)) < 0.4])
    labels = (design[:, :4] @ [-1, 2, -2, 1] + rng.logistic(size=600) > 0).astype(int)
    weights = logistic_lasso(design, labels, 0.02)
    gradient = (1 / (1 + np.exp(-(design @ weights))) - labels) @ design / 600
    active_set = np.flatnonzero(weights)[1:]
    assert gradient[active_set] == pytest.approx(
        -0.02 * np.sign(weights[active_set]), abs=1e-4
    )
    assert (
        abs(gradient[0]) < 1e-4
        and np.abs(gradient).max() < 0.0201
        and 3 <= len(active_set) <= 5
    )


def test_rule_ensemble_learns_conjunction(spark):
    features = dict(zip("xyz", np.random.default_rng(2).random((3, 1500))))
    labels = ((features["x"] > 0.3) & (features["y"] <= 0.6)).astype(int)
    model = fit_rule_ensemble(
        {name: values[:1000] for name, values in features.items()}, labels[:1000]
    )
    held_out_df = spark.createDataFrame(pa.table(features | {"label": labels})[1000:])
    predictions = held_out_df.select(
        "label", model.probability(struct(*features)) > 0.5
    ).collect()
    assert np.mean([label == prediction for label, prediction in predictions]) > 0.98
    assert len(model.weights) <= 15 and "x > 0.3" in str(model).replace("0.29", "0.3")


def test_quality_model_separates_junk_from_prose(spark):
    rng = random.Random(4)
    texts = [(prose if i % 4 else junk)(rng, rng.randint(20, 300)) for i in range(300)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)] + [
        (0, 0, 0),
        (1, None, 0),
        (None, 1, 0),
    ]
    corpus_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, None)]
    )
    model = fit_quality_model(
        corpus_df, table(spark, labels, LABELS_SCHEMA), max_examples=150
    )
    edge_cases = [None, "", prose(rng, 100) + " $$$" * 100_000]
    scores = apply_to_texts(
        spark, lambda text: quality_score(model, text), texts[200:] + edge_cases
    )
    assert [score >= QUALITY_THRESHOLD for score in scores] == [
        i % 4 > 0 for i in range(100)
    ] + [False] * 3


def test_empty_labels_give_neutral_quality_and_zero_toxicity(spark):
    corpus_df = make_documents_df(spark, [])
    labels_df = table(spark, [], LABELS_SCHEMA)
    model = fit_quality_model(corpus_df, labels_df)
    assert apply_to_texts(
        spark, lambda text: quality_score(model, text), ["words", None]
    ) == [0.5, 0.0]
    assert apply_to_texts(
        spark, fit_from_labels(corpus_df, labels_df).score, [INSULTS[0], None]
    ) == [0.0, 0.0]


def test_toxicity_model_learns_from_positive_and_unlabelled_examples(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(50, 400)) for _ in range(900)]
    texts[::6] = [
        apply_random_edits(rng, t, math.ceil(t.count(" ") / 50), INSULTS)
        for t in texts[::6]
    ]
    corpus_df = make_documents_df(
        spark, [*enumerate(texts[:700]), (0, texts[0]), (None, "x"), (990, None)]
    )
    model = fit_toxicity_model(
        corpus_df, corpus_df.filter("doc_id % 18 = 0"), prior=1 / 6
    )
    text_with_toxic_suffix = f"{prose(rng, 50_000)} {' '.join(INSULTS * 200).upper()}!"
    scores = apply_to_texts(
        spark, model.score, [*texts, text_with_toxic_suffix, None, ""]
    )
    expected = [i % 6 == 0 for i in range(900)] + [True, False, False]
    assert [score >= TOXICITY_THRESHOLD for score in scores] == expected


def test_term_selection_uses_full_corpus_regardless_of_sampling(spark):
    # Synthetic words: each insult appears in ten confirmed texts; topics also appear in non-toxic ones.
    texts = [f"{INSULTS[i % 4]} t{i % 8}" for i in range(40)]
    texts += [f"t{i % 8}" for i in range(160)] + ["ka"] * 800
    corpus_df = make_documents_df(spark, enumerate(texts))
    confirmed_df = corpus_df.filter("doc_id < 40")
    model = fit_toxicity_model(
        corpus_df, confirmed_df, 0.04, max_confirmed=3, max_unlabelled=30
    )
    assert {term for term in model.terms if not term.endswith("-")} == set(INSULTS)


def test_every_discriminative_term_gets_a_weight(spark):
    # Generate 2,500 synthetic insults.
    insults = [f"z{i:04}" for i in range(2500)]
    corpus_df = make_documents_df(
        spark, enumerate([" ".join(insults)] * 10 + ["ka ko"] * 190)
    )
    model = fit_toxicity_model(corpus_df, corpus_df.filter("doc_id < 10"), prior=0.05)
    assert set(insults) <= set(model.terms)
    assert len(model.weights) == len(model.terms)


def test_non_toxic_class_risk_stays_non_negative():
    # Each example has its own feature column, so an unconstrained fit would overfit the positives.
    examples = SparseMatrix(100, np.arange(100), np.arange(100), np.ones(100))
    is_positive = np.arange(100) < 20
    weights, bias = minimise_risk(
        examples, is_positive, ~is_positive, 0.3, penalties=np.zeros(100)
    )
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.03


def test_rejects_invalid_prior(spark):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(
            make_documents_df(spark, []), make_documents_df(spark, []), prior=1
        )
