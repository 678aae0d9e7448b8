"""Tests for toxicity scoring. All insults and group names are made-up nonsense words."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from closebook.llm import toxicity
from closebook.llm.factorization import TrainingConfig, Examples, FactorizationMachine
from closebook.llm.ragged import Ragged
from closebook.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support import collect_multiset, make_df, collect_tuples

FAST_FIT_PARAMS = {"buckets": 2**14, "descent": TrainingConfig(steps=20)}


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def test_prediction_includes_all_pairwise_feature_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = dict(zip([1, 4, 5, 8], rng.random(4)))
    logit = 0.3 + sum(model.weights[a] * value for a, value in features.items())
    for a, b in combinations(features, 2):
        logit += model.vectors[a] @ model.vectors[b] * features[a] * features[b]

    examples = Examples(
        Ragged.of_lists([[], features, []], np.uint32), np.array([*features.values()])
    )

    assert model.predict(examples) == pytest.approx(
        1 / (1 + np.exp([-0.3, -logit, -0.3]))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    labels = np.array([1, 0])
    examples = Examples(Ragged.of_lists([[0, 1, 2], [3, 4]], np.uint32), rng.random(5))
    params = rng.normal(size=1 + 5 + 5 * 3)

    def build_model(flat_params):
        return FactorizationMachine(
            flat_params[0], flat_params[1:6], flat_params[6:].reshape(5, 3)
        )

    def log_loss(flat_params):
        return -np.log(
            np.abs(1 - labels - build_model(flat_params).predict(examples))
        ).mean()

    actual = np.concatenate(
        list(map(np.ravel, build_model(params).gradients(examples, labels)))
    )

    deltas = np.eye(len(params)) * 1e-6
    expected = [
        (log_loss(params + delta) - log_loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_document_score_is_max_over_sliding_windows(spark):
    rng = np.random.default_rng(3)
    model = FactorizationMachine(-1, rng.normal(size=64), rng.normal(size=(64, 2)) / 3)
    word_lists = [generate_words(size, size) for size in (0, 1, 90, 100, 110, 150, 700)]

    def score_window(window):
        features = {
            key: (count / len(window)) ** 0.5 for key, count in Counter(window).items()
        }
        logit = model.bias + sum(
            model.weights[key] * value for key, value in features.items()
        )
        for a, b in combinations(features, 2):
            logit += model.vectors[a] @ model.vectors[b] * features[a] * features[b]
        return 1 / (1 + np.exp(-logit))

    def score_document(words):
        terms = [
            term
            for word in words
            for term in [word] + [f"{word[:4]}-"] * (len(word) > 4)
        ]
        hashed = [xxh32_intdigest(term.encode()) % 64 for term in terms]
        windows = [
            hashed[start : start + 128] for start in range(0, len(hashed) - 128, 64)
        ]
        return max(map(score_window, [*windows, hashed[-128:]]))

    scored = with_toxicity(
        documents(spark, enumerate(" ".join(words).upper() for words in word_lists)),
        model,
    )

    assert [s for (s,) in collect_tuples(scored, "score")] == pytest.approx(
        list(map(score_document, word_lists)), 1e-4
    )


def test_detects_toxic_passage_in_long_clean_document(spark):
    def make_passage(seed, n_insults):
        return " ".join(
            generate_words(seed, 15)
            + ["grubbish"] * n_insults
            + generate_words(-seed, 15)
        )

    rows = [
        (n, f"{make_passage(n, 2 * (n % 2))} {generate_text(n + 0.5, n % 90)}")
        for n in range(400)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    model = fit_toxicity(documents(spark, rows), labels, buckets=2**14)
    long_rows = [
        (n, f"{generate_text(1, 3000)} {make_passage(999, n)} {generate_text(2, 2000)}")
        for n in (0, 2)
    ]

    scores = dict(
        collect_tuples(
            with_toxicity(documents(spark, long_rows), model), "doc_id", "score"
        )
    )

    assert scores[0] < 0.3 and scores[2] > 0.7


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    rng, rows, label_rows = random.Random(1), [], []
    for doc_id in range(1500):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            *generate_words(doc_id, 20),
            ("grubbish", "snorkly")[insult],
            ("zogs", "quibs")[group],
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        label_rows.append((doc_id, int(insult == group)))
    docs = documents(spark, rows)
    labels = make_labels_df(spark, label_rows[:1000])

    def held_out_accuracy(config):
        model = fit_toxicity(docs, labels, buckets=2**16, descent=config)
        scores = dict(collect_tuples(with_toxicity(docs, model), "doc_id", "score"))
        return np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in label_rows[1000:]]
        )

    assert held_out_accuracy(TrainingConfig()) > 0.95
    assert held_out_accuracy(TrainingConfig(vector_penalty=100)) < 0.6


def test_training_sample_is_deduplicated_and_respects_class_limits(spark, monkeypatch):
    fit_spy = Mock(wraps=FactorizationMachine.fit)
    monkeypatch.setattr(toxicity, "FactorizationMachine", Mock(fit=fit_spy))
    rows = [(doc_id, f"text {min(doc_id, 153):05}") for doc_id in range(200)]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id >= 150)) for doc_id in range(200)]
    )

    def get_class_sizes(**limits):
        fit_toxicity(documents(spark, rows), labels, **FAST_FIT_PARAMS, **limits)
        return list(np.bincount(fit_spy.call_args.args[1]))

    assert get_class_sizes(class_rows=60) == [60, 4]
    assert get_class_sizes(class_bytes=75) == [7, 4]


def test_edge_case_row_scores_depend_only_on_text(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (5, None), (6, 0), (None, 1), (99, 1)]
    )

    scored = with_toxicity(docs, fit_toxicity(docs, labels, **FAST_FIT_PARAMS))

    rows = collect_tuples(scored, "text", "score")
    scores = {text or "": score for text, score in rows}
    assert scored.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= score == scores[text or ""] <= 1 for text, score in rows)
    assert max(scores, key=scores.get) == EDGE_CASE_ROWS[0][1]


def test_scores_are_constant_for_empty_or_single_class_training_data(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(
        empty_df, make_labels_df(spark, []), **FAST_FIT_PARAMS
    )
    single_class_model = fit_toxicity(
        docs, make_labels_df(spark, [(1, 0), (2, 0)]), **FAST_FIT_PARAMS
    )

    assert collect_multiset(with_toxicity(docs, untrained_model), "score") == {
        (0.5,): 3
    }
    assert (
        collect_tuples(with_toxicity(docs, single_class_model), "score")
        == [(pytest.approx(0.25),)] * 3
    )
    assert with_toxicity(empty_df, untrained_model).isEmpty()
