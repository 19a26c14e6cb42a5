"""Tests for GRU gradients and held-out language identification accuracy on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import byte_gru
from blotter.llm.language_id import LanguageModel, fit_language_model, identify_language
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 8
    rows = [
        (generate_text(rng, rng.randint(1, 150), language), language)
        for language in languages
    ]
    edge_case_rows = [(None, "xx"), ("", "xx"), ("12 !", "xx"), ("kaki", None), rows[0]]
    train_docs = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows), "turn", "excerpt"
    )
    return fit_language_model(train_docs, most_documents=60, updates=80)


def make_weights() -> byte_gru.Weights:
    weights = byte_gru.init_weights(3, 2, np.random.default_rng(0))
    return byte_gru.Weights(*(param.astype(float) for param in weights))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = make_weights()
    sequences = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 1, 0])
    sequences[4:, 0] = byte_gru.PAD
    _, gradients = byte_gru.compute_loss_and_gradients(weights, sequences, labels)
    for name, param, gradient in zip(weights._fields, weights, gradients):
        step = 1e-6 * rng.normal(size=param.shape) * (gradient != 0)
        loss_plus, loss_minus = (
            byte_gru.compute_loss_and_gradients(
                weights._replace(**{name: perturbed}), sequences, labels
            )[0]
            for perturbed in (param + step, param - step)
        )
        assert step.any()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    def predict(*tokens):
        return byte_gru.predict_probabilities(
            make_weights(), np.array(tokens)[:, None]
        )[:3, 0, 0]

    assert predict(1, 2, 3, byte_gru.PAD, byte_gru.PAD) == pytest.approx(
        predict(1, 2, 3)
    )
    assert predict(9, 2, 3)[1] != predict(1, 2, 3)[1] != predict(1, 2, 9)[1]


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(4, 99), language).upper(), language)
        for language in [*SYLLABLES] * 50
    ]
    predictions = identify_language(make_df(spark, LABELLED_SCHEMA, rows), model)
    assert model.languages == list(SYLLABLES)
    assert predictions.filter("lang = lang_pred AND lang_score > 0.5").count() == len(
        rows
    )


def test_pools_probabilities_over_entire_long_text(model):
    rng = random.Random(2)
    prefix = generate_text(rng, 10_000, "aa")
    suffix = generate_text(rng, 30_000, "bb")
    (pooled,) = model.probabilities(pa.array([f"{prefix} {suffix}"]))
    prefix_fraction = len(prefix) / len(f"{prefix} {suffix}".encode())
    assert pooled == pytest.approx([prefix_fraction, 1 - prefix_fraction, 0], abs=0.03)


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["12 ²!", *generate_edge_case_texts()]), "lang_pred"
    )
    predictions = collect_sorted_rows(
        identify_language(docs, model), "doc_id", "lang_pred", "lang_score"
    )
    assert predictions[:4] == [(n, "und", 0) for n in range(4)]
    assert predictions[4][1:] == pytest.approx(predictions[5][1:])
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert identify_language(docs.limit(0), model).count() == 0


def test_tie_picks_first_language_and_untrained_model_predicts_undetermined(spark):
    zero_weights = byte_gru.Weights(*(0 * param for param in make_weights()))
    assert LanguageModel(["aa", "bb"], zero_weights).predict(pa.array(["x"]))[
        0
    ].to_pylist() == ["aa"]
    untrained_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_language(documents(spark, ["x"]), untrained_model)
    ) == [(0, "x", "und", 0)]
