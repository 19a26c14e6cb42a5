"""Tests for toxicity features, boosting, calibration and held-out accuracy. Insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from blotter.llm.boosting import fit_forest, fit_isotonic
from blotter.llm.toxic_features import Lexicon, ScannedTexts
from blotter.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs. Every fifth text is toxic, using stems not in any word list."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        words = generate_text(rng, rng.randint(20, 200)).split()
        words += [
            rng.choice(["grob", "Zürp"]) + generate_text(rng, 1)
            for _ in range(2 * (n % 5 == 0))
        ]
        rows.append((" ".join(rng.sample(words, len(words))), int(n % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 500))
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "toxic", "fold", "id"
    )
    edge_case_labels = [(0, 1), (1, None), (500, 1), (501, 0), (None, 1), (9999, 1)]
    labels_df = with_conflicting_columns(
        make_df(spark, LABEL_SCHEMA, [*enumerate(labels), *edge_case_labels]), "text"
    )
    return fit_toxicity_model(
        docs_df.union(docs_df.limit(5)), labels_df, most_documents=450
    )


def test_learns_stems_and_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 300))
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "toxicity"
    )
    assert (
        np.mean([(score >= 0.3) == labels[doc_id] for doc_id, score in scores]) >= 0.98
    )
    assert np.mean([score for _, score in scores]) == pytest.approx(0.2, abs=0.03)


def test_detects_obfuscated_words_at_end_of_text(model):
    clean_text = generate_text(random.Random(5), 190)
    clean_score, toxic_score = model.score(
        pa.array([clean_text, f"{clean_text} GR0Bka, gr0bmi!"])
    )
    assert clean_score < 0.3 <= toxic_score


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, generate_edge_case_texts()), "toxicity"
    )
    scored_df = score_toxicity(df, model)
    scores = [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    ]
    assert scored_df.columns == df.columns
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    assert score_toxicity(df.limit(0), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_fits_model_with_no_labels_or_single_class(spark, labels, score):
    fitted_model = fit_toxicity_model(
        documents(spark, ["some words"]), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert fitted_model.score(pa.array(["other words"])).tolist() == [score]


def test_features_do_not_leak_across_texts():
    texts = [
        "YOU are an id1ot!!",
        "moron",
        "",
        "thank you",
        "sooo s t u p i d, a$$hole",
    ]
    features = ScannedTexts(pa.array(texts)).features(
        Lexicon(pd.Index([], "int64"), np.zeros(0))
    )
    assert features["insult_count"].tolist() == [1, 1, 0, 0, 1]
    assert features["second_person_closeness"].tolist() == [1 / 3, 0, 0, 0, 0]
    assert features["capital_rate"].tolist() == [3 / 18, 0, 0, 0, 0]
    assert features["exclamation_rate"].tolist() == [2 / 18, 0, 0, 0, 0]
    assert features["lookalike_rate"].tolist() == [1 / 18, 0, 0, 0, 2 / 25]
    assert features["stretching_rate"].tolist() == [0, 0, 0, 0, 1 / 25]
    assert features["lone_letter_rate"].tolist() == [0, 0, 0, 0, 6 / 8]


def test_low_weight_term_does_not_accumulate_in_long_text():
    sentence = "rain fell on the quiet town "
    scanned = ScannedTexts(pa.array([sentence * 200, sentence * 5000]))
    features = scanned.features(
        Lexicon(pd.Index(scanned.terms[:1, 0]), np.array([0.3]))
    )
    short_text_features, long_text_features = np.array(list(features.values())).T
    assert features["strongest"].tolist() == [0.3, 0.3]
    assert long_text_features == pytest.approx(short_text_features)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > 0.6)
    forest = fit_forest(features[:3000], labels[:3000].astype(float))
    assert np.mean((forest.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_isotonic_calibration_matches_max_min_formula():
    labels = (np.random.default_rng(0).random(60) < np.linspace(0, 1, 60)).astype(float)
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(n, 60)) for a in range(n + 1))
        for n in range(60)
    ]
    assert fit_isotonic(np.arange(60.0), labels)(np.arange(60.0)) == pytest.approx(
        expected
    )
