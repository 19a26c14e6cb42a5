"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Besides a short list of insults, the features use a lexicon learned from the labels: words and
stems that occur mostly in toxic documents. Spark counts the terms and computes the features of a
bounded sample, and the trees are fitted to that small matrix.

Both the lexicon and the trees overfit their training data, so the sample is split into folds to
prevent label leakage. Each fold's features use a lexicon learned from the other folds, and the
calibration is fitted only on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm import ragged
from blotter.llm.boosting import Calibration, Forest, fit_forest, fit_isotonic
from blotter.llm.frames import (
    broadcast_if_small,
    quoted_col,
    clean_text_col,
    slice_text_batches,
    uniform_hash,
    with_computed_columns,
)
from blotter.llm.toxic_features import TIERS, Lexicon, ScannedTexts
from blotter.llm.words import ngram_hashes
from blotter.storage.scratch import materialize, materialize_with_metrics

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 50_000
NUM_FOLDS = 4
# Each toxic document votes for its top terms, and a term needs a minimum number of votes to be
# selected. Terms that only co-occur with stronger ones, as in duplicated texts, get no votes.
VOTES_PER_DOCUMENT, FEWEST_VOTES = 3, 2
# Term frequency is capped per document and down-weighted when the term's share of the words is
# below this density, because a single occurrence in a long text is weak evidence.
MOST_COUNTED_USES, TELLING_DENSITY = 3, 0.005
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier whose size does not grow with the corpus."""

    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scanned = ScannedTexts(texts)
        scores = self.calibration(
            self.forest.log_odds(_feature_matrix(scanned, self.lexicon))
        )
        return scores * (np.diff(scanned.words.offsets) > 0)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on at most `most_documents` documents that have a 0 or 1 label in `labels`.

    Null labels and labels without a matching document are ignored. Duplicate ids count once, as
    toxic if any of their labels is toxic. With no labelled documents, every score is 0.
    """
    texts = documents.select(
        quoted_col(id_col).alias("id"), clean_text_col(text_col).alias("text")
    )
    is_toxic = quoted_col(label_col).cast("int") > 0
    binary_labels = labels.select(
        quoted_col(id_col).alias("id"), is_toxic.alias("toxic")
    )
    sample = _sample_training_data(texts, binary_labels.dropna(), most_documents)
    *fold_lexicons, lexicon = _learn_lexicons(sample)
    examples = sample.mapInArrow(
        partial(_build_training_examples, lexicons=fold_lexicons),
        "fold int, toxic boolean, features array<double>",
    ).toArrow()
    num_features = _feature_matrix(ScannedTexts(pa.array([""])), lexicon).shape[1]
    features = ragged.from_lists(examples["features"])[0].reshape(-1, num_features)
    targets = examples["toxic"].to_numpy().astype(float)
    folds = examples["fold"].to_numpy()
    order = np.lexsort([targets, folds, *features.T])
    features = features[order]
    targets = targets[order]
    folds = folds[order]

    oof_scores = np.zeros(len(features))
    for held_out in folds == np.arange(NUM_FOLDS)[:, None]:
        oof_scores[held_out] = fit_forest(
            features[~held_out], targets[~held_out]
        ).log_odds(features[held_out])
    return ToxicityModel(
        lexicon, fit_forest(features, targets), fit_isotonic(oof_scores, targets)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that the whole text would be labelled toxic.

    Texts that are null, empty or contain no words score 0, and identical texts score the same. All
    rows, including duplicates, and all other columns are preserved; an existing `toxicity` column
    is replaced. Empty input produces empty output.
    """
    return with_computed_columns(
        documents,
        clean_text_col(text_col),
        lambda texts: [model.score(texts)],
        "toxicity double",
    )


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, most_documents: int
) -> DataFrame:
    """Sample `text, toxic, fold` rows, selecting ids first to avoid shuffling unsampled texts."""
    labels = labels.groupBy("id").agg(*named_exprs(toxic="max(toxic)"))
    labels, metrics = materialize_with_metrics(
        labels.join(texts, "id", "left_semi"), rows="count(*)"
    )
    approx_rank = uniform_hash("id") * metrics["rows"]
    sampled_labels = (
        labels.where(approx_rank < 2 * most_documents)
        .orderBy(approx_rank, "id")
        .limit(most_documents)
    )
    sample = texts.join(broadcast_if_small(sampled_labels, most_documents), "id")
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    sample = (
        sample.repartition(num_partitions, "id")
        .groupBy("id", "toxic")
        .agg(*named_exprs(text="min(text)"))
    )
    return materialize(
        with_computed_columns(
            sample.drop("id"), F.col("text"), _assign_folds, "fold int"
        )
    )


def _assign_folds(texts: pa.Array) -> list[np.ndarray]:
    """Assign folds by minimum shingle hash to keep near-duplicates from leaking across folds."""
    scanned = ScannedTexts(texts)
    shingles, offsets = ngram_hashes(scanned.hashes, scanned.words.offsets, 3)
    return [
        (ragged.reduce_rows(np.minimum, shingles, offsets) % NUM_FOLDS).astype(np.int32)
    ]


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one learned from all folds."""
    counts = sample.mapInArrow(
        _count_terms, "term bigint, fold int, toxic float, uses float"
    )
    sums = [
        F.sum(F.when(F.col("fold") != fold, F.col(name)).otherwise(0)).alias(
            f"{name}_{fold}"
        )
        for fold in range(NUM_FOLDS + 1)
        for name in ("toxic", "uses")
    ]
    base_rate = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    strengths = [
        _toxicity_score(F.col(f"toxic_{fold}"), F.col(f"uses_{fold}"), base_rate)
        for fold in range(NUM_FOLDS + 1)
    ]
    top_terms = (
        counts.groupBy("term")
        .agg(*sums)
        .where(f"toxic_{NUM_FOLDS} >= {FEWEST_VOTES}")
        .select("term", F.array(strengths).alias("strengths"))
        .where(F.array_max("strengths") >= TIERS[0])
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    terms = pd.Index(top_terms["term"].to_numpy())
    strengths = (
        ragged.from_lists(top_terms["strengths"])[0].reshape(-1, NUM_FOLDS + 1).T
    )
    candidates = [
        Lexicon(terms, np.where(row >= TIERS[0], row, 0)) for row in strengths
    ]
    selected = (
        sample.where("toxic")
        .mapInArrow(
            partial(_top_terms_per_document, candidates=candidates),
            "lexicon int, term bigint",
        )
        .groupBy("lexicon", "term")
        .count()
        .where(f"count >= {FEWEST_VOTES}")
        .toArrow()
    )
    selected_terms = selected["term"].to_numpy()
    lexicon_ids = selected["lexicon"].to_numpy()
    masks = [
        terms.isin(selected_terms[lexicon_ids == lexicon_id])
        for lexicon_id in range(NUM_FOLDS + 1)
    ]
    return [Lexicon(terms[mask], row[mask]) for mask, row in zip(masks, strengths)]


def _toxicity_score(
    toxic_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Rescale the Wilson lower bound of a term's toxic rate, mapping [base_rate, 1] to [0, 1]."""
    z = _CONFIDENCE_Z
    spread = F.sqrt(
        toxic_count * (total_count - toxic_count) / F.greatest(total_count, F.lit(1))
        + z * z / 4
    )
    lower_bound = (toxic_count + z * z / 2 - z * spread) / (total_count + z * z)
    return (lower_bound - base_rate) / max(1 - base_rate, 1e-9)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's weighted counts per term and fold, over toxic and over all documents."""
    for fold, batch in _slices_by_fold(batches):
        scanned = ScannedTexts(batch["text"])
        codes, terms = pd.factorize(scanned.terms.ravel())
        # A word too short to stem is stored as its own stem; avoid counting it twice.
        is_counted = (scanned.terms != scanned.terms[:, :1]) | (
            np.arange(scanned.terms.shape[1]) == 0
        )
        term_doc_keys = codes.reshape(is_counted.shape)[scanned.codes] * len(batch)
        term_doc_keys += ragged.row_indices(scanned.words.offsets)[:, None]
        term_doc_keys, counts = np.unique(
            term_doc_keys[is_counted[scanned.codes]], return_counts=True
        )
        codes, doc_indices = np.divmod(term_doc_keys, len(batch))
        density_ratio = (
            counts / np.diff(scanned.words.offsets)[doc_indices] / TELLING_DENSITY
        )
        # Round up to multiples of 1/16 so that float sums are exact in any aggregation order.
        weights = (
            np.ceil(
                16
                * np.minimum(counts, MOST_COUNTED_USES)
                * np.minimum(density_ratio, 1)
            )
            / 16
        )
        toxic_weights = (
            weights * batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        )
        yield pa.record_batch(
            {
                "term": terms,
                "fold": np.full(len(terms), fold, np.int32),
                "toxic": np.bincount(codes, toxic_weights).astype(np.float32),
                "uses": np.bincount(codes, weights).astype(np.float32),
            }
        )


def _top_terms_per_document(
    batches: Iterator[pa.RecordBatch], candidates: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's strongest terms per lexicon, excluding the lexicon's held-out fold."""
    for batch in slice_text_batches(batches):
        scanned = ScannedTexts(batch["text"])
        doc_indices = ragged.row_indices(scanned.words.offsets)
        for lexicon_id, lexicon in enumerate(candidates):
            strengths = scanned.term_strengths(lexicon)
            best_idx = scanned.codes, strengths.argmax(axis=1)[scanned.codes]
            words = pd.DataFrame(
                {
                    "owner": doc_indices,
                    "term": scanned.terms[best_idx],
                    "strength": strengths[best_idx],
                }
            )
            words = words[
                (words.strength > 0)
                & (batch["fold"].to_numpy()[doc_indices] != lexicon_id)
            ]
            ranked = words.drop_duplicates().sort_values(
                ["strength", "term"], ascending=False
            )
            terms = ranked.groupby("owner").head(VOTES_PER_DOCUMENT).term.to_numpy()
            yield pa.record_batch(
                {"lexicon": np.full(len(terms), lexicon_id, np.int32), "term": terms}
            )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for fold, batch in _slices_by_fold(batches):
        matrix = _feature_matrix(ScannedTexts(batch["text"]), lexicons[fold])
        features = ragged.to_lists(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )
        yield batch.select(["fold", "toxic"]).append_column("features", features)


def _slices_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(NUM_FOLDS):
            for batch_slice in slice_text_batches(
                [batch.filter(pc.equal(batch["fold"], fold))]
            ):
                yield fold, batch_slice


def _feature_matrix(scanned: ScannedTexts, lexicon: Lexicon) -> np.ndarray:
    return np.stack(list(scanned.features(lexicon).values()), axis=1, dtype=float)
