"""Language identification with a bidirectional GRU over lowercased UTF-8 bytes.

The model is trained on a bounded sample. At inference time it classifies every byte of each text,
splitting texts into fixed-size windows that are processed in batches. A document's probabilities
are the mean over all its byte positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import byte_gru, ragged
from blotter.llm.frames import (
    quoted_col,
    clean_text_col,
    uniform_hash,
    with_computed_columns,
)
from blotter.llm.words import utf8_bytes

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 8000
MAX_LANGUAGES = 1000
EXCERPT_CHARS = 512
WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 400
_BATCH_SEQUENCES, _BATCH_STEPS = 64, 40
_LEARNING_RATE = 0.03
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label for each output class."""

    languages: list[str]
    weights: byte_gru.Weights | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with shape `[text, language]`. Empty texts get all zeros."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        window_offsets = ragged.lengths_to_offsets(-(-lengths // WINDOW_BYTES))
        doc_indices = ragged.row_indices(window_offsets)
        starts = offsets[doc_indices] + WINDOW_BYTES * ragged.positions_in_row(
            window_offsets
        )
        ends = offsets[doc_indices + 1]
        window_sums = np.zeros((len(doc_indices), len(self.languages)))
        for batch_start in range(0, len(doc_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            sequences = _build_padded_sequences(
                data, starts[batch_slice], ends[batch_slice], WINDOW_BYTES
            )
            byte_probs = byte_gru.predict_probabilities(self.weights, sequences)
            byte_probs *= (sequences != byte_gru.PAD)[:, None]
            window_sums[batch_slice] = byte_probs.sum(axis=0).T
        return (
            ragged.reduce_rows(np.add, window_sums, window_offsets)
            / np.maximum(lengths, 1)[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        probs = self.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        label_indices = has_letter * (probs.argmax(axis=1) + 1)
        return labels.take(label_indices), has_letter * np.minimum(
            probs.max(axis=1), 1.0
        )


def fit_language_model(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_documents: int = MAX_TRAINING_DOCUMENTS,
    hidden_size: int = 12,
    updates: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on one excerpt each from up to `most_documents` documents, balanced by language.

    Rows with a null language or no letters are skipped, and duplicate rows count once. If no rows
    remain, the model predicts `und` for every text. For dozens of languages, increase
    `hidden_size` and `updates` from their defaults.
    """
    sample = _sample_excerpts(documents, text, lang, most_documents)
    if not sample.num_rows:
        return LanguageModel([], None)
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    lang_offsets = ragged.run_offsets(encoded_langs.indices.to_numpy())
    data, offsets = utf8_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(encoded_langs.dictionary), size=_BATCH_SEQUENCES)
        rows = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        excerpt_starts = offsets[rows]
        ends = offsets[rows + 1]
        starts = rng.integers(
            excerpt_starts,
            np.maximum(excerpt_starts, ends - _BATCH_STEPS),
            endpoint=True,
        )
        return _build_padded_sequences(data, starts, ends, _BATCH_STEPS), labels

    weights = byte_gru.init_weights(hidden_size, len(encoded_langs.dictionary), rng)
    byte_gru.train(weights, sample_batch, updates, _LEARNING_RATE)
    return LanguageModel(encoded_langs.dictionary.to_pylist(), weights)


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its probability (`lang_score`).

    Null texts and texts with no letters get `und` with score 0. Long texts are not truncated, and
    ties go to the language that sorts first. All rows, including duplicates, are preserved along
    with their other columns; existing output columns are replaced. Empty input returns no rows.
    """
    schema = "lang_pred string, lang_score double"
    return with_computed_columns(documents, clean_text_col(text), model.predict, schema)


def _sample_excerpts(
    documents: DataFrame, text: str, lang: str, most_documents: int
) -> pa.Table:
    """Return a stratified sample of `lang, excerpt` rows, sorted by language.

    Document selection and excerpt position are both deterministic, based on the text's hash.
    """
    labelled_df = documents.select(
        quoted_col(lang).cast("string").alias("lang"),
        clean_text_col(text).alias("text"),
    ).filter("lang IS NOT NULL")
    counts_by_lang = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} has more than {MAX_LANGUAGES} languages.")
    doc_count = F.map_from_arrays(
        F.lit(list(counts_by_lang)), F.lit(list(counts_by_lang.values()))
    )[F.col("lang")]
    # Scaling the hash by the document count approximates a rank (0, 1, 2, ...) within each language.
    approx_rank = uniform_hash("text") * (doc_count if counts_by_lang else 0)
    max_start = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    excerpt = F.substring(
        "text", 1 + F.pmod(F.hash("text"), max_start + 1), EXCERPT_CHARS
    )
    return (
        labelled_df.filter(
            (approx_rank < most_documents) & F.col("text").rlike(_LETTER)
        )
        .select(approx_rank.alias("turn"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(most_documents)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def _build_padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int
) -> np.ndarray:
    """Return `[step, sequence]` byte sequences beginning at `starts` and padded from `ends` onward."""
    indices = starts + np.arange(steps)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.int16(byte_gru.PAD)
    )
