"""Vectorized extraction of dense features for toxic text classification."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm import ragged
from blotter.llm.words import (
    PREFIX_BYTE_MASKS,
    classify_bytes,
    find_words,
    mix64,
    utf8_bytes,
)

# Common insults and profanity in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown creep cunt disgusting dumb dumbass fool fuck fucker fucking garbage
    idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit slut
    stupid trash ugly whore worthless
    abschaum arschloch depp dummkopf scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé merde ordure putain salope
    basura cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
"""
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves
    du dich dir dein deine ihr euch euer
    tu toi ton tes vous votre vos
    tú ti tus usted ustedes vosotros
"""
# Leetspeak characters and the letters they are normalized to.
LOOKALIKES, READ_AS = b"013457@$!*", b"oieastasiu"
STEM_BYTES = range(3, 9)
# Minimum strengths for a learned term to count as weak, moderate or strong.
TIERS = (0.25, 0.5, 0.75)
# Long texts accumulate weak terms by chance, so these are normalized per page of this many words.
PAGE_WORDS = 1000
# An insult within this many words of a second-person pronoun counts as targeted.
NEARBY_WORDS = 4
_OTHER, _SIGN, _LOOKALIKE, _LETTER = range(4)


class Lexicon(NamedTuple):
    """Hashed words and stems, each with its strength as a toxicity signal, from 0 to 1."""

    terms: pd.Index
    strengths: np.ndarray


class ScannedTexts:
    """Texts split into lowercase words, with leetspeak such as `id1ot` and `a$$hole` normalized."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, self._offsets = data, offsets = utf8_bytes(pc.utf8_lower(texts))
        self._classes = classes = classify_bytes(data, _classify_character)
        leet_runs = find_words(data, offsets, classes == _LOOKALIKE)
        text_indices = ragged.row_indices(leet_runs.offsets)
        interior = np.flatnonzero(
            (leet_runs.starts > offsets[text_indices])
            & (leet_runs.ends < offsets[text_indices + 1])
        )
        adjacent_classes = np.minimum(
            classes[leet_runs.starts[interior] - 1], classes[leet_runs.ends[interior]]
        )
        interior = interior[adjacent_classes == _LETTER]
        self._disguised = ragged.concat_ranges(
            leet_runs.starts[interior], leet_runs.lengths[interior]
        )
        normalized = data.copy()
        letters = (
            data[self._disguised]
            .tobytes()
            .translate(bytes.maketrans(LOOKALIKES, READ_AS))
        )
        normalized[self._disguised], classes[self._disguised] = (
            np.frombuffer(letters, "u1"),
            _LETTER,
        )
        self.words = find_words(normalized, offsets, classes == _LETTER)
        self.hashes = self.words.hashes()

        # Compute terms once per distinct word; `codes` maps each occurrence to its distinct word.
        self.codes, unique_hashes = pd.factorize(self.hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self.codes] = np.arange(len(self.codes))
        prefixes = self.words.heads()[word_indices]
        lengths = self.words.lengths[word_indices]
        stems = [
            np.where(
                lengths >= n, mix64(prefixes & PREFIX_BYTE_MASKS[n]), unique_hashes
            )
            for n in STEM_BYTES
        ]
        self.terms = np.stack([unique_hashes, *stems], axis=1).view(np.int64)

    def term_strengths(self, lexicon: Lexicon) -> np.ndarray:
        """Look up the strength of each entry in `terms`, using 0 for terms not in the lexicon."""
        lexicon_indices = lexicon.terms.get_indexer(self.terms.ravel()).reshape(
            self.terms.shape
        )
        return np.append(lexicon.strengths, 0.0)[lexicon_indices]

    def features(self, lexicon: Lexicon) -> dict[str, np.ndarray]:
        """Compute each feature per text. Length is excluded because it does not imply toxicity."""
        offsets = self.words.offsets
        n_words = np.maximum(np.diff(offsets), 1)
        strength = self.term_strengths(lexicon).max(axis=1)[self.codes]
        is_insult = self._is_one_of(INSULTS)
        word_masks = {
            "insult": is_insult,
            **{f"term_{tier}": strength >= tier for tier in TIERS},
        }
        features = {}
        for name, mask in word_masks.items():
            features[f"{name}_count"] = ragged.count_true_per_row(mask, offsets)
            features[f"{name}_density"] = features[f"{name}_count"] / n_words
        n_pages = np.maximum(n_words / PAGE_WORDS, 1)
        features[f"term_{TIERS[0]}_count"] = (
            features[f"term_{TIERS[0]}_count"] / n_pages
        )
        word_scores = np.maximum(strength, is_insult)
        is_toxic_word = word_scores >= TIERS[1]
        features["strongest"] = ragged.reduce_rows(np.maximum, word_scores, offsets)
        strong_evidence = ragged.reduce_rows(
            np.add, is_toxic_word * word_scores**2, offsets
        )
        weak_evidence = ragged.reduce_rows(
            np.add, ~is_toxic_word * word_scores**2, offsets
        )
        features["evidence"] = strong_evidence + weak_evidence / n_pages
        features["evidence_density"] = (strong_evidence + weak_evidence) / n_words

        is_second_person = self._is_one_of(SECOND_PERSON)
        closeness = self._closeness(is_toxic_word, is_second_person)
        features["second_person_density"] = (
            ragged.count_true_per_row(is_second_person, offsets) / n_words
        )
        features["second_person_closeness"] = ragged.reduce_rows(
            np.maximum, closeness, offsets
        )
        features["aimed_count"] = ragged.count_true_per_row(
            closeness >= 1 / NEARBY_WORDS, offsets
        )
        features["lone_letter_rate"] = (
            ragged.count_true_per_row(self.words.lengths == 1, offsets) / n_words
        )
        return features | self._byte_rates()

    def _is_one_of(self, word_list: str) -> np.ndarray:
        target_hashes = ScannedTexts(pa.array([word_list])).terms[:, 0]
        return (pd.Index(target_hashes).get_indexer(self.terms[:, 0]) >= 0)[self.codes]

    def _closeness(self, source_mask: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each source word's inverse distance to the nearest target in its text, else 0."""
        sources = np.flatnonzero(source_mask)
        targets = np.flatnonzero(targets)
        text_indices = np.searchsorted(self.words.offsets, sources, "right") - 1
        padded_targets = np.concatenate([[-1], targets, [len(source_mask)]])
        insertion_points = np.searchsorted(targets, sources)
        prev_target = padded_targets[insertion_points]
        next_target = padded_targets[insertion_points + 1]
        closeness = np.zeros(len(source_mask))
        closeness[sources] = np.maximum(
            (prev_target >= self.words.offsets[text_indices]) / (sources - prev_target),
            (next_target < self.words.offsets[text_indices + 1])
            / np.maximum(next_target - sources, 1),
        )
        return closeness

    def _byte_rates(self) -> dict[str, np.ndarray]:
        data = self._data
        offsets = self._offsets
        classes = self._classes
        original_data, original_offsets = utf8_bytes(self._texts)
        is_uppercase = classify_bytes(original_data, str.isupper).view(bool)
        is_repeat = (data == np.roll(data, 1)) & (classes == _LETTER)
        is_repeat[self.words.starts] = False
        is_punctuation = (classes == _SIGN) | (classes == _LOOKALIKE)
        counts = {
            "capital_rate": ragged.count_true_per_row(is_uppercase, original_offsets),
            "punctuation_rate": ragged.count_true_per_row(is_punctuation, offsets),
            "exclamation_rate": ragged.count_true_per_row(
                (data == ord("!")) | (data == ord("?")), offsets
            ),
            "lookalike_rate": np.diff(np.searchsorted(self._disguised, offsets)),
            "stretching_rate": ragged.count_true_per_row(
                is_repeat & np.roll(is_repeat, 1), offsets
            ),
        }
        return {
            name: count / np.maximum(np.diff(offsets), 1)
            for name, count in counts.items()
        }


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _LETTER
    if character in LOOKALIKES.decode():
        return _LOOKALIKE
    return _OTHER if character.isspace() or character.isalnum() else _SIGN
