"""Benchmark decontamination: detect exact and edited copies of items using seed-and-extend.

Texts are tokenized into lowercase words, ignoring punctuation. Items are split into overlapping
sections, whose word n-grams serve as seeds. Seeds that are rare in the benchmark generate candidate
(passage, section) pairs, which are scored with Smith-Waterman local alignment to allow for word
substitutions, insertions and deletions. A candidate is pruned only if it shares too few words to
reach the score threshold. Documents are evaluated independently, so a copy is detected no matter
how often it appears in the corpus.

The benchmark is sent to the executors in bounded-size blocks to avoid shuffling document text. Seed
frequencies are computed over the whole benchmark, so results do not depend on how it is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm import ragged
from blotter.llm.frames import (
    prepare_for_python_udf,
    select_id_and_text,
    slice_text_batches,
    exclude_ids,
)
from blotter.llm.words import classify_bytes, find_words, ngram_hashes, utf8_bytes
from blotter.operators.ordering import first_per_key
from blotter.storage.scratch import materialize, materialize_with_metrics

MATCH, MISMATCH, GAP = 2, -1, -1
SEED_WORDS = 3
SECTION_WORDS, SECTION_STRIDE = 64, 40
# An alignment must score at least as high as an exact copy of half its section, with that length
# clamped to between 8 and 13 words. Items shorter than 8 words must match in full.
FEWEST_COPIED_WORDS, ENOUGH_COPIED_WORDS = 8, 13
# A seed is rare if it occurs at most this many times across all benchmark sections.
RARE_SEED_THRESHOLD = 16
SECTIONS_PER_BLOCK = 20_000
_PAIRS_PER_BATCH = 1024
_MATCH_SCHEMA = """doc_id bigint, item_id bigint, points int, score double, first_word bigint,
    last_word bigint"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    seed_words: int = SEED_WORDS,
    sections_per_block: int = SECTIONS_PER_BLOCK,
) -> DataFrame:
    """Return the best alignment for each matching (document, benchmark item) pair.

    Output columns are `doc_id, item_id, points`, `score` (points relative to an exact copy of the
    section) and `first_word, last_word` (the section's zero-based word span in the document).

    Null or empty texts, items with fewer than `seed_words` words and rows with a null id never
    match. Long texts and items are not truncated. Duplicate rows produce one result, and ties go
    to the earliest alignment. Other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_for_python_udf(select_id_and_text(documents, doc_id, text))
    sections = select_id_and_text(benchmark, item_id, item_text).mapInArrow(
        partial(_split_into_sections, fewest=seed_words),
        "id bigint, words array<bigint>",
    )
    sections, metrics = materialize_with_metrics(sections.distinct(), rows="count(*)")
    num_blocks = max(-(-metrics["rows"] // sections_per_block), 1)
    block_matches = []
    seed_counts = (
        _extract_seeds(sections, seed_words)
        .groupBy("seed")
        .agg(*named_exprs(times="count(*)"))
    )
    repeated_seeds = materialize(seed_counts.where("times > 1"))
    for block in range(num_blocks):
        block_sections = sections.where(
            F.pmod(F.xxhash64("id", "words"), F.lit(num_blocks)) == block
        )
        index = SeedIndex(block_sections.toArrow(), seed_words)
        index.keep_rare(
            repeated_seeds.join(
                _extract_seeds(block_sections, seed_words), "seed", "semi"
            ).toArrow()
        )
        block_matches.append(texts.mapInArrow(index.align, _MATCH_SCHEMA))
    matches = reduce(DataFrame.unionByName, block_matches)
    return first_per_key(
        matches, ["doc_id", "item_id"], ["-points", "-score", "last_word"]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Drop documents whose id is flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(documents, benchmark, doc_id, **options)
    return exclude_ids(documents, doc_id, matches.select("doc_id").distinct())


class SeedIndex:
    """Inverted index mapping each seed to its positions in a block of benchmark sections."""

    def __init__(self, sections: pa.Table, seed_words: int):
        self._seed_words = seed_words
        self._item_ids = sections["id"].to_numpy()
        words, self._offsets = ragged.from_lists(sections["words"])
        self._words = words.view(np.uint64)
        ngrams, offsets = ngram_hashes(self._words, self._offsets, seed_words)
        codes, seeds = pd.factorize(ngrams)
        self._seeds = pd.Index(seeds)
        self._postings = pd.DataFrame(
            {
                "seed": codes,
                "section": ragged.row_indices(offsets),
                "place": ragged.positions_in_row(offsets),
            }
        ).sort_values("seed")

    def keep_rare(self, repeated_seeds: pa.Table) -> None:
        """Drop seeds that are frequent in the benchmark, such as those from a shared preamble.

        `repeated_seeds` has the benchmark-wide count (`times`) of each `seed` that occurs more
        than once. Duplicate items also inflate these counts, so a frequent seed is still kept if
        its count is at most twice the median for its section.
        """
        postings = self._postings
        seed_counts = np.ones(len(self._seeds), np.int64)
        seeds = self._seeds.get_indexer(
            repeated_seeds["seed"].to_numpy().view(np.uint64)
        )
        seed_counts[seeds] = repeated_seeds["times"].to_numpy()
        freqs = pd.Series(seed_counts[postings.seed])
        median_freqs = freqs.groupby(postings.section.to_numpy()).transform("median")
        self._postings = postings[
            ((freqs <= RARE_SEED_THRESHOLD) | (freqs <= 2 * median_freqs)).to_numpy()
        ]

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align passages with sections that share a seed, yielding those that meet the threshold."""
        posting_offsets = np.searchsorted(
            self._postings.seed, np.arange(len(self._seeds) + 1)
        )
        sections = self._postings.section.to_numpy()
        section_positions = self._postings.place.to_numpy()
        for batch in slice_text_batches(batches):
            words, offsets = _hash_words(batch["text"])
            doc_indices, doc_positions, seeds = self._hits(words, offsets)
            for hit, posting in ragged.expand_ranges(
                posting_offsets[seeds],
                posting_offsets[seeds + 1] - posting_offsets[seeds],
            ):
                # Bucket hits by the implied section start so that nearby hits share one passage.
                buckets = (doc_positions[hit] - section_positions[posting]) // (
                    SECTION_WORDS // 2
                )
                pairs = pd.DataFrame(
                    {"a": doc_indices[hit], "b": sections[posting], "c": buckets}
                )
                pairs = pairs.drop_duplicates().to_numpy()
                for start in range(0, len(pairs), _PAIRS_PER_BATCH):
                    pair_batch = pairs[start : start + _PAIRS_PER_BATCH].T
                    yield self._align_pairs(
                        batch["id"].to_numpy(), words, offsets, *pair_batch
                    )

    def _hits(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the document index, word position and seed index of every seed occurrence."""
        ngrams, offsets = ngram_hashes(words, offsets, self._seed_words)
        seeds = self._seeds.get_indexer(ngrams)
        hit_indices = np.flatnonzero(seeds >= 0)
        doc_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        return doc_indices, hit_indices - offsets[doc_indices], seeds[hit_indices]

    def _align_pairs(
        self, ids, words, offsets, doc_indices, sections, buckets
    ) -> pa.RecordBatch:
        bucket_size, lengths = (
            SECTION_WORDS // 2,
            self._offsets[sections + 1] - self._offsets[sections],
        )
        starts = np.maximum(buckets - 1, 0) * bucket_size
        passages = _pad_sequences(
            words,
            offsets[doc_indices] + starts,
            offsets[doc_indices + 1],
            5 * bucket_size,
            0,
        )
        section_starts = self._offsets[sections]
        items = _pad_sequences(
            self._words, section_starts, section_starts + lengths, SECTION_WORDS, 1
        )
        min_words = np.minimum(lengths, FEWEST_COPIED_WORDS)
        required_words = np.clip(lengths / 2, min_words, ENOUGH_COPIED_WORDS)
        # Only matching words add points, so the LCS filter never prunes a qualifying alignment.
        is_candidate = compute_lcs_lengths(items, passages) >= required_words
        doc_indices, sections, starts, lengths, items, passages, required_words = (
            values[is_candidate]
            for values in (
                doc_indices,
                sections,
                starts,
                lengths,
                items,
                passages,
                required_words,
            )
        )
        items = items[:, : lengths.max(initial=0)]
        points, item_ends, passage_ends = smith_waterman(items, passages)
        matches = {
            "doc_id": ids[doc_indices],
            "item_id": self._item_ids[sections],
            "points": points.astype(np.int32),
            "score": points / (MATCH * lengths),
            "first_word": np.maximum(starts + passage_ends - item_ends, 0),
            "last_word": starts + passage_ends,
        }
        return pa.record_batch(matches).filter(points >= MATCH * required_words)


def compute_lcs_lengths(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence (LCS) length for each pair of rows.

    Uses a bit-parallel algorithm: `items` has 64 columns, so each column of the DP matrix fits in
    one uint64, with a zero bit wherever the LCS length increases.
    """
    column = np.full(len(items), ~np.uint64(0))
    for words in passages.T:
        match_bits = column & np.packbits(
            items == words[:, None], bitorder="little"
        ).view("<u8")
        column = (column + match_bits) | (column - match_bits)
    return np.bitwise_count(~column)


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the best local alignment score for each pair of rows, and its end position in both.

    With a linear gap penalty, gaps along a row of the DP matrix reduce to a cumulative maximum.
    """
    num_pairs, width = passages.shape
    row = np.zeros((num_pairs, width + 1), np.int16)
    gap_costs = -GAP * np.arange(width, dtype=np.int16)
    best_scores, item_ends, passage_ends = np.zeros((3, num_pairs), np.int64)
    for position in range(items.shape[1]):
        match_scores = (passages == items[:, position, None]) * np.int16(
            MATCH - MISMATCH
        ) + MISMATCH
        scores = np.maximum(row[:, :-1] + match_scores, row[:, 1:] + GAP).clip(min=0)
        row[:, 1:] = np.maximum.accumulate(scores + gap_costs, axis=1) - gap_costs
        improved = np.flatnonzero(scores.max(axis=1) > best_scores)
        item_ends[improved], passage_ends[improved] = position, scores[improved].argmax(
            axis=1
        )
        best_scores[improved] = scores[improved, passage_ends[improved]]
    return best_scores, item_ends, passage_ends


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    words = find_words(data, offsets, classify_bytes(data, str.isalnum).view(bool))
    return words.hashes(), words.offsets


def _split_into_sections(
    batches: Iterator[pa.RecordBatch], fewest: int
) -> Iterator[pa.RecordBatch]:
    """Split each item with at least `fewest` words into overlapping sections.

    The last section is aligned to the end of the item, so only short items yield short sections.
    """
    for batch in slice_text_batches(batches):
        words, offsets = _hash_words(batch["text"])
        lengths = np.diff(offsets)
        max_starts = np.maximum(lengths - SECTION_WORDS, 0)
        section_offsets = ragged.lengths_to_offsets(
            (lengths >= fewest) * (1 - (-max_starts // SECTION_STRIDE))
        )
        item_indices = ragged.row_indices(section_offsets)
        starts = offsets[item_indices] + np.minimum(
            ragged.positions_in_row(section_offsets) * SECTION_STRIDE,
            max_starts[item_indices],
        )
        sizes = np.minimum(lengths[item_indices], SECTION_WORDS)
        section_words = words[ragged.concat_ranges(starts, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"].take(item_indices),
                "words": ragged.to_lists(
                    section_words, ragged.lengths_to_offsets(sizes)
                ),
            }
        )


def _extract_seeds(sections: DataFrame, seed_words: int) -> DataFrame:
    """Return one row per `seed` occurrence in the sections."""

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = ragged.from_lists(batch["words"])
            ngrams, _ = ngram_hashes(words.view(np.uint64), offsets, seed_words)
            yield pa.record_batch({"seed": ngrams.view(np.int64)})

    return sections.select("words").mapInArrow(hash_seeds, "seed bigint")


def _pad_sequences(
    words: np.ndarray, starts, ends, width: int, pad_value: int
) -> np.ndarray:
    indices = starts[:, None] + np.arange(width)
    return np.where(
        indices < ends[:, None], words.take(indices, mode="clip"), np.uint64(pad_value)
    )
