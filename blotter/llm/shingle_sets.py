"""Convert documents to sets of word shingles, ordered rarest first, for the similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.functions.sql import named_exprs
from blotter.llm import ragged
from blotter.llm.frames import prepare_for_python_udf, slice_text_batches
from blotter.llm.set_relations import JaccardThreshold
from blotter.llm.words import find_words, mix64, ngram_hashes, utf8_bytes
from blotter.storage.scratch import materialize, materialize_with_metrics

MOST_FREQUENT_SHINGLES = 1 << 20
# A token packs a shingle's tier (log2 of its document frequency) into the bits above its hash.
_HASH_BITS = 58
LAST_RARE_TOKEN = _HASH_MASK = (1 << _HASH_BITS) - 1
_FREQUENT_TIERS = range(2, 32)
_SHINGLES_PER_TALLY = 4 << 20
_SETS = """id bigint, text_hash bigint, size int, digest bigint, digest_2 bigint, family bigint,
    prefix array<bigint>, reaches array<int>"""


def compute_set_signatures(
    texts: DataFrame, words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute and materialize a shingle set signature for each `id, text_hash, text` row.

    A signature holds the set's `size`, two identifying digests, a `family` key that near-duplicates
    tend to share, and the `prefix` tokens with their `reaches`. It omits the text and the full set.
    """
    texts = prepare_for_python_udf(texts)
    tiers = _compute_frequency_tiers(texts, words)
    compute_signatures = partial(
        _compute_batch_signatures, words=words, threshold=threshold, tiers=tiers
    )
    return materialize(texts.mapInArrow(compute_signatures, _SETS))


def build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    return _deduplicate_tokens(*_hash_shingles(texts, words))


def _hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    word_spans = find_words(data, offsets, ~is_space)
    hashes, offsets = ngram_hashes(word_spans.hashes(), word_spans.offsets, words)
    return hashes.view(np.int64) & _HASH_MASK, offsets


def _deduplicate_tokens(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _compute_frequency_tiers(texts: DataFrame, words: int) -> pd.Series:
    """Scan all documents and return tiers for up to about `MOST_FREQUENT_SHINGLES` top shingles."""
    frequent_df, tier_counts = materialize_with_metrics(
        texts.select("text")
        .mapInArrow(
            partial(_count_shared_shingles, words=words),
            "shingle bigint, documents bigint",
        )
        .groupBy("shingle")
        .agg(
            *named_exprs(
                tier=f"least(floor(log2(sum(documents))), {_FREQUENT_TIERS[-1]})"
            )
        )
        .where(f"tier >= {_FREQUENT_TIERS[0]}"),
        **{str(tier): f"count_if(tier = {tier})" for tier in _FREQUENT_TIERS},
    )
    remaining_capacity = MOST_FREQUENT_SHINGLES
    for tier in reversed(_FREQUENT_TIERS):
        if (tier_count := tier_counts[str(tier)]) > remaining_capacity:
            sample_filter = f"tier = {tier} AND shingle < {_HASH_MASK * remaining_capacity // tier_count}"
            frequent_df = frequent_df.where(f"tier > {tier} OR {sample_filter}")
            break
        remaining_capacity -= tier_count
    table = frequent_df.toArrow()
    return pd.Series(
        table["tier"].to_numpy().astype(np.int8), table["shingle"].to_numpy()
    )


def _count_shared_shingles(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Count documents per shingle in each chunk, skipping singletons (nearly all shingles)."""
    shingle_sets = (
        build_shingle_sets(batch["text"], words)[0]
        for batch in slice_text_batches(batches)
    )
    for chunk in ragged.batch_arrays(shingle_sets, _SHINGLES_PER_TALLY):
        shingles = np.concatenate(chunk)
        shingles.sort()
        shared_shingles, repeat_counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        yield pa.record_batch(
            {"shingle": shared_shingles, "documents": repeat_counts + 1}
        )


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch],
    words: int,
    threshold: JaccardThreshold,
    tiers: pd.Series,
) -> Iterator[pa.RecordBatch]:
    tier_bits = np.append(tiers.to_numpy(np.int64), 0) << _HASH_BITS
    for batch in slice_text_batches(batches):
        shingles, offsets = _hash_shingles(batch["text"], words)
        tokens, offsets = _deduplicate_tokens(
            shingles | tier_bits[tiers.index.get_indexer(shingles)], offsets
        )
        sizes = np.diff(offsets)
        prefix_lengths = threshold.prefix_lengths(sizes)
        prefix_offsets = ragged.lengths_to_offsets(prefix_lengths)
        reaches = threshold.reach(
            np.repeat(sizes, prefix_lengths), ragged.positions_in_row(prefix_offsets)
        )
        mixed_tokens = mix64(tokens.view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "size": sizes.astype(np.int32),
                "digest": ragged.reduce_rows(np.add, mixed_tokens, offsets),
                "digest_2": ragged.reduce_rows(np.add, tokens, offsets),
                "family": _assign_families(tokens, offsets, threshold),
                "prefix": ragged.to_lists(
                    tokens[ragged.concat_ranges(offsets[:-1], prefix_lengths)],
                    prefix_offsets,
                ),
                "reaches": ragged.to_lists(
                    reaches.clip(max=2**31 - 1).astype(np.int32), prefix_offsets
                ),
            }
        )


def _assign_families(
    tokens: np.ndarray, offsets: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Key each set by the MinHash of its typical shingles and a flag for having few rarer ones.

    Rare shingles count as typical if they fill the prefix. Otherwise, typical shingles are those
    within one tier of the set's median, which excludes per-document edits and common boilerplate.
    """
    tiers = np.append(tokens >> _HASH_BITS, 0).astype(np.int8)
    sizes = np.diff(offsets)
    prefix_has_frequent = tiers[offsets[:-1] + threshold.prefix_lengths(sizes) - 1] > 0
    tier_deltas = tiers[:-1] - np.repeat(
        prefix_has_frequent * tiers[offsets[:-1] + sizes // 2], sizes
    )
    typical_hashes = np.where(np.abs(tier_deltas) <= 1, tokens & _HASH_MASK, _HASH_MASK)
    # An edit removes about as many shingles as it adds, or one more.
    n_added = ragged.count_true_per_row(tier_deltas < -1, offsets)
    is_close = threshold.keeps_together(sizes, 7 * n_added // 3)
    return 2 * ragged.reduce_rows(np.minimum, typical_hashes, offsets) + is_close
