"""Tests for sequence alignment and contamination detection, using synthetic benchmark items."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from blotter.llm.decontamination import (
    SECTIONS_PER_BLOCK,
    drop_contaminated,
    find_contamination,
    smith_waterman,
    compute_lcs_lengths,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_smith_waterman_matches_reference():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 6, (60, 15))
    passages = rng.integers(0, 6, (60, 40))
    expected = list(map(reference_alignment_score, items, passages))
    assert smith_waterman(items, passages)[0].tolist() == expected


def reference_lcs_length(item, passage) -> int:
    lengths = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal = lengths[i, j] + (item[i] == passage[j])
        lengths[i + 1, j + 1] = max(diagonal, lengths[i, j + 1], lengths[i + 1, j])
    return lengths.max()


@pytest.mark.parametrize("vocabulary", [1, 6, 300])
def test_lcs_length_matches_reference_and_bounds_alignment_score(vocabulary):
    rng = np.random.default_rng(1)
    items, passages = (rng.integers(0, vocabulary, (10, width)) for width in (64, 160))
    lcs_lengths = compute_lcs_lengths(items, passages)
    assert lcs_lengths.tolist() == list(map(reference_lcs_length, items, passages))
    assert (smith_waterman(items, passages)[0] <= 2 * lcs_lengths).all()


@pytest.mark.parametrize("sections_per_block", [15, 10_000])
def test_detects_verbatim_edited_and_partial_copies_without_false_positives(
    spark, sections_per_block
):
    rng = random.Random(4)
    items = [generate_text(rng, 40) for _ in range(20)] + [
        generate_text(rng, 600),
        generate_text(rng, 5),
    ]
    injected = {
        0: items[0].upper().replace(" ", ", "),
        **{n: apply_random_edits(rng, items[n], 8) for n in range(1, 15)},
        15: " ".join(
            "x" if n % 4 == 3 else word for n, word in enumerate(items[15].split())
        ),
        20: " ".join(items[20].split()[310:330]),
        21: items[21],
    }
    texts = [
        f"{generate_text(rng, 1000)} {injected.get(n, '')} {generate_text(rng, 30)}"
        for n in range(60)
    ]
    texts += [" ".join(items[16].split()[:6]), " ".join(reversed(items[17].split()))]
    benchmark = make_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    matches = collect_sorted_rows(
        find_contamination(
            documents(spark, texts), benchmark, sections_per_block=sections_per_block
        )
    )
    assert [row[:2] for row in matches] == [(n, n) for n in injected]
    assert matches[0] == (0, 0, 80, 1.0, 1000, 1039)


@pytest.mark.parametrize("sections_per_block", [15, SECTIONS_PER_BLOCK])
def test_detects_frequent_items_but_ignores_shared_preamble(spark, sections_per_block):
    rng = random.Random(5)
    preamble = generate_text(rng, 16)
    items = [f"{preamble} {generate_text(rng, 40)}" for _ in range(30)]
    suffix = " ".join(items[1].split()[-15:])
    texts = [
        f"{generate_text(rng, 20)} {[items[0], suffix, preamble][n % 3]}"
        for n in range(300)
    ]
    benchmark = make_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    matches = find_contamination(
        documents(spark, texts), benchmark, sections_per_block=sections_per_block
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (n, n % 3) for n in range(300) if n % 3 < 2
    ]


def test_exact_match_does_not_suppress_frequent_edited_or_partial_matches(spark):
    rng = random.Random(7)
    words = generate_text(rng, 40).split()
    # Synthetic variants: every fourth word replaced, an excerpt, and an excerpt too short to match.
    edited_words = ["x" if n % 4 == 3 else word for n, word in enumerate(words)]
    copies = [words, *[edited_words] * 500, *[words[:13]] * 500, *[words[:6]] * 100]
    texts = [
        f"{generate_text(rng, 20, 'bb')} {' '.join(copy)} {generate_text(rng, 5, 'bb')}"
        for copy in copies
    ]
    matches = find_contamination(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, [(0, " ".join(words))])
    )
    matches = collect_sorted_rows(matches, "doc_id", "points", "first_word")
    assert len(matches) == 1001
    assert matches == [
        (n, score, 20) for n, score in enumerate([80] + [51] * 500 + [26] * 500)
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(random.Random(6), 20, "bb")
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, item), (1, item), (2, None), (3, "twice"), (None, "a b c")],
    )
    clean_rows = [
        *enumerate(generate_edge_case_texts(50)),
        (None, item),
        (800, "a b c"),
    ]
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [*clean_rows, *[(900, f"{item} {item}")] * 2]
    )
    docs = with_conflicting_columns(docs, "id", "score", "item_id")
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (900, 1, 40, 1.0, 0, 19)
    ]
    clean_docs = drop_contaminated(docs, with_conflicting_columns(benchmark, "doc_id"))
    assert (clean_docs.columns, clean_docs.count()) == (docs.columns, len(clean_rows))
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
