"""Tests the Jaccard join and its two pruning strategies against brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import frames, ragged, shingle_sets
from blotter.llm import jaccard_join as join_module
from blotter.llm.jaccard_join import drop_near_duplicates, jaccard_join
from blotter.llm.set_relations import Cell, probe_posting_lists
from tests import brute_force
from tests.builders import make_df, collect_sorted_rows, override_conf
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=6
)


def brute_force_jaccard_join(texts, shingle_size: int, threshold: str) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(threshold) * (len(left) + len(right) - overlap)
    ]
    component_ids = brute_force.lowest_connected(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(n, len(sets[n]), component_ids[n], degrees[n]) for n in range(len(texts))]


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate near-threshold clusters, a chain of edits, shared passages and tiny-vocabulary texts."""
    rng = random.Random(7)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    unrelated_texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(40)]
    return [
        *generate_edge_case_texts(40),
        *[base] * 60,
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)),
        *(f"{base} page{n % 70}" for n in range(100)),
        *chain,
        *(f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(50)),
        *unrelated_texts,
        *(
            f"{text.upper()}\t{generate_text(rng, len(text) // 35)}"
            for text in unrelated_texts
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)),
        *("É b", "é b", "a\xa0b", "A\x0bB"),
    ]


def test_jaccard_join_matches_brute_force(spark):
    texts = make_near_duplicate_corpus()
    actual = jaccard_join(documents(spark, texts), 4, 0.85)
    assert collect_sorted_rows(actual) == brute_force_jaccard_join(texts, 4, "0.85")


def test_matches_brute_force_with_small_cells_and_batches_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", -1)
    monkeypatch.setattr(shingle_sets, "MOST_FREQUENT_SHINGLES", 250)
    texts = make_near_duplicate_corpus()
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        actual = collect_sorted_rows(
            jaccard_join(documents(spark, texts).repartition(3), cell_sets=16)
        )
    assert actual == brute_force_jaccard_join(texts, 5, "0.8")


def test_dense_near_duplicate_cluster_needs_no_cell_comparisons(spark, monkeypatch):
    pair_counts = []
    original_compare = join_module._compare_cells

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(join_module, "_compare_cells", compare_spy)
    base = generate_text(random.Random(8), 60)
    actual = jaccard_join(
        documents(spark, [f"{base} {n}" for n in range(3000)]), cell_sets=30
    )
    assert collect_sorted_rows(actual) == [(n, 57, 0, 2999) for n in range(3000)]
    assert pair_counts == [0]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows_at_threshold = [(5, "a b c d e f g h"), (4, "a b c d e f g h i")]
    unclustered_rows = [(1, None), (2, ""), (3, " "), (None, "x"), (None, "x")]
    rows = [
        *unclustered_rows,
        *rows_at_threshold,
        (6, "twice"),
        (6, "twice"),
        (7, "TWICE"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "id", "cell", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        jaccard_join(documents(spark, []), similarity=0)


@settings(deadline=None)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_pivot_based_distances_are_exact(left_sets, right_sets):
    def make_cell(sets):
        ids = np.arange(len(sets))
        tokens = np.array([t for token_set in sets for t in sorted(token_set)])
        return Cell.of(
            ids,
            ids,
            tokens,
            ragged.lengths_to_offsets([len(token_set) for token_set in sets]),
        )

    expected = [[len(a ^ b) for b in right_sets] for a in left_sets]
    assert make_cell(left_sets).distances(make_cell(right_sets)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(0, 12)), min_size=1
    )
)
def test_block_skipping_preserves_all_candidate_pairs(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    expected = [
        (j, i)
        for (i, a), (j, b) in combinations(enumerate(entries), 2)
        if a[0] == b[0] and a[2] >= b[1] and b[2] >= a[1]
    ]
    actual = [
        pair
        for pairs in probe_posting_lists(*np.array(entries).T)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == sorted(expected)
