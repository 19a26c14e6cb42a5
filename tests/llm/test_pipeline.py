"""Tests for the pipeline on a synthetic corpus that exercises every filtering stage."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from blotter.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.builders import make_df, append_source_file, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(0)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_DOCS = [
    (generate_text(RNG, 150, language), language) for language in [*SYLLABLES] * 60
]
TOXIC_DOCS = [
    (f"{generate_text(RNG, 150, language)} idiot moron", language)
    for language in [*SYLLABLES] * 12
]
OTHER_REJECTED_DOCS = [
    (None, "aa"),
    ("12 345 !!!", "aa"),
    CLEAN_DOCS[1],
    (apply_random_edits(RNG, CLEAN_DOCS[0][0], 1), "aa"),
    (f"{generate_text(RNG, 120)} {apply_random_edits(RNG, BENCHMARK_ITEM, 3)}", "aa"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(CLEAN_DOCS + TOXIC_DOCS + OTHER_REJECTED_DOCS)
    ]
    labels = [
        (doc_id, int(doc_id >= len(CLEAN_DOCS)))
        for doc_id in range(len(CLEAN_DOCS + TOXIC_DOCS))
        if doc_id % 5
    ]
    append_source_file(
        path / "documents.parquet", f"{DOCUMENT_SCHEMA}, lang string", rows
    )
    append_source_file(path / "labels.parquet", "doc_id bigint, toxic int", labels)
    append_source_file(
        path / "benchmark.parquet", "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    )
    return str(path)


def test_pipeline_encodes_only_clean_documents(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", folder, str(tmp_path / "ids")]
    )
    corpus_pipeline.main()
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = [
        (doc_id, language, processor.encode(text))
        for doc_id, (text, language) in enumerate(CLEAN_DOCS)
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "ids")), "doc_id", "lang", "ids"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 0, 1, 2, 3, 3]),
        ("language_id", [None, 2, 3, 3]),
        ("jaccard_join", [None, 0, 1, 2, 3]),
        ("decontamination", [None, 0, 1, 2, 3, 3]),
        ("sentence_pieces", [None, 0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = CLEAN_DOCS[0][0]
    rows = [
        (None, text),
        (0, None),
        (1, ""),
        (2, generate_edge_case_texts(0)[5]),
        (3, text),
        (3, text),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        "row",
        "toxicity",
        "lang_pred",
        "id",
        "score",
    )
    result_df = stage(spark, docs_df, folder)
    expected = [(doc_id, "extra", "extra") for doc_id in kept]
    assert collect_sorted_rows(result_df, "doc_id", "toxicity", "lang_pred") == expected
    assert name == "sentence_pieces" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).count() == 0
