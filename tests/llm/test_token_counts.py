"""Tests for token counts against the `tokenizers` library."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from blotter.llm.token_counts import TokenCounter, count_tokens
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)

TOKENIZER_FILE = get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(json.loads(Path(TOKENIZER_FILE).read_bytes()))


def test_counts_match_tokenizers_for_edge_case_texts(spark, library_counts):
    texts = generate_edge_case_texts(3000)
    actual = collect_sorted_rows(
        count_tokens(documents(spark, texts), TOKENIZER_FILE),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    byte_counts = [len((text or "").encode()) for text in texts]
    assert actual == list(zip(range(len(texts)), byte_counts, library_counts(texts)))


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("ab's1 \n ."), min_size=1))
def test_counts_match_tokenizers_for_arbitrary_texts(counter, library_counts, texts):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_preserves_rows_and_overwrites_only_conflicting_columns(spark):
    df = with_conflicting_columns(documents(spark, ["one two"]), "n_tokens")
    result_df = count_tokens(df.union(df), TOKENIZER_FILE)
    assert collect_sorted_rows(result_df) == [(0, "one two", 2, "extra", 7)] * 2
    assert count_tokens(df.limit(0), TOKENIZER_FILE).count() == 0


def test_invalid_utf8_counts_as_replacement_character(spark, library_counts):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        count_tokens(invalid_df, TOKENIZER_FILE).first().n_tokens
        == library_counts(["a�"])[0]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))
