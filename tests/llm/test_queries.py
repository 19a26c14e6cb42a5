"""Tests for corpus queries on the sample tables against reference SQL, tokenizers and labels."""

from __future__ import annotations

import html
import re
import struct
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm import plain_sql, queries
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.test_neighbours import validate_and_compute_recall


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def reference_token_ids(folder: str, tokenizer_name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    texts = read_column_by_id(folder, "documents", "text")
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("name", "scale"), [("document_shards", "sf0.1"), ("similar_documents", "sf0.01")]
)
def test_query_matches_reference_sql(spark, data_root, name, scale):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_root / scale}/documents.parquet'"
        )
        expected = connection.sql(getattr(plain_sql, name.upper())).to_arrow_table()
    assert_same_rows(
        getattr(queries, name)(spark, str(data_root / scale)).toArrow(), expected
    )


def test_stored_tokens(spark, folder):
    ids_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in reference_token_ids(folder, queries.WORD_TOKENIZER).items()
    }
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(
            ids_by_doc.items(), accumulate(map(len, ids_by_doc.values()), initial=0)
        )
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, folder)) == expected


def test_token_counts(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    ids_by_doc = reference_token_ids(folder, queries.BYTE_TOKENIZER)
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == expected


def test_piece_ids(spark, folder):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    ids_by_doc = {
        doc_id: processor.encode(text)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert collect_sorted_rows(queries.piece_ids(spark, folder)) == expected


def test_page_texts_match_article_elements(spark, folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    texts = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(folder, "pages", "html").items()
    }
    actual = collect_sorted_rows(
        queries.page_texts(spark, folder), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in texts.items()]


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_column_by_id(folder, "labels", "toxic")
    results = collect_sorted_rows(queries.toxicity_scores(spark, folder))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in results
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in results
        if held_out and doc_id in labels
    ]
    ground_truth, predicted = np.array(pairs, bool).T
    assert min(ground_truth[predicted].mean(), predicted[ground_truth].mean()) > 0.9


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    languages = read_column_by_id(folder, "documents", "lang")
    results = collect_sorted_rows(queries.document_languages(spark, folder))
    assert [row[:2] for row in results] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                languages[doc_id] == predicted
                for doc_id, held_out, predicted, _ in results
                if held_out
            ]
        )
        > 0.98
    )


def test_contamination_flags_documents_containing_benchmark_items(spark, folder):
    def read_normalised_texts(table_name: str) -> dict[int, str]:
        texts = read_column_by_id(folder, table_name, "text")
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower()))
            for row_id, text in texts.items()
        }

    items = read_normalised_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalised_texts("documents").items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, folder), "doc_id", "contaminated"
        )
        == expected
    )


def test_nearest_embeddings_recall_against_brute_force(spark, folder):
    vectors = np.array(
        list(read_column_by_id(folder, "embeddings", "embedding").values())
    )
    results = collect_sorted_rows(queries.nearest_embeddings(spark, folder))
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
