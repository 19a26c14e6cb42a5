"""Queries that run each corpus operator on full tables, given a SparkSession and a data folder.

The folder contains the `documents`, `labels`, `benchmark`, `pages` and `embeddings` Parquet tables.
Tokenizer files are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm.decontamination import find_contamination
from blotter.llm.jaccard_join import jaccard_join
from blotter.llm.language_id import fit_language_model, identify_language
from blotter.llm.main_text import extract_main_text
from blotter.llm.neighbours import nearest_neighbours
from blotter.llm.sentence_pieces import encode_pieces
from blotter.llm.sharding import write_shards
from blotter.llm.token_counts import count_tokens
from blotter.llm.token_store import write_tokens
from blotter.llm.toxicity import fit_toxicity_model, score_toxicity
from blotter.sources.tables import table_path
from blotter.storage.scratch import scratch_folder

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_FROM = 0.3
NEIGHBOURS, QUERY_EVERY = 20, 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a random-access token store and checksum the stored token ids."""
    store = write_tokens(
        read_corpus_table(spark, folder, "documents"),
        scratch_folder(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    stored_df = store.documents(packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to size-bounded shards and read back their shard assignments."""
    shards = write_shards(
        read_corpus_table(spark, folder, "documents"), scratch_folder(spark, "shards")
    )
    return shards.rows().selectExpr(
        "doc_id",
        "shard",
        "length(shard) - 1 AS depth",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids decode back to its text."""
    documents = read_corpus_table(spark, folder, "documents")
    encoded_df = encode_pieces(documents, get_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the best-matching item for each."""
    documents = read_corpus_table(spark, folder, "documents")
    matches_df = find_contamination(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    best_item = "min_by(item_id, struct(-score, item_id))"
    summary_df = matches_df.groupBy("doc_id").agg(
        *named_exprs(n="count(*)", item_id=best_item, score="max(score)")
    )
    return (
        documents.select("doc_id")
        .join(summary_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "item_id",
            "coalesce(score, 0) AS score",
        )
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_corpus_table(spark, folder, "documents"), shingle_words=4, similarity=0.85
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(embeddings, queries, NEIGHBOURS)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
