"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
except the last filters rows without changing the schema. The two classifiers are trained on the
directory's `documents` and `labels` tables.

Texts are never truncated, duplicate rows get the same result, extra columns of any name pass
through the filters, and empty input produces empty output. This module is part of `blotter.llm`.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.jaccard_join import drop_near_duplicates
from blotter.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from blotter.llm.queries import (
    PIECE_MODEL,
    TOXIC_FROM,
    read_corpus_table,
    get_tokenizer_path,
)
from blotter.llm.sentence_pieces import encode_pieces
from blotter.llm.toxicity import fit_toxicity_model, score_toxicity
from blotter.session import start_session
from blotter.storage.scratch import materialize, scratch_scope

# Minimum probability for a dominant language. A text split evenly between two languages passes.
MIN_LANGUAGE_SCORE = 0.35


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher. Null and empty texts are kept."""
    tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(*tables)
    return _filter_by_text(
        docs, lambda df: score_toxicity(df, model).filter(f"toxicity < {TOXIC_FROM}D")
    )


def drop_unknown_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and those without letters."""
    model = fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    is_known_language = (
        f"lang_pred != '{UNDETERMINED}' AND lang_score >= {MIN_LANGUAGE_SCORE}"
    )
    return _filter_by_text(
        docs, lambda df: identify_language(df, model).filter(is_known_language)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Documents
    with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a missing text or id are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `ids`, `n_tokens` and a `round_trip` flag.

    Null or empty texts produce no token ids. Existing columns with those names are overwritten.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_language),
    ("jaccard_join", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write token ids as Parquet to a new directory."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder to create")
    args, spark = parser.parse_args(), start_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


def _filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter on `text` with `filter_fn`, packing each row in a struct to avoid column collisions."""
    return filter_fn(docs.select("text", F.struct("*").alias("row"))).select("row.*")


if __name__ == "__main__":
    main()
