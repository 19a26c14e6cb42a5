"""Store a corpus as one sequence of token ids, with random access to every token.

Documents are globally sorted by id, and each task writes its own files:

    tokens/<name>.dac   document ids, then document offsets (both little-endian int64), followed
                        by the tokens encoded with `addressable_codes`
    manifest/           Parquet: each file's name, id range and offset in the global sequence

The manifest defines which files belong to the store. It is written last, from the tasks that Spark
committed, so a lost executor at worst leaves orphan files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import addressable_codes, ragged
from blotter.llm.frames import quoted_col, select_id_and_text, slice_text_batches
from blotter.llm.word_encoder import WordEncoder
from blotter.operators.joins import lookup_join
from blotter.storage.files import find_files, qualify_path, read_range, replace_file
from blotter.storage.scratch import materialize

TEXT_BYTES_PER_FILE = 24 << 20
_MANIFEST_SCHEMA = """file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint,
    start bigint"""
_TOKENS_PER_BATCH = 1 << 20
# Positions are matched to files by a range join with bins of 2 ** _STRETCH_BITS tokens.
_STRETCH_BITS = 22


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `id_col` order.

    A null or empty text produces only `end_id`, and a text over the file size limit gets its own
    file. Rows with duplicate ids are all stored, ordered by a hash of their text. Rows with a null
    id cannot be ordered and are dropped. Other columns are ignored, and empty input produces an
    empty store. Raises `FileExistsError` if `folder` already contains a store.
    """
    spark = documents_df.sparkSession
    store = TokenStore(spark, folder)
    if find_files(spark, store.folder, "manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")
    write_partition = partial(
        _write_files,
        folder=store.folder,
        definition=Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id=end_id,
        limit=text_bytes_per_file,
    )
    files_df = materialize(
        select_id_and_text(documents_df, id_col, text_col)
        .withColumn("tie", F.xxhash64("text"))
        .orderBy("id", "tie")
        .mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, task int")
    )
    task_totals = sorted(files_df.groupBy("task").sum("n_tokens").collect())
    cumulative_tokens = accumulate((n_tokens for _, n_tokens in task_totals), initial=0)
    task_offsets = pa.table(
        {
            "task": pa.array(
                [partition_id for partition_id, _ in task_totals], pa.int32()
            ),
            "earlier": pa.array(list(cumulative_tokens)[:-1], pa.int64()),
        }
    )
    manifest_df = files_df.join(spark.createDataFrame(task_offsets), "task")
    manifest_df = manifest_df.withColumn("start", F.expr("start + earlier")).drop(
        "task", "earlier"
    )
    manifest_df.write.parquet(f"{store.folder}/manifest")
    return store


class TokenStore:
    """Reader for a folder written by `write_tokens`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per token file."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

        `ids` is an array, or binary data of little-endian uint32 values if `packed` is true.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ids_type = "binary" if packed else "array<int>"
        return (
            self.manifest()
            .repartition(n_partitions)
            .mapInArrow(
                partial(_read_documents, folder=self.folder, packed=packed),
                f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
            )
        )

    def tokens_at(
        self, positions_df: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Return `position, token_id` for each distinct position within the sequence's bounds.

        Reads only the byte ranges that contain the requested tokens.
        """
        requested_df = positions_df.select(
            quoted_col(position_col).cast("bigint").alias("position")
        ).distinct()
        bins_expr = (
            f"sequence(start >> {_STRETCH_BITS}, (start + n_tokens) >> {_STRETCH_BITS})"
        )
        return (
            lookup_join(
                requested_df.selectExpr(
                    "position", f"position >> {_STRETCH_BITS} AS stretch"
                ),
                self.manifest().selectExpr("*", f"explode({bins_expr}) AS stretch"),
                ["stretch"],
                "inner",
                where="position >= start AND position < start + n_tokens",
            )
            .select("file", "n_documents", "start", "position")
            .sortWithinPartitions("position")
            .mapInArrow(
                partial(_read_tokens, folder=self.folder),
                "position bigint, token_id int",
            )
        )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for batch in slice_text_batches(_coalesce_batches(batches, limit), limit):
        tokens, offsets = ragged.from_lists(encoder.encode(batch["text"]))
        tokens = np.insert(tokens, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_ids = batch["id"].to_numpy()
        file_name = f"{partition_id:07}-{start:013}-{uuid4().hex}.dac"
        index = np.concatenate([doc_ids, offsets]).astype("<i8").tobytes()
        replace_file(
            f"{folder}/tokens/{file_name}", [index, addressable_codes.encode(tokens)]
        )
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_id": doc_ids[:1],
                "last_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(tokens)],
                "start": [start],
                "task": pa.array([partition_id], pa.int32()),
            }
        )
        start += len(tokens)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches up to `limit` bytes to avoid writing small files."""
    buffered = []
    for batch in batches:
        if buffered and sum(part.nbytes for part in buffered) + batch.nbytes > limit:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = f"{folder}/tokens/{entry['file']}"
        n_documents = entry["n_documents"]
        index = np.frombuffer(read_range(path, 0, _index_size(n_documents)), "<i8")
        doc_ids = index[:n_documents]
        offsets = index[n_documents:]
        reader = _open_codes(path, n_documents)
        lengths = np.diff(offsets)
        for rows in ragged.bounded_slices(lengths, _TOKENS_PER_BATCH):
            tokens = reader.between(int(offsets[rows.start]), int(offsets[rows.stop]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": entry["start"] + offsets[rows],
                    "n_tokens": lengths[rows],
                    "ids": _build_token_id_column(
                        tokens, ragged.lengths_to_offsets(lengths[rows]), packed
                    ),
                }
            )


def _build_token_id_column(
    tokens: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return ragged.to_lists(tokens.view(np.int32), offsets)
    buffers = map(pa.py_buffer, [(4 * offsets).astype(np.int32), tokens.astype("<u4")])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _read_tokens(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_boundaries = ragged.run_offsets(batch["start"].to_numpy())
        for rows in map(slice, file_boundaries[:-1], file_boundaries[1:]):
            (entry,), positions = batch[rows][:1].to_pylist(), batch["position"][rows]
            reader = _open_codes(
                f"{folder}/tokens/{entry['file']}", entry["n_documents"]
            )
            tokens = reader.take(positions.to_numpy() - entry["start"])
            yield pa.record_batch(
                {"position": positions, "token_id": tokens.view(np.int32)}
            )


def _open_codes(path: str, n_documents: int) -> addressable_codes.DacReader:
    data_offset = _index_size(n_documents)
    return addressable_codes.DacReader(
        lambda start, length: read_range(path, data_offset + start, length)
    )


def _index_size(n_documents: int) -> int:
    return 8 * (2 * n_documents + 1)
