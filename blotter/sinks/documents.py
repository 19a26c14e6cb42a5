"""Write individually named JSON files instead of Spark's directories of part files.

Each file is written atomically and overwrites only a file of the same name.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sinks.deflate import (
    GZIP_HEADER,
    deflate,
    build_gzip_trailer,
    inflate,
    combine_block_checksums,
)
from blotter.storage.files import qualify_path, read_range, replace_file
from blotter.storage.scratch import (
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
)

# Each gzip copy has a sidecar block index so that tasks can read it in parallel. The index also
# stores checksums for byte ranges covering the uncompressed document, one range per block.
INDEX_SUFFIX = ".index"

_SEPARATOR = b",\n"
_BLOCK_BYTES = 2 << 20
_BLOCK = """name string, part string, start bigint, packed_bytes bigint, elements bigint,
    plain_bytes bigint, crc bigint"""


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` (string or binary) to the file given by its `name`."""
    output_dir = qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                replace_file(f"{output_dir}/{row['name']}", [row["content"]])
            yield batch.select(["name"])

    contents = files.selectExpr("name", "binary(content) AS content")
    contents.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def write_json_arrays(
    rows: DataFrame,
    element_expr: str,
    folder: str,
    order: Sequence[Column] = (),
    prefix: str = "[",
    suffix: str = "]",
    gzip_copy: bool = False,
    always: Sequence[str] = (),
) -> list[str]:
    """Write one JSON document per `name`, with each row's `element_expr` JSON as an array element.

    Elements are written one per line to keep the files splittable. Row order is preserved unless
    `order` is given. Blocks are sorted, serialized and compressed in parallel regardless of the
    number of documents. Each file and gzip copy then gets its own task, which only concatenates
    the finished blocks. Documents named in `always` are written even if empty. Returns the
    document names.
    """
    spark = rows.sparkSession
    output_dir = qualify_path(spark, folder)
    header = f"{prefix}\n".encode()
    footer = f"\n{suffix}\n".encode()
    if order:
        rows = rows.repartitionByRange("name", *order).sortWithinPartitions(
            "name", *order
        )

    def write_document(name: str, compressed: bool, blocks: list[dict]) -> None:
        if compressed:
            _write_gzip_from_blocks(f"{output_dir}/{name}.gz", header, blocks, footer)
        else:
            uncompressed = (inflate(_read_block(block)) for block in blocks)
            replace_file(
                f"{output_dir}/{name}",
                _iter_document_chunks(header, uncompressed, _SEPARATOR, footer),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := [block for batch in batches for block in batch.to_pylist()]:
            blocks.sort(key=lambda block: (block["task"], block["start"]))
            write_document(blocks[0]["name"], blocks[0]["packed"], blocks)
            yield pa.record_batch({"name": [blocks[0]["name"]]})

    gzip_flags = [False, True][: 1 + gzip_copy]
    with scratch_scope(spark):
        names, blocks = _write_blocks(rows, element_expr)
        if names:
            document_index = F.array_position(F.lit(names), F.col("name")) - 1
            partition_id = document_index * len(gzip_flags) + F.col("packed").cast(
                "int"
            )
            (
                blocks.withColumn("packed", F.explode(F.lit(gzip_flags)))
                .repartitionById(len(names) * len(gzip_flags), partition_id.cast("int"))
                .mapInArrow(write_partition, "name string")
                .write.save(format="noop", mode="append")
            )
    for name, compressed in product(set(always) - set(names), gzip_flags):
        write_document(name, compressed, [])
    return sorted({*names, *always})


def _write_blocks(rows: DataFrame, element_expr: str) -> tuple[list[str], DataFrame]:
    """Compress the elements into one scratch file per task, avoiding an uncompressed copy.

    Returns the document names and the block metadata (the `_BLOCK` columns plus `task`).
    """
    spark = rows.sparkSession
    folder = qualify_path(spark, scratch_folder(spark, "parts"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_path = f"{folder}/{uuid4().hex}.deflate"
        blocks = []

        def compress_blocks() -> Iterator[bytes]:
            offset = 0
            for name, uncompressed in _iter_uncompressed_blocks(batches):
                compressed = deflate(uncompressed)
                blocks.append(
                    {
                        "name": name,
                        "part": part_path,
                        "start": offset,
                        "packed_bytes": len(compressed),
                        "elements": uncompressed.count(b"\n") + 1,
                        "plain_bytes": len(uncompressed),
                        "crc": zlib.crc32(uncompressed),
                    }
                )
                offset += len(compressed)
                yield compressed

        replace_file(part_path, compress_blocks())
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    lines = rows.selectExpr("name", f"binary({element_expr}) AS line")
    blocks_df = lines.mapInArrow(write_partition, _BLOCK).withColumn(
        "task", F.spark_partition_id()
    )
    blocks_df, metrics = materialize_with_metrics(blocks_df, names="collect_set(name)")
    return sorted(metrics["names"]), blocks_df


def _iter_uncompressed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (document name, block) pairs, each with about `_BLOCK_BYTES` of lines in order."""
    for batch in batches:
        names, lines = batch.drop_null().sort_by("name").columns
        block_ids = (
            np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
            // _BLOCK_BYTES
        )
        boundaries = np.diff(block_ids) | np.diff(
            names.dictionary_encode().indices.to_numpy()
        )
        for start, end in pairwise(
            np.unique([0, *np.flatnonzero(boundaries) + 1, len(lines)])
        ):
            yield names[start].as_py(), _SEPARATOR.join(
                lines[start:end].to_numpy(False)
            )


def _read_block(block: dict) -> bytes:
    return read_range(block["part"], block["start"], block["packed_bytes"])


def _write_gzip_from_blocks(
    uri: str, header: bytes, blocks: list[dict], footer: bytes
) -> None:
    """Concatenate blocks into one gzip member without recompressing, and write its index."""
    prefix = GZIP_HEADER + deflate(header)
    separator = deflate(_SEPARATOR)
    block_stats = ((block["plain_bytes"], block["crc"]) for block in blocks)
    chunk_stats = list(
        _iter_document_chunks(
            _length_and_crc32(header),
            block_stats,
            _length_and_crc32(_SEPARATOR),
            _length_and_crc32(footer),
        )
    )
    suffix = deflate(footer) + build_gzip_trailer(chunk_stats)
    replace_file(
        uri, _iter_document_chunks(prefix, map(_read_block, blocks), separator, suffix)
    )

    def iter_index_lines() -> Iterator[bytes]:
        offset = len(prefix)
        first_element = 0
        uncompressed_offset = 0
        uncompressed_total = sum(length for length, _ in chunk_stats)
        for i, block in enumerate(blocks):
            # A range spans a block and the next separator or footer; the first includes the header.
            range_stats = chunk_stats[2 * i + bool(i) : 2 * i + 3]
            range_length, crc = combine_block_checksums(range_stats)
            entry = {
                "offset": offset,
                "length": block["packed_bytes"],
                "first": first_element,
                "elements": block["elements"],
                "plain_offset": uncompressed_offset,
                "plain_length": range_length,
                "plain_total": uncompressed_total,
                "crc": crc,
            }
            yield json.dumps(entry).encode() + b"\n"
            offset += block["packed_bytes"] + len(separator)
            first_element = first_element + block["elements"]
            uncompressed_offset = uncompressed_offset + range_length

    replace_file(uri + INDEX_SUFFIX, iter_index_lines())


def _iter_document_chunks[T](
    header: T, blocks: Iterable[T], separator: T, footer: T
) -> Iterator[T]:
    yield header
    for i, block in enumerate(blocks):
        if i:
            yield separator
        yield block
    yield footer


def _length_and_crc32(data: bytes) -> tuple[int, int]:
    return len(data), zlib.crc32(data)
