"""Parallel readers for large JSON arrays, which Spark would otherwise read in one task per file."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.json import parse_json_strict
from blotter.functions.sql import named_exprs, text
from blotter.sinks.deflate import inflate
from blotter.sinks.documents import INDEX_SUFFIX
from blotter.storage.files import file_exists, file_size, qualify_path, read_range

_WHITESPACE = text(" \t\r\n\N{BOM}")
_ELEMENTS = "IF(endswith(line, ','), left(line, length(line) - 1), line)"
# A line that closes the wrapping brackets early would change the array length.
_IS_COMPLETE_JSON = f"json_array_length(concat('[[', {_ELEMENTS}, '],0]')) <=> 2"
# Replaces a contiguous block of element lines while the rest of the file is validated.
_PLACEHOLDER = "7241830659"


def read_json_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    array_field: str | None = None,
    verified_paths: Sequence[str] = (),
) -> DataFrame:
    """Split JSON arrays, top-level or under `array_field`, into chunks with the same structure.

    Each row has the `path`, the chunk's `text` and a `piece` sort key that preserves file order.
    A file is read line by line, and therefore in splits, if a validation pass finds a contiguous
    block of lines with complete, comma-separated elements, enclosed in otherwise valid JSON. Any
    other file is returned as a single chunk for the parser to validate. An empty file raises
    ValueError. `verified_paths`, already checked by `count_verified_elements`, skip validation.
    """
    paths = [path for path in paths if path not in verified_paths]
    raw_df = spark.read.text(list(paths))
    layouts = (
        _detect_line_layouts(_normalize_lines(raw_df), array_field).collect()
        if paths
        else []
    )
    if len(layouts) < len(raw_df.inputFiles()):
        raise ValueError(f"An empty file is among {', '.join(paths)}")
    splittable_paths, unsplittable_paths = (
        [unquote(row.path) for row in layouts if row.by_line == by_line]
        for by_line in (1, 0)
    )
    prefix, suffix = (f'{{"{array_field}":[', "]}") if array_field else "[]"
    line_chunks_df = (
        _normalize_lines(spark.read.text(splittable_paths))
        .union(
            _normalize_lines(
                spark.read.text(list(verified_paths)),
                is_whole="NOT endswith(line, '[')",
            )
        )
        .filter("is_elements")
        .selectExpr(
            "path", "piece", f"concat('{prefix}', {_ELEMENTS}, '{suffix}') AS text"
        )
    )
    file_chunks_df = spark.read.text(unsplittable_paths, wholetext=True).selectExpr(
        "_metadata.file_path",
        "struct(0L AS split, 0L AS line)",
        f"ltrim({_WHITESPACE}, value)",
    )
    return line_chunks_df.union(file_chunks_df)


def count_verified_elements(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, int]:
    """Return the element count of each file that is unchanged since `write_json_arrays` wrote it.

    Every byte is checksummed against the index of the gzip copy, which is much faster than
    parsing. Files that do not match their index, or have no index, are omitted.
    """
    suffix = f".gz{INDEX_SUFFIX}"
    block_columns = ["plain_offset", "plain_length", "plain_total", "crc"]
    paths_by_uri = {qualify_path(spark, path): path for path in paths}
    index_paths = [uri + suffix for uri in paths_by_uri if file_exists(uri + suffix)]
    if not index_paths:
        return {}

    def is_valid_block(
        index_path: str, offset: int, length: int, expected_size: int, crc: int
    ) -> bool:
        path = unquote(index_path).removesuffix(suffix)
        return (
            file_size(path) == expected_size
            and zlib.crc32(read_range(path, offset, length)) == crc
        )

    @F.arrow_udf("boolean")
    def verify_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(
            (is_valid_block(*row.values()) for row in blocks.to_pylist()), pa.bool_()
        )

    schema = ", ".join(f"{name} bigint" for name in [*block_columns, "elements"])
    fully_verified_expr = "sum(IF(intact, plain_length, 0)) = max(plain_total)"
    file_stats_df = (
        spark.read.json(index_paths, schema)
        .selectExpr("*", "_metadata.file_path")
        .dropna()
        .repartition(spark.sparkContext.defaultParallelism)
        .withColumn("intact", verify_blocks(F.struct("file_path", *block_columns)))
        .groupBy("file_path")
        .agg(*named_exprs(elements="sum(elements)", covered=fully_verified_expr))
    )
    return {
        paths_by_uri[
            qualify_path(spark, unquote(row.file_path).removesuffix(suffix))
        ]: row.elements
        for row in file_stats_df.collect()
        if row.covered
    }


def read_json_elements(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read JSON array files into rows of `path` and `element` (JSON text), however formatted.

    A malformed file fails the read.
    """
    error_expr = "raise_error('Not a JSON array: ' || path)"
    elements_expr = (
        f"coalesce({parse_json_strict('text', 'array<string>')}, {error_expr})"
    )
    return read_json_chunks(spark, paths).selectExpr(
        "path", f"explode({elements_expr}) AS element"
    )


def read_gzip_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the indexed gzip copies written by `write_json_arrays`, one row per block.

    Each row has the `path`, the block's `elements` as a JSON array, and `first`, the position of
    its first element.
    """

    def decompress_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                path = unquote(block["file_path"]).removesuffix(INDEX_SUFFIX)
                lines = inflate(read_range(path, block["offset"], block["length"]))
                yield pa.record_batch(
                    {
                        "path": [path],
                        "first": [block["first"]],
                        "elements": ["[" + lines.decode().removesuffix(",\n") + "]"],
                    }
                )

    index_paths = [path + INDEX_SUFFIX for path in paths]
    return (
        spark.read.json(index_paths, "offset bigint, length bigint, first bigint")
        .selectExpr("*", "_metadata.file_path")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(decompress_blocks, "path string, first bigint, elements string")
    )


def _normalize_lines(raw_df: DataFrame, is_whole: str = _IS_COMPLETE_JSON) -> DataFrame:
    return (
        raw_df.selectExpr(
            "_metadata.file_path AS path",
            "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line)"
            " AS piece",
            f"btrim(value, {_WHITESPACE}) AS line",
        )
        .filter("line != ''")
        .selectExpr("*", f"startswith(line, '{{') AND {is_whole} AS is_elements")
    )


def _detect_line_layouts(lines_df: DataFrame, array_field: str | None) -> DataFrame:
    """Return each `path` with a `by_line` flag indicating whether it can be split by line.

    Non-element lines are collected per file. Only unsplittable files have many of them, and those
    are read by a single task anyway.
    """
    lacks_comma_expr = "is_elements AND NOT endswith(line, ',')"
    files_df = lines_df.groupBy("path").agg(
        *named_exprs(
            first="min(IF(is_elements, piece, NULL))",
            last="max(IF(is_elements, piece, NULL))",
            first_without_comma=f"min(IF({lacks_comma_expr}, piece, NULL))",
            others="sort_array(collect_list(IF(is_elements, NULL, struct(piece, line))))",
        )
    )
    prefix_expr, suffix_expr = (
        rf"array_join(filter(others, other -> other.piece {comparison}).line, '\n')"
        for comparison in ("< first", "> last")
    )
    envelope_expr = rf"concat_ws('\n', {prefix_expr}, '{_PLACEHOLDER}', {suffix_expr})"
    parsed_expr = (
        f"{parse_json_strict(envelope_expr, f'struct<{array_field}:array<bigint>>')}.{array_field}"
        if array_field
        else parse_json_strict(envelope_expr, "array<bigint>")
    )
    return files_df.selectExpr(
        "path",
        f"""first_without_comma <=> last AND last IS NOT NULL
            AND NOT exists(others, other -> other.piece BETWEEN first AND last)
            AND {parsed_expr} <=> array({_PLACEHOLDER}) AS by_line""",
    )
