"""Weekly court jobs: look up records in chunks, combine the chunks and track dockets.

Records are passed through as raw JSON, so the court dataset preserves every field from the portal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.json import serialize_json
from blotter.jobs.outputs import Outputs
from blotter.operators.digests import digest
from blotter.plans.courts import (
    CHUNKS,
    DOCKET,
    HAS_DOCKET_KEY,
    as_docket_states,
    chunk_incidents,
    merge_docket_states,
    records_for_incidents,
)
from blotter.schemas import RAW_JSON
from blotter.session import run_concurrently
from blotter.sources.json_arrays import read_json_elements
from blotter.sources.landed import parse_court_records
from blotter.storage.files import (
    file_exists,
    find_files,
    qualify_path,
    read_json,
    write_json,
)
from blotter.storage.versioned import VersionedTable

# Completion marker for a chunk. It lists the folders that hold the chunk's records as JSON Lines.
_CHUNK_MARKER_TEMPLATE = "chunk_{}.done"
# Preserve microsecond precision and null fields so that records round-trip through JSON.
_JSON_OPTIONS = """map('ignoreNullFields', 'false',
    'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")"""


def refresh_court_records(
    portal_df: DataFrame,
    outputs: Outputs,
    run: str,
    *,
    chunks: int = CHUNKS,
    only_chunk: int | None = None,
    sample: int | None = None,
    dry_run: bool = False,
    combine: bool = True,
) -> DataFrame:
    """Look up and return the landed court portal records for every archived incident.

    `run` identifies the weekly run. Rerunning with the same name reuses the chunk assignments and
    processes only pending chunks. The call that completes the last chunk overwrites the court
    dataset, unless it is a `sample` trial run or `combine` is false. `finalize_court_chunks` can
    combine the chunks later from the folder returned by `get_run_folder`.
    """
    if only_chunk is not None and not 0 <= only_chunk < chunks:
        raise ValueError(f"The chunk must be from 0 to {chunks - 1}.")
    if not outputs.archive.exists():
        raise FileNotFoundError(
            f"No victims have been published to {outputs.archive.folder} yet."
        )
    requested_chunks = range(chunks) if only_chunk is None else [only_chunk]
    if dry_run:
        return records_for_incidents(
            _filter_by_chunks(
                _assign_incident_chunks(outputs, chunks, sample), requested_chunks
            ),
            portal_df,
        )

    spark = outputs.spark
    folder = get_run_folder(outputs, run, chunks, sample)
    assignments_table = VersionedTable(
        spark, f"{folder}/incidents", "dc_key string, chunk int"
    )
    if not assignments_table.exists():
        assignments_table.replace(
            _assign_incident_chunks(outputs, chunks, sample), version=0
        )
    if pending_chunks := sorted(
        _get_pending_chunks(folder, chunks).intersection(requested_chunks)
    ):
        matched_df = records_for_incidents(
            _filter_by_chunks(assignments_table.read(), pending_chunks), portal_df
        )
        _write_chunks(matched_df, folder, pending_chunks, chunks)
    dataset = outputs.court_records
    chunk_paths = _list_chunk_files(spark, folder)
    if combine and sample is None and not _get_pending_chunks(folder, chunks):
        _overwrite_dataset(spark.read.text(chunk_paths), outputs)
        return _filter_by_chunks(dataset.read(), requested_chunks)
    return _filter_by_chunks(
        spark.read.json(chunk_paths, dataset.schema), requested_chunks
    )


def get_run_folder(
    outputs: Outputs, run: str, chunks: int = CHUNKS, sample: int | None = None
) -> str:
    """Return the folder where a `refresh_court_records` run stores its chunks."""
    return outputs.path(
        f"court_runs/{run}/{'all' if sample is None else sample}-in-{chunks}"
    )


def finalize_court_chunks(
    chunk_folder: str, outputs: Outputs, dry_run: bool = False
) -> DataFrame:
    """Overwrite the court dataset with a folder's chunks, and return the columns in its schema.

    The folder either contains JSON arrays written by other workers or is a run folder (see
    `get_run_folder`). A malformed record or an incomplete run leaves the dataset unchanged.
    """
    spark = outputs.spark
    folder = qualify_path(outputs.spark, chunk_folder)
    json_paths, marker_paths = (
        find_files(spark, folder, pattern)
        for pattern in ("*.json", _CHUNK_MARKER_TEMPLATE.format("*"))
    )
    if not json_paths and not marker_paths:
        raise FileNotFoundError(f"There are no chunk files in {chunk_folder}.")
    if marker_paths and (
        pending_chunks := _get_pending_chunks(
            folder, read_json(marker_paths[0])["chunks"]
        )
    ):
        raise FileNotFoundError(
            f"The chunks {sorted(pending_chunks)} in {chunk_folder} are unfinished."
        )
    lines_df = spark.read.text(_list_chunk_files(spark, folder)).select(
        "_metadata.file_path", "value"
    )
    records_df = parse_court_records(
        read_json_elements(spark, json_paths).union(lines_df)
    )
    parsed_df = records_df.drop(RAW_JSON)
    if dry_run:
        return parsed_df
    _overwrite_dataset(records_df.select(RAW_JSON), outputs)
    return outputs.court_records.read().select(*parsed_df.columns)


def merge_court_load(records_df: DataFrame, outputs: Outputs) -> None:
    """Upsert a load into the current dockets table, quarantining rows without a docket key.

    Each load is identified by the digest of its rows, so the merge is idempotent.
    """
    load_id = digest(records_df)
    incoming_df = as_docket_states(records_df)
    existing_df = outputs.dockets.read_matching(incoming_df.select(*DOCKET))
    run_concurrently(
        outputs.spark,
        lambda: outputs.keyless_court_records.append(
            records_df.filter(f"NOT ({HAS_DOCKET_KEY})"), load_id
        ),
        lambda: outputs.dockets.upsert(
            merge_docket_states(existing_df.unionByName(incoming_df)), load_id
        ),
    )


def _assign_incident_chunks(
    outputs: Outputs, chunks: int, sample: int | None
) -> DataFrame:
    victims_df = replace(outputs.archive, properties={"dc_key": "string"}).read(
        placed=True
    )
    incident_positions_df = victims_df.select("dc_key", "year", "place")
    return chunk_incidents(incident_positions_df, chunks, sample).select(
        "dc_key", "chunk"
    )


def _write_chunks(
    records_df: DataFrame, folder: str, pending_chunks: Sequence[int], chunks: int
) -> None:
    """Save all pending chunks in one partitioned write, then add a completion marker for each."""
    fields = ", ".join(f"`{name}`" for name in records_df.columns if name != RAW_JSON)
    json_expr = f"to_json(struct({fields}), {_JSON_OPTIONS})"
    if RAW_JSON in records_df.columns:
        json_prefix = f"rtrim('}}', {serialize_json('struct(dc_key, chunk)')})"
        json_expr = (
            f"coalesce({json_prefix} || ',' || substr({RAW_JSON}, 2), {json_expr})"
        )
    attempt_folder = f"attempt-{uuid4().hex[:12]}"
    lines_df = records_df.selectExpr("chunk", f"{json_expr} AS value")
    lines_df.write.partitionBy("chunk").text(f"{folder}/{attempt_folder}")
    for chunk_id in pending_chunks:
        partition_path = f"{attempt_folder}/chunk={chunk_id}"
        marker = {
            "chunks": chunks,
            "parts": [partition_path] * file_exists(f"{folder}/{partition_path}"),
        }
        write_json(f"{folder}/{_CHUNK_MARKER_TEMPLATE.format(chunk_id)}", marker)


def _get_pending_chunks(folder: str, chunks: int) -> set[int]:
    return {
        chunk_id
        for chunk_id in range(chunks)
        if not file_exists(f"{folder}/{_CHUNK_MARKER_TEMPLATE.format(chunk_id)}")
    }


def _list_chunk_files(spark: SparkSession, folder: str) -> list[str]:
    marker_paths = find_files(spark, folder, _CHUNK_MARKER_TEMPLATE.format("*"))
    return [
        f"{folder}/{part}" for path in marker_paths for part in read_json(path)["parts"]
    ]


def _overwrite_dataset(lines_df: DataFrame, outputs: Outputs) -> None:
    outputs.court_record_lines.replace(lines_df.toDF("value"))


def _filter_by_chunks(df: DataFrame, chunks: Sequence[int]) -> DataFrame:
    return df.filter(f"chunk IN ({', '.join(map(str, chunks))})")
