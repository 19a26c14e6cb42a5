"""Write page snapshots as plain files, in the layout described in `sources.saved_pages`."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.operators.layout import spread
from blotter.sources.saved_pages import EXTENSIONS, INDEX_SCHEMA_WITH_SUBFOLDER
from blotter.storage.files import create_files, qualify_path

SNAPSHOTS_PER_SUBFOLDER = 1_000


def save_pages(snapshots: DataFrame, folder: str) -> None:
    """Write each snapshot's non-null `html` and `api_json` to separate files and index it.

    Each task writes to its own small subfolders, because file systems serialize file creation
    within a folder. The index is committed last, so it never references a partially written file.
    """
    pages_dir = qualify_path(snapshots.sparkSession, f"{folder}/pages")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SNAPSHOTS_PER_SUBFOLDER):
                chunk, subfolder = (
                    batch.slice(start, SNAPSHOTS_PER_SUBFOLDER),
                    uuid4().hex[:16],
                )
                files = (
                    (f"{row['snapshot_id']}.{extension}", row[column])
                    for row in chunk.select(["snapshot_id", *EXTENSIONS]).to_pylist()
                    for column, extension in EXTENSIONS.items()
                    if row[column] is not None
                )
                create_files(f"{pages_dir}/{subfolder}", files)
                index_rows = chunk.drop_columns(list(EXTENSIONS))
                yield index_rows.append_column(
                    "subfolder", pa.repeat(subfolder, len(chunk))
                )

    contents = spread(snapshots).selectExpr(
        *("snapshot_id", "agency_id", "string(fetched_at) AS fetched_at"),
        *(f"binary({column}) AS {column}" for column in EXTENSIONS),
    )
    index = contents.mapInArrow(write_partition, INDEX_SCHEMA_WITH_SUBFOLDER)
    index.write.csv(f"{folder}/index", mode="append", header=True)
