"""A file-based versioned table with atomic writes.

Plain files have no transactions, and Spark cannot overwrite a folder that it is reading. Each
write therefore goes to a new numbered folder and is committed by Spark's `_SUCCESS` marker.
Nothing is deleted: earlier versions stay readable, and retention is left to the platform.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.functions.sql import named_exprs
from blotter.storage.buckets import (
    BUCKET_COLUMN,
    get_num_buckets,
    repartition_by_bucket,
    prepare_bucket_lookup,
)
from blotter.storage.files import file_exists, list_directory, qualify_path

# Above this many change sets, the table is compacted into a full snapshot to keep reads fast.
MOST_CHANGE_SETS = 32

_FOLDER = re.compile(r"version=(\d+)-([a-z]+)-(\d+)-(\w*)-\w+")


class _Version(NamedTuple):
    number: int
    kind: str
    buckets: int
    load: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions, each a full snapshot, an append or an upsert.

    Every write takes an optional `version` (a micro-batch ID or a load name) and is a no-op if
    that version is already committed, so a job can safely replay its last write after a restart.
    Such a job must be the table's only writer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 for a new table."""
        return next((version.number + 1 for version in self._complete()), 0)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.next_version() > 0

    def has(self, version: int | str | None) -> bool:
        """Return whether the write with this version number or load name is committed."""
        if isinstance(version, str):
            return any(self._complete(lambda v: v.load == version))
        return version is not None and version < self.next_version()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to version `before`."""
        active_versions = self._live(before)
        return self._resolve(self._scan(active_versions), active_versions)

    def read_matching(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        within: Column | str = "true",
    ) -> DataFrame:
        """Read the rows that match `keys_df`, whose columns must be a subset of the table's keys.

        The scan is pruned to the buckets of those keys and the partitions that satisfy `within`.
        """
        active_versions = self._live(before)
        df = self._scan(active_versions).filter(within)
        if not active_versions:
            return self._resolve(df, active_versions)
        if self.bucket_by in keys_df.columns:
            keys_df, bucket_filter = prepare_bucket_lookup(
                keys_df, self.bucket_by, sorted({v.buckets for v in active_versions})
            )
            df = df.filter(bucket_filter)
        return self._resolve(
            df.join(keys_df, keys_df.columns, "left_semi"), active_versions
        )

    def read_version(self, version_number: int) -> DataFrame:
        """Read only the rows written by the given version."""
        versions = self._complete(
            lambda v: v.number == version_number and v.kind != "folded"
        )
        return self._scan(list(islice(versions, 1))).selectExpr(*self._columns)

    def replace(self, rows: DataFrame, version: int | str | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows.selectExpr(*self._columns), "full", version)

    def append(self, rows: DataFrame, version: int | str | None = None) -> None:
        """Append `rows` to the table."""
        self._write(rows.selectExpr(*self._columns), "added", version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | str | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by key and, for Parquet tables, delete `removed` keys not in `rows`.

        Only the changes are written, so the cost does not grow with the table size.
        """
        changes_df = rows.selectExpr(*self._columns)
        if removed is not None:
            tombstones_df = removed.selectExpr(*self.keys, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self.exists():
            self._write(changes_df, "changed", version)
        else:
            self.replace(rows, version)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _uri(self) -> str:
        return qualify_path(self.spark, self.path)

    def _complete(self, predicate=lambda v: True) -> Iterator[_Version]:
        """Iterate over the committed versions that satisfy `predicate`, newest first.

        Uses a single directory listing, and lazily checks only matching folders for `_SUCCESS`.
        """
        matches = filter(
            None, map(_FOLDER.fullmatch, sorted(list_directory(self._uri)))
        )
        versions = [
            _Version(int(m[1]), m[2], int(m[3]), m[4], f"{self._uri}/{m[0]}")
            for m in matches
        ]
        versions.sort(key=lambda version: (-version.number, version.kind != "folded"))
        return (
            v for v in versions if predicate(v) and file_exists(f"{v.path}/_SUCCESS")
        )

    def _live(self, before: int | None) -> list[_Version]:
        """Return the latest full snapshot and all subsequent versions."""
        active_versions = {}
        for version in self._complete(lambda v: before is None or v.number < before):
            if active_versions.setdefault(version.number, version).kind in (
                "full",
                "folded",
            ):
                break
        return sorted(active_versions.values())

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        metadata_fields = ["_removed boolean"] * (
            bool(self.keys) and self.format == "parquet"
        )
        metadata_fields += ["version string"] + [f"{BUCKET_COLUMN} string"] * bool(
            self.bucket_by
        )
        schema = ", ".join([self.schema, *metadata_fields])
        if not versions:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.options(
            **self.options, basePath=self.path, mode="FAILFAST"
        )
        return reader.load([version.path for version in versions], self.format, schema)

    def _resolve(
        self, rows: DataFrame, active_versions: Sequence[_Version]
    ) -> DataFrame:
        if any(version.kind == "changed" for version in active_versions):
            not_deleted_expr = (
                "_removed IS NOT TRUE" if "_removed" in rows.columns else "true"
            )
            fields = ", ".join([*self._columns, f"{not_deleted_expr} AS _stays"])
            latest_row_agg = named_exprs(
                _newest=f"max_by(struct({fields}), struct(version, {not_deleted_expr}))"
            )
            rows = (
                rows.groupBy(*self.keys)
                .agg(*latest_row_agg)
                .selectExpr("_newest.*")
                .filter("_stays")
            )
        return rows.selectExpr(*self._columns)

    def _write(self, rows: DataFrame, kind: str, version: int | str | None) -> None:
        if self.has(version):
            return
        version_number = version if isinstance(version, int) else self.next_version()
        self._save(
            rows, version_number, kind, version if isinstance(version, str) else ""
        )
        if len(self._live(None)) > MOST_CHANGE_SETS + 1:
            self._save(self.read(), version_number, "folded")

    def _save(
        self, rows: DataFrame, version_number: int, kind: str, load_name: str = ""
    ) -> None:
        num_buckets = get_num_buckets(self.spark) if self.bucket_by else 0
        if num_buckets:
            rows = repartition_by_bucket(
                rows, [self.bucket_by, *self.keys], num_buckets, self.partition_by
            )
        (
            rows.write.format(self.format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by, *[BUCKET_COLUMN] * bool(num_buckets))
            .save(
                f"{self.path}/version={version_number:010d}-{kind}-{num_buckets}-{load_name}-{uuid4().hex[:12]}"
            )
        )
