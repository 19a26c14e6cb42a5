"""The victim archive: one GeoJSON file per year, plus a manifest of the years.

Each named file must be assembled by a single task. If a year is too large for that, or for a
browser to load, the archive can be `partitioned` instead: each year is then a folder of part files
with one feature per line, and `year_folders.json` maps years to folders.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import text
from blotter.operators.ordering import number_presorted_rows
from blotter.sinks.geojson import feature, point_geometry, write_feature_collections
from blotter.sources.geojson import (
    POINT_GEOMETRY,
    read_feature_lines,
    read_features,
    read_gzip_features,
)
from blotter.sources.json_arrays import count_verified_elements
from blotter.storage.files import find_files, qualify_path, read_json, write_json

# The file names that the dashboard requests.
YEAR_FILE = "shootings_{}.json"
MANIFEST_FILE = "data_years.json"
FOLDERS_FILE = "year_folders.json"

_YEAR_IN_NAME = YEAR_FILE.format("([0-9]+)")
_YEAR_IN_PATH = "[_=]([0-9]+)(?:[.]json(?:[.]gz)?|/[^/]*)$"


@dataclass(frozen=True)
class YearlyArchive:
    """A folder of GeoJSON features with the declared `properties`, grouped by year.

    `partitioned` sets the layout of a new archive. An existing archive keeps its layout.
    """

    spark: SparkSession
    folder: str
    properties: Mapping[str, str]
    partitioned: bool = False

    def write(
        self, victims_df: DataFrame, gzip_copy: bool = True, sorted_by: str = ""
    ) -> None:
        """Overwrite only the years present in `victims_df`, each sorted newest first.

        `victims_df` must have the properties, `lon`, `lat` and a non-null `incident_at`. Unless it
        is already `sorted_by` a column, it is sorted here with `cartodb_id` as the tiebreaker.
        Sorting scans the input twice, so materialize it first if it is expensive to compute. The
        manifest is written last, so it never lists a missing year.
        """
        sort_key = sorted_by or "cartodb_id"
        columns = dict.fromkeys(
            [*self.properties, "lon", "lat", "incident_at", sort_key]
        )
        feature_expr = feature(
            f"struct({', '.join(self.properties)})", point_geometry("lon", "lat")
        )
        sort_order = (
            [F.asc(sort_key)] if sorted_by else [F.desc("incident_at"), F.asc(sort_key)]
        )
        df = victims_df.select(*columns)
        if self.partitioned or self._year_folders():
            self._write_parts(df, feature_expr, sort_order, gzip_copy)
        else:
            prefix, suffix = map(text, YEAR_FILE.split("{}"))
            if not sorted_by:
                df = df.repartitionByRange(*sort_order).sortWithinPartitions(
                    *sort_order
                )
            output_df = df.selectExpr(
                f"{prefix} || year(incident_at) || {suffix} AS name", *columns
            )
            write_feature_collections(
                output_df, feature_expr, self.folder, gzip_copy=gzip_copy
            )
        write_json(self._path(MANIFEST_FILE), self.years())

    def exists(self) -> bool:
        """Return whether the archive has been published, even if it contains no victims."""
        return bool(self.years() or find_files(self.spark, self.folder, MANIFEST_FILE))

    def years(self) -> list[int]:
        """Return the archived years in descending order."""
        return sorted(self._year_folders() or self._files(""), reverse=True)

    def read(self, placed: bool = False) -> DataFrame:
        """Read all years, including duplicates, as `year`, the properties, `lon` and `lat`.

        `placed` adds a `place` sort key that reflects storage order within a year. Files may use
        any JSON formatting. The read fails if a file is malformed or a manifest year is missing.
        """
        self._require_all_years()
        if folders := [self._path(folder) for folder in self._year_folders().values()]:
            features_df = read_feature_lines(self.spark, folders, self.properties)
        else:
            paths = list(self._files("").values())
            verified_paths = list(count_verified_elements(self.spark, paths))
            features_df = read_features(
                self.spark, paths, self.properties, intact=verified_paths
            )
        return _features_to_victims(
            features_df.drop("id") if placed else features_df.drop("id", "place")
        )

    def count(self) -> int:
        """Return the row count of `read`, without parsing files that pass checksum verification."""
        if self._year_folders():
            return self.read().count()
        self._require_all_years()
        paths = list(self._files("").values())
        verified_counts = count_verified_elements(self.spark, paths)
        unverified_paths = [path for path in paths if path not in verified_counts]
        parsed_count = (
            read_features(self.spark, unverified_paths, self.properties).count()
            if unverified_paths
            else 0
        )
        return sum(verified_counts.values()) + parsed_count

    def read_numbered(self, *columns: str) -> DataFrame:
        """Materialize `columns` with a zero-based `position` for each victim, newest first."""
        split_column = F.col("place").dropFields("line", "nth").alias("_split")
        df = self.read(placed=True).select(
            *columns, F.col("year").alias("_year"), split_column
        )
        return number_presorted_rows(df, ["_year DESC", "_split"]).drop(
            "_year", "_split"
        )

    def read_gzip_copies(self) -> DataFrame:
        """Read all years from the dashboard's gzip copies, with a zero-based `feature_no`."""
        paths = list(self._files(".gz").values())
        return _features_to_victims(
            read_gzip_features(self.spark, paths, self.properties)
        )

    def manifest(self) -> DataFrame:
        """Return each `year` in the manifest with its one-based `year_position`."""
        return (
            self.spark.read.text(
                find_files(self.spark, self.folder, MANIFEST_FILE), wholetext=True
            )
            .selectExpr("posexplode(from_json(value, 'array<int>')) AS (place, year)")
            .selectExpr("year", "place + 1 AS year_position")
        )

    def _require_all_years(self) -> None:
        if missing_years := set(read_json(self._path(MANIFEST_FILE), [])) - set(
            self.years()
        ):
            raise FileNotFoundError(
                f"{self.folder} has lost the years {sorted(missing_years)}."
            )

    def _write_parts(
        self, victims_df: DataFrame, feature_expr: str, sort_order: list, compress: bool
    ) -> None:
        if self._files(""):
            raise ValueError(f"{self.folder} already holds one document per year.")
        output_folder = f"parts/{uuid4().hex[:12]}"
        (
            victims_df.withColumn("year", F.year("incident_at"))
            .orderBy("year", *sort_order)
            .selectExpr("year", f"{feature_expr} AS value")
            .write.partitionBy("year")
            .text(self._path(output_folder), compression="gzip" if compress else "none")
        )
        partition_paths = find_files(self.spark, self._path(output_folder), "year=*")
        years = [int(path.rpartition("=")[2]) for path in partition_paths]
        folders = self._year_folders() | {
            year: f"{output_folder}/year={year}" for year in years
        }
        write_json(self._path(FOLDERS_FILE), folders)

    def _year_folders(self) -> dict[int, str]:
        return {
            int(year): path
            for year, path in read_json(self._path(FOLDERS_FILE), {}).items()
        }

    def _files(self, suffix: str) -> dict[int, str]:
        paths = find_files(self.spark, self.folder, YEAR_FILE.format("*") + suffix)
        matches = (re.fullmatch(f".*/{_YEAR_IN_NAME}{suffix}", path) for path in paths)
        return {int(match[1]): match[0] for match in matches if match}

    def _path(self, name: str) -> str:
        return qualify_path(self.spark, f"{self.folder}/{name}")


def _features_to_victims(features_df: DataFrame) -> DataFrame:
    return features_df.selectExpr(
        f"int(regexp_extract(substring_index(path, '/', -2), '.*{_YEAR_IN_PATH}')) AS year",
        "* EXCEPT (path, geometry)",
        f"{POINT_GEOMETRY}.x AS lon",
        f"{POINT_GEOMETRY}.y AS lat",
    )
