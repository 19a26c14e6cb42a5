"""Readers that load source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from blotter.schemas import SOURCE_SCHEMAS


class Sources:
    """Source tables, accessed by name: `sources["raw_victims"]`.

    Each table is read from `<folder>/<name>.parquet` (a file or a folder) unless a DataFrame
    overrides it, e.g. for a table that comes from a catalog or another reader.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = overrides.keys() - SOURCE_SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"Not source tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._frames = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._folder is None:
            raise KeyError(f"Neither a folder nor a DataFrame was given for {name}.")
        return read_table(self.spark, self._folder, name)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        return Sources(self.spark, self._folder, **{**self._frames, **overrides})


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a source table in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, *optional_columns: str
) -> DataFrame:
    """Read a source table plus any `optional_columns` (as DDL), which are null where absent."""
    schema = ", ".join([SOURCE_SCHEMAS[name], *optional_columns])
    return spark.read.schema(schema).parquet(table_path(folder, name))


def select_features(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Filter a spatial table and select `columns`, always including the geometry column."""
    if where is not None:
        df = df.filter(where)
    return df if columns is None else df.select(*dict.fromkeys([*columns, "geom"]))
