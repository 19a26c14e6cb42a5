"""Readers for statistics page snapshots that a fetcher saved as plain UTF-8 files.

    index/*.csv              snapshot_id,agency_id,fetched_at   (with header; local time)
    pages/<snapshot_id>.html the page HTML
    pages/<snapshot_id>.json the totals API response

The index records every fetch, including those that produced neither file, so tasks read the files
directly without a directory listing. When there are too many files for one folder, every index file
has a fourth column, `subfolder`, and a snapshot's files are stored in `pages/<subfolder>/`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordering import first_per_key
from blotter.storage.files import qualify_path, read_files

_INDEX_SCHEMA = "snapshot_id bigint, agency_id bigint, fetched_at string"
INDEX_SCHEMA_WITH_SUBFOLDER = f"{_INDEX_SCHEMA}, subfolder string"
EXTENSIONS = {"html": "html", "api_json": "json"}


def read_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, deduplicated by `snapshot_id`. A malformed row fails the read."""
    header = spark.read.text(f"{folder}/index").filter("trim(value) != ''").first()
    has_subfolder = bool(header) and "subfolder" in header.value
    schema = INDEX_SCHEMA_WITH_SUBFOLDER if has_subfolder else _INDEX_SCHEMA
    raw_df = spark.read.csv(f"{folder}/index", schema, header=True, mode="FAILFAST")
    parsed_df = raw_df.withColumn(
        "fetched_at", F.expr("try_cast(fetched_at AS TIMESTAMP_NTZ)")
    )
    required_columns = parsed_df.drop("subfolder").columns
    validated_df = parsed_df.selectExpr(
        *(
            f"coalesce({c}, raise_error('A saved page has no {c}')) AS {c}"
            for c in required_columns
        ),
        "subfolder" if has_subfolder else "string(NULL) AS subfolder",
    )
    return first_per_key(validated_df, ["snapshot_id"], ["fetched_at", "agency_id"])


def with_saved_files(snapshots_df: DataFrame, folder: str) -> DataFrame:
    """Replace `subfolder` with the raw `html` and `api_json` contents, null for missing files."""
    spark = snapshots_df.sparkSession
    pages_uri = qualify_path(spark, f"{folder}/pages")

    @F.arrow_udf("binary")
    def read_contents(file_names: pa.Array) -> pa.Array:
        return pa.array(read_files(pages_uri, file_names.to_pylist()), pa.binary())

    def build_content_column(extension: str):
        path_expr = f"concat_ws('/', subfolder, snapshot_id || '.{extension}')"
        return read_contents(F.expr(path_expr)).cast("string")

    # Range-partition and sort for locality, so files saved together are read together.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["subfolder", "snapshot_id"]
    sorted_df = snapshots_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    content_columns = {
        column: build_content_column(extension)
        for column, extension in EXTENSIONS.items()
    }
    return sorted_df.withColumns(content_columns).drop("subfolder")
