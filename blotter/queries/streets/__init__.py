"""Street queries: the directory, contiguous block runs, network vertices and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions import geometry
from blotter.functions.projection import STATE_PLANE
from blotter.jobs.outputs import Outputs
from blotter.plans import streets
from blotter.session import run_concurrently
from blotter.sources.tables import Sources, read_table


def street_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network segment with its street name and hundred block."""
    return streets.street_directory(*_read_street_tables(spark, data_dir)).selectExpr(
        "network_id",
        "centerline_id",
        "seg_id",
        *streets.BLOCK_KEY,
        "length_ft",
        f"{geometry.count('geom')} AS n_vertices",
    )


def block_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each block's segments into contiguous runs, ranked by length."""
    return streets.block_runs(*_read_street_tables(spark, data_dir))


def street_vertices_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every street network vertex to longitude and latitude for web maps."""
    lon, lat = STATE_PLANE.inverse("vertex.x", "vertex.y")
    return (
        read_table(spark, data_dir, "street_network")
        .selectExpr("objectid", "posexplode(geom) AS (vertex_no, vertex)")
        .selectExpr("objectid", "vertex_no", f"{lon} AS lon", f"{lat} AS lat")
    )


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each network segment with its connected component to expose disconnected streets."""
    return streets.network_components(read_table(spark, data_dir, "street_network"))


def _read_street_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, data_dir)
    return sources["street_network"], sources["street_centerlines"]
