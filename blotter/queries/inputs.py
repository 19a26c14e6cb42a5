"""Input loaders shared across queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.outputs import Outputs
from blotter.plans import quality
from blotter.plans.downloads import downloaded_victims, parse_pages
from blotter.plans.locations import Gazetteer, filter_inside_city
from blotter.plans.victims import clean_victims
from blotter.schemas import CLEAN_PROPERTIES
from blotter.sources.tables import Sources, read_table


def load_clean_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all victim records."""
    return clean_victims(read_table(spark, data_dir, "raw_victims"))


def load_publishable_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned victim records that pass validation against the published schema."""
    return quality.valid(
        quality.with_violations(load_clean_victims(spark, data_dir), CLEAN_PROPERTIES)
    )


def create_outputs_with_archive(spark: SparkSession, data_dir: str) -> Outputs:
    """Create temporary outputs with an archive populated from `load_publishable_victims`."""
    outputs = Outputs.temporary(spark)
    archive = replace(outputs.archive, properties=CLEAN_PROPERTIES)
    archive.write(load_publishable_victims(spark, data_dir), gzip_copy=False)
    return outputs


def load_location_inputs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, Gazetteer]:
    """Return cleaned victims (incident key, coordinates and `extra_columns`) and a gazetteer."""
    victims = load_clean_victims(spark, data_dir).selectExpr(
        "dc_key", "lon", "lat", *extra_columns
    )
    return victims, Gazetteer(Sources(spark, data_dir))


def load_victims_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned victims whose original point is inside the city, with projected `x, y`."""
    return filter_inside_city(
        load_clean_victims(spark, data_dir), Gazetteer(Sources(spark, data_dir)).city
    )


def load_earlier_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw features from the prior download, including duplicates."""
    return downloaded_victims(
        parse_pages(read_table(spark, data_dir, "prior_download"))
    )
