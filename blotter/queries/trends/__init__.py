"""Victim counts by area, time and demographic profile, for the dashboard's charts and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.outputs import Outputs
from blotter.plans import sketches, summaries
from blotter.plans.locations import with_areas
from blotter.queries.inputs import load_clean_victims, load_location_inputs
from blotter.sources.tables import read_table


def area_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims, deaths, court cases and incidents per layer, area and year."""
    enriched_victims = with_areas(
        *load_location_inputs(spark, data_dir, "incident_at", "fatal")
    )
    return summaries.area_years(
        enriched_victims, read_table(spark, data_dir, "court_records")
    )


def neighborhood_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's rolling 12-month victim count with the previous 12 months."""
    enriched_victims = with_areas(*load_location_inputs(spark, data_dir, "incident_at"))
    return summaries.monthly_trend(enriched_victims, "neighborhood")


def victim_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims for every combination of the year, race, sex and age group filters."""
    return summaries.profile_cube(
        load_clean_victims(spark, data_dir),
        read_table(spark, data_dir, "court_records"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims per agency, weekday and hour."""
    return summaries.weekday_hours(load_clean_victims(spark, data_dir))


def victims_ytd_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's year-to-date victim count with the same period in earlier years."""
    return summaries.year_to_date(load_clean_victims(spark, data_dir))


def approx_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident counts by agency and year from stored, mergeable sketches."""
    table = Outputs.temporary(spark).incident_sketches
    table.replace(sketches.incident_sketches(load_clean_victims(spark, data_dir)))
    return sketches.combine_sketches(table.read())


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's reporting lag, which indicates when recent counts are complete."""
    return sketches.reporting_lags(load_clean_victims(spark, data_dir))
