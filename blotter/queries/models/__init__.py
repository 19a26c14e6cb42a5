"""Model queries: forecasts and court case predictions, compared with actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.models import (
    fit_case_model,
    forecast_agencies,
    forecast_street_blocks,
)
from blotter.jobs.outputs import Outputs
from blotter.sources.tables import Sources

# Holdout years, excluded from training so the models can be evaluated on them.
FIRST_SCORED_YEAR = 2023
FORECAST_YEAR = 2024


def court_case_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier incidents and predict the court case probability of each recent one."""
    predictions = fit_case_model(
        Sources(spark, data_dir), Outputs.temporary(spark), FIRST_SCORED_YEAR
    )
    return predictions.select("dc_key", "has_court_case", "probability")


def monthly_victims_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual victim counts per agency and month of the forecast year."""
    forecasts = forecast_agencies(
        Sources(spark, data_dir), Outputs.temporary(spark), FORECAST_YEAR
    )
    return forecasts.drop("baseline")


def block_victims_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual victim counts per street block for the forecast year."""
    forecasts = forecast_street_blocks(
        Sources(spark, data_dir), Outputs.temporary(spark), FORECAST_YEAR
    )
    return forecasts.drop("baseline")
