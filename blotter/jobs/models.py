"""Train the forecast and court case models and report their evaluation metrics."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from blotter.jobs.outputs import Outputs
from blotter.jobs.streets import published_maps
from blotter.plans import case_model, forecasts
from blotter.plans.courts import flag_court_cases
from blotter.plans.locations import with_areas_and_street
from blotter.plans.victims import clean_victims
from blotter.sources.tables import Sources
from blotter.storage.files import read_chunks, replace_file
from blotter.storage.scratch import materialize

_CURRENT_MODEL_PATH = "case_model/current"


def fit_case_model(
    sources: Sources, outputs: Outputs, holdout_start_year: int
) -> DataFrame:
    """Train on incidents before `holdout_start_year`, save the model and return holdout predictions.

    Model selection also uses only the training years, to avoid leakage from the holdout set.
    """
    features = case_model.incident_features(clean_victims(sources["raw_victims"]))
    incidents = materialize(flag_court_cases(features, sources["court_records"]))
    training = incidents.filter(f"year < {holdout_start_year}")
    losses = case_model.back_test(training)
    best_config = min(losses, key=losses.get, default=case_model.ModelConfig())
    model = case_model.train(training, best_config)
    if model is not None:
        model_version = uuid4().hex[:12]
        model.save(outputs.path(f"case_model/{model_version}"))
        replace_file(outputs.path(_CURRENT_MODEL_PATH), [model_version.encode()])
        model = _load_case_model(outputs)
    predictions = materialize(
        case_model.predict(model, incidents.filter(f"year >= {holdout_start_year}"))
    )
    trials = [{**config._asdict(), "log_loss": loss} for config, loss in losses.items()]
    tuning_summary = {**best_config._asdict(), "back_test": trials}
    outputs.report("case_model", case_model.score(predictions) | tuning_summary)
    return predictions


def score_incidents(raw_victims: DataFrame, outputs: Outputs) -> DataFrame:
    """Predict each incident's court case `probability` using the latest saved model."""
    incidents = case_model.incident_features(clean_victims(raw_victims))
    return case_model.predict(_load_case_model(outputs), incidents)


def forecast_agencies(sources: Sources, outputs: Outputs, year: int) -> DataFrame:
    """Build monthly forecasts per agency for `year` and report model and baseline error."""
    predictions = materialize(
        forecasts.forecast_months(clean_victims(sources["raw_victims"]), year)
    )
    outputs.report("monthly_forecast", forecasts.score_months(predictions))
    return predictions


def forecast_street_blocks(sources: Sources, outputs: Outputs, year: int) -> DataFrame:
    """Forecast victim counts per block for `year` and report model and baseline metrics."""
    maps = published_maps(sources, outputs)
    victims = clean_victims(sources["raw_victims"]).select(
        "dc_key", "incident_at", "lon", "lat"
    )
    geocoded = with_areas_and_street(victims, maps)
    predictions = materialize(
        forecasts.forecast_blocks(geocoded, maps.blocks.table, year)
    )
    outputs.report("block_forecast", forecasts.score_blocks(predictions))
    return predictions


def _load_case_model(outputs: Outputs) -> PipelineModel:
    model_version = b"".join(read_chunks(outputs.path(_CURRENT_MODEL_PATH))).decode()
    return PipelineModel.load(outputs.path(f"case_model/{model_version}"))
