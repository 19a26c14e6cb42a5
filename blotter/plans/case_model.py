"""Logistic regression for the probability that an incident results in a court case.

The features cover only what happened and which agency responded. Race, ethnicity and identifiers
are excluded so that expected rates can be compared with the observed rates of different groups.
The feature set and regularization strength are selected by back-testing.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from blotter.functions.sql import named_exprs
from blotter.plans.victims import IS_MINOR, filter_non_null
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize_with_metrics, scratch_folder

FEATURES = {
    "agency": "string(min(agency_id))",
    "anyone_died": "double(bool_or(fatal))",
    "further_victims": "double(least(count(*) - 1, 4))",
    "any_minor": f"double(bool_or({IS_MINOR}))",
    "any_female": "double(bool_or(sex <=> 'F'))",
    "daytime": "double(hour(min(incident_at)) BETWEEN 7 AND 18)",
}
# Agencies are hashed into this many buckets, so the model's size does not grow with the data.
NUM_HASH_FEATURES = 1 << 15
# Hyperparameter grid: nested feature sets, and the precision of the Gaussian prior on each weight,
# which shrinks small agencies towards the mean.
FEATURE_SETS = (
    ("agency", "anyone_died"),
    ("agency", "anyone_died", "further_victims"),
    tuple(FEATURES),
)
PRIOR_PRECISIONS = (1.0, 10.0)
BACK_TEST_YEARS = 2

_SCORE_BINS = 10_000
_LOG_LOSS = "-ln(greatest(IF(label = 1, probability, 1 - probability), 1e-15))"


class ModelConfig(NamedTuple):
    """Model hyperparameters: the feature set and regularization strength."""

    features: tuple[str, ...] = FEATURE_SETS[-1]
    prior_precision: float = PRIOR_PRECISIONS[-1]


def incident_features(victims: DataFrame) -> DataFrame:
    """Return the `dc_key`, `year` and `FEATURES` of each incident that has a date."""
    return (
        filter_non_null(victims, "dc_key")
        .groupBy("dc_key")
        .agg(*named_exprs(year="year(min(incident_at))", **FEATURES))
        .filter("year IS NOT NULL")
    )


def back_test(labelled: DataFrame) -> dict[ModelConfig, float]:
    """Return each config's log loss on the last `BACK_TEST_YEARS` after training on earlier years.

    The result is empty if there are no earlier years.
    """
    (latest_year,) = labelled.selectExpr("coalesce(max(year), 0)").first()
    is_holdout = f"year > {latest_year - BACK_TEST_YEARS}"
    training_set, n_incidents = _weighted_examples(labelled.filter(f"NOT {is_holdout}"))
    if not n_incidents:
        return {}
    holdout_set, _ = _weighted_examples(labelled.filter(is_holdout))

    def evaluate(config: ModelConfig) -> float:
        # Save and reload: a newly fitted model references the session, which cannot be sent to tasks.
        model_path = scratch_folder(labelled.sparkSession, "model")
        _fit(training_set, n_incidents, config).save(model_path)
        scored = predict(PipelineModel.load(model_path), holdout_set)
        return scored.selectExpr(
            f"round(sum(weight * {_LOG_LOSS}) / sum(weight), 6)"
        ).first()[0]

    configs = [
        ModelConfig(features, prior)
        for features in FEATURE_SETS
        for prior in PRIOR_PRECISIONS
    ]
    losses = run_concurrently(
        labelled.sparkSession, *(partial(evaluate, config) for config in configs)
    )
    return dict(zip(configs, losses))


def train(labelled: DataFrame, config: ModelConfig) -> PipelineModel | None:
    """Fit the model to incidents labelled with `has_court_case`; return None for empty input."""
    examples, n_incidents = _weighted_examples(labelled)
    return _fit(examples, n_incidents, config) if n_incidents else None


def predict(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Add each incident's `probability` of a court case, defaulting to 0.5 without a model."""
    if model is None:
        return incidents.selectExpr("*", "0.5D AS probability")
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(incidents).select(*incidents.columns, probability)


def score(predictions: DataFrame) -> dict:
    """Return calibration metrics, the ROC AUC, and a baseline AUC using only `anyone_died`."""
    metrics = predictions.agg(
        *named_exprs(
            incidents="count(*)",
            case_rate="avg(double(has_court_case))",
            mean_probability="avg(probability)",
        )
    ).withColumns(
        {
            "auc": _auc(predictions, "probability"),
            "baseline_auc": _auc(predictions, "anyone_died"),
        }
    )
    return metrics.first().asDict()


def _weighted_examples(labelled: DataFrame) -> tuple[DataFrame, float | None]:
    """Aggregate identical examples into weighted rows for cheap fitting; also return total weight."""
    examples, metrics = materialize_with_metrics(
        labelled.groupBy(*FEATURES, *named_exprs(label="double(has_court_case)"))
        .agg(*named_exprs(weight="double(count(*))"))
        .sortWithinPartitions(*FEATURES, "label"),
        incidents="sum(weight)",
    )
    return examples, metrics["incidents"]


def _fit(examples: DataFrame, n_incidents: float, config: ModelConfig) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(config.features),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=config.prior_precision / n_incidents,
        standardization=False,
        maxIter=30,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def _auc(predictions: DataFrame, score_column: str):
    """Estimate AUC, the share of concordant positive-negative pairs, from a bounded histogram."""
    bins = predictions.groupBy(
        *named_exprs(bin=f"floor({score_column} * {_SCORE_BINS})")
    ).agg(
        *named_exprs(
            cases="double(count_if(has_court_case))",
            others="double(count_if(NOT has_court_case))",
        )
    )
    concordant_pairs = """aggregate(sort_array(collect_list(struct(bin, cases, others))),
        named_struct('below', 0D, 'pairs', 0D),
        (t, b) -> named_struct('below', t.below + b.others,
                               'pairs', t.pairs + b.cases * (t.below + b.others / 2))).pairs"""
    return bins.selectExpr(
        f"try_divide({concordant_pairs}, sum(cases) * sum(others))"
    ).scalar()
