"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.sql import named_exprs
from blotter.plans.summaries import LAG_HOURS
from blotter.plans.victims import dated_victims, filter_non_null

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def incident_sketches(victims: DataFrame) -> DataFrame:
    """Count victims and build a HyperLogLog sketch of incident keys per agency and year."""
    return (
        dated_victims(filter_non_null(victims, "dc_key"))
        .groupBy("agency_id", "year")
        .agg(
            *named_exprs(
                n_victims="count(*)",
                incidents=f"hll_sketch_agg(dc_key, {SKETCH_PRECISION})",
            )
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct incidents per agency and year, with `ALL` subtotals."""
    return (
        sketches.selectExpr(
            "string(agency_id) AS agency",
            "string(year) AS year",
            "n_victims",
            "incidents",
        )
        .cube("agency", "year")
        .agg(
            *named_exprs(
                n_victims="sum(n_victims)",
                approx_incidents="hll_sketch_estimate(hll_union_agg(incidents))",
            )
        )
        .fillna("ALL", ["agency", "year"])
    )


def reporting_lags(victims: DataFrame) -> DataFrame:
    """Estimate each agency's median, 90th and 99th percentile victim reporting lag in hours."""
    quantiles = f"approx_percentile(lag, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        dated_victims(victims)
        .selectExpr("agency_id", f"{LAG_HOURS} AS lag")
        .filter("lag >= 0")
        .groupBy("agency_id")
        .agg(*named_exprs(n_victims="count(*)", hours=quantiles))
        .selectExpr(
            "agency_id",
            "n_victims",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )
