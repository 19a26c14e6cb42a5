"""Tests for sketch error bounds, model accuracy against baselines and outbreak detection."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from blotter.jobs.models import (
    fit_case_model,
    forecast_agencies,
    forecast_street_blocks,
    score_incidents,
)
from blotter.plans import case_model, forecasts, outbreaks
from blotter.plans.point_patterns import frequent_places
from blotter.queries import plain_sql
from blotter.queries.hot_spots import space_time_cluster_scan
from blotter.queries.trends import approx_incident_counts, approx_reporting_lag
from blotter.sources.tables import Sources
from tests.builders import (
    LAT,
    LON,
    X,
    Y,
    parse_timestamp,
    make_df,
    local,
    collect_sorted_rows,
    make_square,
    write_town_sources,
    victim,
)
from tests.comparison import run_sql

VICTIMS_SUBQUERY = f"({plain_sql.build_statement('dated_victims')})"


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def report(outputs, name: str) -> dict:
    return json.loads(local(outputs, f"reports/{name}.json").read_text())


def test_approx_incident_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT coalesce(agency_id::VARCHAR, 'ALL') AS a,
        coalesce(year::VARCHAR, 'ALL') AS y,
        count(*) AS victims, count(DISTINCT dc_key) AS incidents
        FROM {VICTIMS_SUBQUERY} WHERE dc_key IS NOT NULL GROUP BY CUBE (agency_id, year) ORDER BY ALL"""
    estimates = collect_sorted_rows(approx_incident_counts(spark, data_dir))
    for actual, expected in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        assert actual[:3] == (expected["a"], expected["y"], expected["victims"])
        assert actual[3] == pytest.approx(expected["incidents"], rel=0.05, abs=2)


def test_approx_lag_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT list_sort(list(epoch(loaded_at - incident_at) / 3600)) AS lags
        FROM {VICTIMS_SUBQUERY} WHERE loaded_at >= incident_at GROUP BY agency_id ORDER BY agency_id"""
    lags_by_agency = run_sql(exact_sql, data_dir)["lags"].to_pylist()
    for (_, n, *estimates), lags in zip(
        collect_sorted_rows(approx_reporting_lag(spark, data_dir)),
        lags_by_agency,
        strict=True,
    ):
        assert n == len(lags)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_case_model_outperforms_fatality_baseline(spark, data_dir, outputs):
    sources = Sources(spark, data_dir)
    scored = fit_case_model(sources, outputs, 2023).toPandas()

    def compute_auc(column):
        positives, negatives = (
            scored[column][scored.has_court_case == label].to_numpy()
            for label in (True, False)
        )
        return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    assert compute_auc("probability") > compute_auc("anyone_died") + 0.02
    assert scored.probability.mean() == pytest.approx(
        scored.has_court_case.mean(), abs=0.05
    )
    assert report(outputs, "case_model")["auc"] == pytest.approx(
        compute_auc("probability"), abs=1e-3
    )
    rescored = dict(
        collect_sorted_rows(
            score_incidents(sources["raw_victims"], outputs), "dc_key", "probability"
        )
    )
    assert [rescored[key] for key in scored.dc_key] == list(scored.probability)


def test_back_test_rejects_feature_with_unstable_effect(spark):
    incidents_df = spark.range(0, 1200, numPartitions=2).selectExpr(
        "int(2015 + id DIV 200) AS year",
        "'1' AS agency",
        "double(id % 2) AS daytime",
        *(
            f"0D AS {name}"
            for name in case_model.FEATURES
            if name not in ("agency", "daytime")
        ),
        "(id % 2 = 1) = (id < 800) AS has_court_case",
    )
    losses = case_model.back_test(incidents_df)
    assert "daytime" not in min(losses, key=losses.get).features
    assert min(losses.values()) == pytest.approx(math.log(2), abs=1e-3)
    assert losses[case_model.ModelConfig()] > 1
    assert case_model.back_test(incidents_df.where("year > 2018")) == {}
    assert case_model.back_test(incidents_df.where("year > 2030")) == {}


def test_frequent_place_counts_are_exact_when_cardinality_exceeds_counters(spark):
    lon_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 IN (1, 2, 4) THEN -1 ELSE id END"
    )
    lon_expr = f"CASE WHEN id % 300 IN (5, 7, 8) AND id > 5 THEN -2 WHEN id < 30000 THEN {lon_expr} END"
    points_df = spark.range(30_003, numPartitions=5).selectExpr(
        f"double({lon_expr}) AS lon", "1D AS lat"
    )
    assert collect_sorted_rows(frequent_places(points_df, share=0.01)) == [
        (-1, 1, 300),
        (0, 1, 10_000),
    ]
    assert frequent_places(points_df.where("lon IS NULL")).count() == 0


def test_monthly_forecast_outperforms_prior_year_baseline(spark, data_dir, outputs):
    months = forecast_agencies(Sources(spark, data_dir), outputs, 2024).toPandas()
    metrics = report(outputs, "monthly_forecast")
    assert len(months) == 12 * months.agency_id.nunique()
    assert metrics["forecast_mae"] == pytest.approx(
        (months.forecast - months.actual).abs().mean()
    )
    assert metrics["forecast_mae"] < metrics["baseline_mae"]


def test_block_forecast_top_decile_matches_or_exceeds_prior_year_baseline(
    spark, data_dir, outputs
):
    blocks = forecast_street_blocks(Sources(spark, data_dir), outputs, 2024).toPandas()
    metrics = report(outputs, "block_forecast")
    ranked = blocks.sort_values(["forecast", "segment_id"], ascending=[False, True])
    top_decile = ranked.head(len(blocks) // 10)
    assert (
        metrics["top_tenth_by_forecast"]
        == top_decile.actual.sum()
        >= metrics["top_tenth_by_baseline"]
    )
    assert blocks.forecast.sum() == pytest.approx(blocks.actual.sum(), rel=0.3)
    assert (blocks.forecast > 0).all()


def test_forecasts_do_not_leak_future_data(spark):
    past_rows = [
        (1, 0, parse_timestamp("2021-07-04")),
        (1, 0, parse_timestamp("2023-02-01")),
        (2, 1, parse_timestamp("2023-12-31")),
    ]
    future_rows = [
        (1, 1, parse_timestamp("2024-01-01")),
        (3, 2, parse_timestamp("2024-05-05")),
        (2, 0, parse_timestamp("2025-01-01")),
    ]
    blocks_df = make_df(
        spark,
        "segment_id bigint, length_ft double",
        [(0, 400), (1, 0), (2, 9), (3, 5200)],
    )

    def run_forecasts(rows):
        victims_df = make_df(
            spark,
            "agency_id bigint, segment_id bigint, incident_at timestamp_ntz",
            rows,
        )
        return (
            collect_sorted_rows(
                forecasts.forecast_months(victims_df, 2024),
                "agency_id",
                "month",
                "forecast",
            ),
            collect_sorted_rows(
                forecasts.forecast_blocks(victims_df, blocks_df, 2024),
                "segment_id",
                "forecast",
            ),
        )

    monthly_forecasts, block_forecasts = run_forecasts(past_rows)
    assert (len(monthly_forecasts), len(block_forecasts)) == (24, 3)
    assert run_forecasts(past_rows + future_rows) == (
        monthly_forecasts,
        block_forecasts,
    )


def test_year_weights_decay_with_age_but_stay_positive(spark):
    monthly_rows = [
        (1, parse_timestamp(f"{2014 + n}-{m:02}-01"))
        for n in range(10)
        for m in range(1, 13)
    ]
    rows = [row for row in monthly_rows for _ in range(row[1].year - 2013)] + [
        (2, parse_timestamp("1900-01-01"))
    ]
    victims_df = make_df(spark, "agency_id bigint, incident_at timestamp_ntz", rows)
    forecast_df = forecasts.forecast_months(victims_df, 2024)
    totals = dict(forecast_df.groupBy("agency_id").sum("forecast").collect())
    assert 110 < totals[1] <= 120
    assert 0 < totals[2] < 1e-9


@pytest.mark.parametrize("planted", [14, 0])
def test_scan_detects_outbreak_but_ignores_persistent_hot_spot_and_citywide_spike(
    spark, tmp_path, planted
):
    rng = random.Random(9)

    def generate_incidents(count, x, y, max_offset, first_day, num_days):
        return [
            (
                x + rng.uniform(-max_offset, max_offset),
                y + rng.uniform(-max_offset, max_offset),
                first_day + timedelta(rng.randrange(num_days)),
            )
            for _ in range(count)
        ]

    rows = [
        *generate_incidents(3000, X, Y, 8000, date(2020, 1, 1), 1000),
        *generate_incidents(500, X + 5000, Y, 0, date(2020, 1, 1), 1000),
        *generate_incidents(600, X, Y, 8000, date(2021, 7, 1), 60),
        *generate_incidents(100, X + 5000, Y, 0, date(2021, 7, 1), 60),
        *generate_incidents(planted, X, Y, 150, date(2020, 3, 2), 14),
    ]
    victims = [
        victim(
            n, date_=str(day), geom=(LON + (x - X) / 280_000, LAT + (y - Y) / 364_000)
        )
        for n, (x, y, day) in enumerate(rows)
    ]
    source_dir = write_town_sources(
        tmp_path, raw_victims=victims, city_limits=[(1, [[make_square(LON, LAT, 1)]])]
    )
    clusters = space_time_cluster_scan(spark, source_dir).collect()
    assert len(clusters) == bool(planted)
    for cluster in clusters:
        assert (cluster.first_day, cluster.last_day) == (
            date(2020, 3, 2),
            date(2020, 3, 15),
        )
        assert (cluster.lon, cluster.lat) == pytest.approx((LON, LAT), abs=0.002)
        assert cluster.observed >= 14
        assert cluster.p_value < 0.001


def test_scan_scales_task_count_without_changing_results(spark, monkeypatch):
    incidents_df = spark.range(0, 2020, 1, 2).selectExpr(
        f"{X} + IF(id < 2000, id % 50, 0) * 400D AS x",
        f"{Y} + IF(id < 2000, id div 50, 0) * 400D AS y",
        "date_add(DATE '2020-01-01', int(IF(id < 2000, id * 37 % 700, 0))) AS day",
    )
    expected = outbreaks.scan_outbreaks(incidents_df).collect()
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    min_tasks = 3 * sc.defaultParallelism
    monkeypatch.setattr(
        outbreaks, "ROWS_PER_TASK", 2000 * 8 // min_tasks, raising=False
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert outbreaks.scan_outbreaks(incidents_df).collect() == expected
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numCompletedTasks for stage in stages if stage) >= min_tasks
    assert len(expected) == 1
