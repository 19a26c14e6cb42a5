"""Forecasts of next year's victim counts per agency and month, and per street block.

Both forecasts are exponentially weighted averages, which Spark computes as plain aggregates. Each
row also has the `actual` count of the forecast year and a `baseline`, the prior year's count, so
that the forecast can be scored; neither the actuals nor any later data leak into the forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from blotter.functions.sql import double, named_exprs
from blotter.operators.ordering import number_rows
from blotter.plans.streets import IS_SHORT
from blotter.plans.victims import dated_victims
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize

# Candidate yearly decay factors. The one that would have best forecast the last known year is
# selected.
DECAY_FACTORS = (0.25, 0.5, 0.7, 0.85, 0.95)
# Pseudocount added to each calendar month to smooth seasonal factors estimated from little data.
SEASON_PRIOR = 5
# The share of all victims that is allocated to blocks by their length rather than their history.
UNEXPLAINED_SHARE = 0.1


def forecast_months(victims: DataFrame, year: int) -> DataFrame:
    """Forecast monthly counts as each agency's deseasonalized level times shared seasonal factors."""
    counts = materialize(
        dated_victims(victims)
        .filter(f"year <= {year}")
        .groupBy(
            "agency_id", *named_exprs(offset=f"(year - {year}) * 12 + month(day) - 1")
        )
        .count()
    )
    history = counts.filter("offset < 0")
    seasonality_expr = f"array({', '.join(map(double, _seasonal_factors(history)))})"
    training_set = history.filter("offset < -12").withColumn(
        "offset", history["offset"] + 12
    )
    back_test_levels = _levels(training_set, seasonality_expr)
    last_year = (
        history.filter("offset >= -12")
        .groupBy("agency_id")
        .agg(*named_exprs(actual="sum(count)"))
    )
    back_test_results = back_test_levels.join(last_year, "agency_id", "left").fillna(0)
    decay = _select_best_decay(back_test_results, "abs(12 * level - actual)")
    levels = _levels(history, seasonality_expr, [decay])
    observed_counts = (
        counts.filter("offset >= -12")
        .groupBy("agency_id", *named_exprs(place="pmod(offset, 12)"))
        .agg(
            *named_exprs(
                actual="sum(IF(offset >= 0, count, 0))",
                baseline="sum(IF(offset < 0, count, 0))",
            )
        )
    )
    return (
        levels.selectExpr("*", f"posexplode({seasonality_expr}) AS (place, season)")
        .join(observed_counts, ["agency_id", "place"], "left")
        .selectExpr(
            "agency_id",
            f"make_date({year}, place + 1, 1) AS month",
            "coalesce(actual, 0) AS actual",
            "level * season AS forecast",
            "coalesce(baseline, 0) AS baseline",
        )
    )


def score_months(forecasts: DataFrame) -> dict:
    """Return the mean absolute error of the forecast and of the prior-year baseline."""
    mae_exprs = named_exprs(
        forecast_mae="avg(abs(forecast - actual))",
        baseline_mae="avg(abs(baseline - actual))",
    )
    return forecasts.agg(*mae_exprs).first().asDict()


def forecast_blocks(
    located_victims: DataFrame, blocks: DataFrame, year: int
) -> DataFrame:
    """Forecast the year's total and allocate it to blocks by their history and length."""
    counts = materialize(
        dated_victims(located_victims)
        .filter(f"segment_id IS NOT NULL AND year <= {year}")
        .groupBy("segment_id", *named_exprs(back=f"{year} - year"))
        .count()
    )
    totals_by_lag = dict(
        counts.filter("back > 0").groupBy("back").sum("count").collect()
    )
    total = _expected_total(totals_by_lag)
    decay = _select_block_decay(counts.filter("back > 0"), totals_by_lag)
    weighted_total = sum(n * decay**lag for lag, n in totals_by_lag.items()) or 1
    histories = counts.groupBy("segment_id").agg(
        *named_exprs(
            history=f"sum(IF(back > 0, count * pow({double(decay)}, back), 0))",
            actual="sum(IF(back = 0, count, 0))",
            baseline="sum(IF(back = 1, count, 0))",
        )
    )
    eligible = blocks.filter(IS_SHORT).selectExpr(
        "segment_id", "ceil(greatest(length_ft, 1)) AS feet"
    )
    share_expr = f"""{double(1 - UNEXPLAINED_SHARE)} * history / {double(weighted_total)}
        + {double(UNEXPLAINED_SHARE)} * feet / all_feet"""
    return (
        eligible.withColumn("all_feet", eligible.selectExpr("sum(feet)").scalar())
        .join(histories, "segment_id", "left")
        .fillna(0)
        .selectExpr(
            "segment_id",
            "actual",
            f"{double(total)} * ({share_expr}) AS forecast",
            "baseline",
        )
    )


def score_blocks(forecasts: DataFrame) -> dict:
    """Return the totals and the victim counts in the top decile of blocks by forecast and baseline."""
    totals = forecasts.agg(
        *named_exprs(blocks="count(*)", actual="sum(actual)", forecast="sum(forecast)")
    )
    metrics = totals.first().asDict()

    def sum_top_decile(rank_column: str) -> int:
        ranked = number_rows(forecasts, [f"{rank_column} DESC", "segment_id"])
        top_decile = ranked.filter(f"position < {metrics['blocks'] // 10}")
        return top_decile.selectExpr("coalesce(sum(actual), 0)").first()[0]

    metrics["top_tenth_by_forecast"], metrics["top_tenth_by_baseline"] = (
        run_concurrently(
            forecasts.sparkSession,
            lambda: sum_top_decile("forecast"),
            lambda: sum_top_decile("baseline"),
        )
    )
    return metrics


def _levels(
    history: DataFrame, seasonality_expr: str, decays: Sequence[float] = DECAY_FACTORS
) -> DataFrame:
    """Compute the deseasonalized monthly `level` for each agency and decay factor (`memory`).

    The level is the weighted victim count divided by the weighted months since the first victim.
    """
    # The weights of one calendar month's occurrences are a geometric series.
    series_sum = "(1 - pow(memory, (place - min(offset)) div 12)) / (1 - memory)"
    exposure = f"""aggregate(sequence(0, 11), 0D,
        (so_far, place) -> so_far + {seasonality_expr}[place] * pow(memory, 1 - place / 12) * {series_sum})"""
    level = f"sum(count * pow(memory, -offset / 12)) / {exposure}"
    return (
        _explode_decay_factors(history, decays)
        .groupBy("agency_id", "memory")
        .agg(*named_exprs(level=level))
    )


def _select_block_decay(history: DataFrame, totals_by_lag: dict[int, int]) -> float:
    """Select the decay factor whose block shares from earlier years best fit the last known year."""
    weighted_terms = [
        f"{n} * pow(memory, {lag})" for lag, n in totals_by_lag.items() if lag > 1
    ]
    share_expr = f"sum(IF(back > 1, count * pow(memory, back), 0)) / ({' + '.join(weighted_terms) or 1})"
    error_expr = (
        f"{totals_by_lag.get(1, 0)} * {share_expr} - sum(IF(back = 1, count, 0))"
    )
    errors = (
        _explode_decay_factors(history, DECAY_FACTORS)
        .groupBy("segment_id", "memory")
        .agg(*named_exprs(miss=error_expr))
    )
    return _select_best_decay(errors, "miss * miss")


def _expected_total(totals_by_lag: dict[int, int]) -> float:
    """Return the weighted mean of yearly totals, using the decay with the lowest back-test error."""
    totals = [
        totals_by_lag.get(lag, 0) for lag in range(1, max(totals_by_lag, default=1) + 1)
    ]

    def weighted_mean(decay: float, start: int = 0) -> float:
        return fmean(totals[start:], [decay**lag for lag in range(len(totals) - start)])

    def back_test_error(decay: float) -> float:
        return sum(
            abs(weighted_mean(decay, lag + 1) - n) for lag, n in enumerate(totals[:-1])
        )

    return weighted_mean(min(DECAY_FACTORS, key=back_test_error))


def _explode_decay_factors(df: DataFrame, decays: Sequence[float]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(double, decays))})) AS memory"
    )


def _select_best_decay(back_test_results: DataFrame, error_expr: str) -> float:
    """Select the decay factor with the lowest total error, preferring the largest factor on ties."""
    errors = dict(
        back_test_results.groupBy("memory")
        .agg(*named_exprs(e=f"round(sum({error_expr}), 6)"))
        .collect()
    )
    return min(reversed(DECAY_FACTORS), key=lambda decay: errors.get(decay, 0))


def _seasonal_factors(history: DataFrame) -> list[float]:
    """Estimate twelve seasonal factors with a mean of one from each month's average victim count."""
    months = history.groupBy(*named_exprs(place="pmod(offset, 12)"))
    rows = months.agg(*named_exprs(victims="sum(count)", first="min(offset)")).collect()
    counts = {row.place: row.victims for row in rows}
    min_offset = min((row.first for row in rows), default=-12)
    monthly_mean = (sum(counts.values()) or 1) / -min_offset
    rates = [
        (counts.get(month, 0) + SEASON_PRIOR)
        / ((month - min_offset) // 12 * monthly_mean + SEASON_PRIOR)
        for month in range(12)
    ]
    return [12 * rate / sum(rates) for rate in rates]
