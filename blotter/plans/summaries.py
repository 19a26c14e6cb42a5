"""Victim counts by time, area and demographic profile, for the dashboard's charts and filters.

Rows are aggregated before any window function is applied, so windows run over daily, monthly or
yearly counts rather than individual victims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.cleaning import hours_between, month_day_key
from blotter.functions.sql import named_exprs, is_in, text
from blotter.operators.joins import lookup_join
from blotter.plans.courts import flag_court_cases
from blotter.plans.victims import dated_victims
from blotter.schemas import LAYERS, SEXES
from blotter.storage.scratch import materialize

# A victim record loaded more than a week after the shooting counts as a late report.
LATE_HOURS = 168

COUNTS = {"n_victims": "count(*)", "n_fatal": "count_if(fatal)"}
LAG_HOURS = hours_between("incident_at", "loaded_at")


def cumulative_daily(victims: DataFrame) -> DataFrame:
    """Compute daily running totals per year, from January 1 to the year's last incident date."""
    daily_window = "OVER (PARTITION BY year(last_day) ORDER BY last_day)"
    return (
        dated_victims(victims)
        .groupBy(*named_exprs(last_day="day"))
        .agg(*named_exprs(**COUNTS))
        .selectExpr(
            "*",
            f"coalesce(datediff(last_day, lag(last_day) {daily_window}), dayofyear(last_day)) AS days",
            f"sum(n_victims) {daily_window} AS victims",
            f"sum(n_fatal) {daily_window} AS deaths",
        )
        .selectExpr("*", "explode(sequence(0, days - 1)) AS earlier")
        .selectExpr(
            "date_sub(last_day, earlier) AS day",
            "IF(earlier = 0, n_victims, 0) AS n_victims",
            "victims - IF(earlier = 0, 0, n_victims) AS cumulative_victims",
            "deaths - IF(earlier = 0, 0, n_fatal) AS cumulative_fatal",
        )
    )


def daily_counts(victims: DataFrame) -> DataFrame:
    """Count victims, deaths and late reports per agency and day. Supports streaming input."""
    late_count_expr = f"count_if({LAG_HOURS} > {LATE_HOURS})"
    return (
        dated_victims(victims)
        .groupBy("agency_id", "day")
        .agg(*named_exprs(**COUNTS, n_late=late_count_expr))
    )


def weekday_hours(victims: DataFrame) -> DataFrame:
    """Count victims per agency for all 168 hours of the week, excluding imputed midnight times.

    Each agency's hourly counts (at most 168) are collected into one map, then expanded with zeros
    for the missing hours.
    """
    return (
        dated_victims(victims)
        .filter("has_time")
        .groupBy(
            "agency_id",
            *named_exprs(slot="weekday(incident_at) * 24 + hour(incident_at)"),
        )
        .agg(*named_exprs(**COUNTS))
        .groupBy("agency_id")
        .agg(
            *named_exprs(
                week="map_from_entries(collect_list(struct(slot, struct(n_victims, n_fatal))))",
                total="sum(n_victims)",
            )
        )
        .selectExpr("*", "explode(sequence(0, 7 * 24 - 1)) AS slot")
        .selectExpr("*", "try_element_at(week, slot) AS counts")
        .selectExpr(
            "agency_id",
            "int(slot div 24) + 1 AS weekday",
            "pmod(slot, 24) AS hour",
            "coalesce(counts.n_victims, 0) AS n_victims",
            "coalesce(counts.n_fatal, 0) AS n_fatal",
            "coalesce(counts.n_victims, 0) / total AS share",
        )
    )


def year_to_date(victims: DataFrame) -> DataFrame:
    """Compare each agency's victim counts year over year, up to the latest load's month and day."""
    cutoff = victims.selectExpr(month_day_key("max(loaded_at)")).scalar()
    prior_year_window = """OVER (PARTITION BY agency_id ORDER BY year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        dated_victims(victims)
        .withColumn("so_far", F.expr(month_day_key("day")) <= cutoff)
        .groupBy("agency_id", "year")
        .agg(*named_exprs(annual="count(*)", ytd="count_if(so_far)"))
        .selectExpr("*", f"coalesce(sum(ytd) {prior_year_window}, 0) AS prior_ytd")
        .selectExpr("*", "try_divide(ytd - prior_ytd, prior_ytd) AS ytd_change")
    )


def area_years(enriched_victims: DataFrame, court_records: DataFrame) -> DataFrame:
    """Count victims, deaths, court cases and incidents per layer, label and year.

    Victims of one incident nearly always share all seven labels, so they are pre-aggregated.
    Incidents that reduce to one row can be summed; only the few that span a boundary carry their
    key through the seven-layer unpivot for a distinct count.
    """
    stack_args = ", ".join(f"{text(layer)}, {layer}" for layer in LAYERS)
    return (
        _preaggregate_incidents(
            dated_victims(enriched_victims), ["year", *LAYERS], court_records
        )
        .selectExpr("*", f"stack({len(LAYERS)}, {stack_args}) AS (layer, label)")
        .filter("label IS NOT NULL")
        .groupBy("layer", "label", "year")
        .agg(*named_exprs(**_ROLLUP_AGGREGATES))
    )


def profile_cube(victims: DataFrame, court_records: DataFrame) -> DataFrame:
    """Build a cube of counts by year, race, sex and age group, with subtotals labelled `ALL`."""
    dimensions = ["year", "race", "sex", "age_group"]
    profiles = victims.selectExpr(
        "coalesce(string(year(incident_at)), 'Unknown') AS year",
        "race",
        f"IF({is_in('sex', SEXES)}, sex, 'Unknown') AS sex",
        "age_group",
        "dc_key",
        "fatal",
    )
    return (
        _preaggregate_incidents(profiles, dimensions, court_records)
        .cube(*dimensions)
        .agg(*named_exprs(**_ROLLUP_AGGREGATES))
        .fillna("ALL", dimensions)
    )


def monthly_trend(enriched_victims: DataFrame, area_column: str) -> DataFrame:
    """Compute rolling 12-month victim counts per area, from its first to last incident month."""
    monthly_window = f"PARTITION BY {area_column} ORDER BY month"
    gap_months_expr = f"coalesce(int(months_between(lead(month) OVER ({monthly_window}), month)) - 1, 0)"
    return (
        dated_victims(enriched_victims)
        .filter(f"{area_column} IS NOT NULL")
        .groupBy(area_column, *named_exprs(month="trunc(day, 'month')"))
        .count()
        .selectExpr("*", f"{gap_months_expr} AS empty_months")
        .selectExpr("*", "explode(sequence(0, empty_months)) AS later")
        .selectExpr(
            area_column,
            "add_months(month, later) AS month",
            "IF(later = 0, count, 0) AS n_victims",
        )
        .selectExpr(
            "*",
            f"sum(n_victims) OVER ({monthly_window} ROWS 11 PRECEDING) AS trailing_12",
            f"""coalesce(sum(n_victims) OVER (
                {monthly_window} ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), 0) AS previous_12""",
        )
    )


def reconcile_homicides(victims: DataFrame, annual_totals: DataFrame) -> DataFrame:
    """Compute fatal shooting victims as a share of official `homicides` per agency and year."""
    fatal_counts = (
        dated_victims(victims).filter("fatal").groupBy("agency_id", "year").count()
    )
    return annual_totals.join(fatal_counts, ["agency_id", "year"], "full").selectExpr(
        "agency_id",
        "year",
        "homicides",
        "coalesce(count, 0) AS n_fatal",
        "try_divide(coalesce(count, 0), homicides) AS share",
    )


_ROLLUP_AGGREGATES = {
    "n_victims": "sum(n_victims)",
    "n_fatal": "sum(n_fatal)",
    "n_with_case": "sum(n_with_case)",
    "n_incidents": "sum(whole_incidents) + count(DISTINCT split_incident)",
}


def _preaggregate_incidents(
    victims: DataFrame, dimensions: list[str], court_records: DataFrame
) -> DataFrame:
    """Pre-aggregate counts by `dimensions` for a later rollup with `_ROLLUP_AGGREGATES`.

    Counts of single-group incidents are additive; incidents that span groups keep their key for
    a distinct count.
    """
    partial_counts = materialize(
        victims.groupBy(*dimensions, "dc_key").agg(*named_exprs(**COUNTS))
    )
    incident_stats = flag_court_cases(
        partial_counts.groupBy("dc_key").agg(*named_exprs(n_parts="count(*)")),
        court_records,
    )
    return (
        lookup_join(partial_counts, incident_stats, ["dc_key"])
        .groupBy(
            *dimensions, *named_exprs(split_incident="IF(n_parts > 1, dc_key, NULL)")
        )
        .agg(
            *named_exprs(
                n_victims="sum(n_victims)",
                n_fatal="sum(n_fatal)",
                n_with_case="sum(IF(has_court_case, n_victims, 0))",
                whole_incidents="count_if(n_parts = 1)",
            )
        )
    )
