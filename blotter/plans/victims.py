"""Victim record cleaning and incident-level aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import cleaning
from blotter.functions.projection import valid_lon_lat_columns
from blotter.functions.sql import named_exprs, text
from blotter.operators.joins import lookup_join
from blotter.operators.layout import evaluate_once
from blotter.schemas import AGE_GROUPS

CLEAN_COLUMNS = (
    "cartodb_id",
    "dc_key",
    "incident_at",
    "date",
    "race",
    "sex",
    "age",
    "age_group",
    "fatal",
)
# Derived columns that can be recomputed, so they need not be carried through a shuffle.
DISPLAY_COLUMNS = ("date", "age_group")
IS_MINOR = f"age_group = {text(AGE_GROUPS[0])}"

_RAW_FIELDS = {"dc_key", "date_", "time_", "race", "latino", "age", "fatal", "geom"}
_UNUSED_FIELDS = {"objectid", "point_x", "point_y"}


def clean_victims(raw_victims: DataFrame) -> DataFrame:
    """Return one cleaned row per raw victim record, with unparseable values set to null.

    The result has `CLEAN_COLUMNS`, `lon` and `lat` (null for invalid coordinates), `has_time`
    (false where the time defaults to midnight) and the passthrough columns of `raw_victims`.
    Spark prunes any columns that are not used downstream.
    """
    passthrough_columns = [
        name for name in raw_victims.columns if name not in _RAW_FIELDS | _UNUSED_FIELDS
    ]
    cleaned = raw_victims.selectExpr(
        *passthrough_columns,
        f"{cleaning.normalize_integer_string('dc_key')} AS dc_key",
        f"{cleaning.parse_incident_time('date_', 'time_')} AS incident_at",
        f"{cleaning.has_time_of_day('time_')} AS has_time",
        f"{cleaning.map_race_group('race', 'latino')} AS race",
        f"{cleaning.parse_finite_double('age')} AS age",
        "fatal <=> 1 AS fatal",
        *valid_lon_lat_columns("geom"),
    )
    return with_display_columns(cleaned)


def with_display_columns(victims: DataFrame) -> DataFrame:
    """Add the `DISPLAY_COLUMNS`, derived from `incident_at` and `age`."""
    return victims.selectExpr(
        "*",
        f"{cleaning.format_published_date('incident_at')} AS date",
        f"{cleaning.age_group('age')} AS age_group",
    )


def filter_non_null(victims: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return evaluate_once(victims, *columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def dated_victims(victims: DataFrame) -> DataFrame:
    """Filter to victims with a non-null `incident_at` and add `year` and `day` columns."""
    return filter_non_null(victims, "incident_at").selectExpr(
        "*", "year(incident_at) AS year", "date(incident_at) AS day"
    )


def incidents(victims: DataFrame) -> DataFrame:
    """Aggregate victim, death and minor counts and first and last timestamps per incident key."""
    return (
        filter_non_null(victims, "dc_key")
        .groupBy("dc_key")
        .agg(
            *named_exprs(
                n_victims="count(*)",
                n_fatal="count_if(fatal)",
                n_minors=f"count_if({IS_MINOR})",
                first_at="min(incident_at)",
                last_at="max(incident_at)",
            )
        )
    )


def find_duplicate_victims(victims: DataFrame) -> DataFrame:
    """Find records that duplicate a lower-id record on incident, time, demographics and outcome."""
    keyed_victims = filter_non_null(victims, "dc_key", "incident_at").selectExpr(
        "cartodb_id", "struct(dc_key, incident_at, race, sex, age, fatal) AS person"
    )
    duplicate_groups = (
        keyed_victims.groupBy("person")
        .agg(*named_exprs(first_id="min(cartodb_id)", group_size="count(*)"))
        .filter("group_size > 1")
    )
    return lookup_join(
        keyed_victims, duplicate_groups, ["person"], "inner", "cartodb_id != first_id"
    ).selectExpr("cartodb_id", "person.dc_key", "first_id", "group_size")
