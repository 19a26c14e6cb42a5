"""Linking incidents to court cases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.cleaning import (
    parse_filing_date,
    to_incident_key,
    is_court_number,
)
from blotter.functions.sql import named_exprs
from blotter.operators.components import group_by_shared_values
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import (
    assign_balanced_chunks,
    first_per_key,
    sample_exactly,
)

# The weekly lookup is divided among this many workers.
CHUNKS = 10

DOCKET = ["dc_number", "docket_number"]
HAS_DOCKET_KEY = "dc_number IS NOT NULL AND docket_number IS NOT NULL"

_DC_KEY = f"{to_incident_key('dc_number')} AS dc_key"


def known_cases(records: DataFrame) -> DataFrame:
    """Return each incident key that has a court record, with its earliest fetch time."""
    return (
        records.filter("dc_number IS NOT NULL")
        .selectExpr(_DC_KEY, "fetched_at")
        .groupBy("dc_key")
        .agg(*named_exprs(first_fetched="min(fetched_at)"))
    )


def flag_court_cases(df: DataFrame, records: DataFrame) -> DataFrame:
    """Add a non-null `has_court_case` flag by joining on `dc_key`, preserving the row count."""
    return flag_cases(df, known_cases(records))


def flag_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Add the same flag as `flag_court_cases`, using precomputed `known_cases`."""
    case_lookup = cases.selectExpr("dc_key", "true AS _found")
    return lookup_join(df, case_lookup, ["dc_key"]).selectExpr(
        *df.columns, "_found IS NOT NULL AS has_court_case"
    )


def chunk_incidents(
    victims: DataFrame,
    n_chunks: int = CHUNKS,
    sample_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each incident's first victim in archive order, with its `position` and `chunk`.

    Archive order is by `year` and then by `place`, which is the victim's rank within the year or
    an equivalent sort key. If `sample_size` is set, that many incidents are sampled first.
    """
    incidents = first_per_key(victims, ["dc_key"], ["year", "place"])
    if sample_size is not None:
        incidents = sample_exactly(incidents, "dc_key", sample_size, seed)
    return assign_balanced_chunks(incidents, ["year", "place"], n_chunks).drop(
        "year", "place"
    )


def with_archive_order(victims: DataFrame) -> DataFrame:
    """Add the archive sort keys `year` and `place` (newest first) to cleaned victims."""
    descending_time = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - incident_at"
    return victims.selectExpr(
        "*",
        "year(incident_at) AS year",
        f"struct({descending_time} AS age, cartodb_id) AS place",
    )


def records_for_incidents(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Join the distinct `incidents` to all their court records, including duplicate records."""
    keyed_records = records.selectExpr(_DC_KEY, "*")
    matched = lookup_join(keyed_records, incidents, ["dc_key"], "inner")
    return matched.selectExpr(*incidents.columns, *records.columns)


def summarize_cases(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Add each incident's record count, docket count and days until its first filing."""
    cases = (
        records.filter("dc_number IS NOT NULL")
        .selectExpr(
            _DC_KEY, "docket_number", f"{parse_filing_date('filing_date')} AS filed"
        )
        .groupBy("dc_key")
        .agg(
            *named_exprs(
                n_records="count(*)",
                n_dockets="count(DISTINCT docket_number)",
                first_filed="min(filed)",
            )
        )
    )
    return (
        incidents.join(cases, "dc_key", "left")
        .fillna(0, ["n_records", "n_dockets"])
        .selectExpr("*", "datediff(first_filed, date(first_at)) AS days_to_case")
    )


def case_cohorts(summaries: DataFrame) -> DataFrame:
    """Compute the court case rate and time to filing for each year's fatal and non-fatal incidents.

    The exact median comes from a histogram of days, whose size is bounded by the date range.
    """
    return (
        summaries.filter("first_at IS NOT NULL")
        .groupBy(
            *named_exprs(
                year="year(first_at)",
                fatal="n_fatal > 0",
                days="IF(days_to_case >= 0, days_to_case, NULL)",
            )
        )
        .agg(*named_exprs(n="count(*)", with_case="count_if(n_records > 0)"))
        .groupBy("year", "fatal")
        .agg(
            *named_exprs(
                n_incidents="sum(n)",
                n_with_case="sum(with_case)",
                within_30="sum(IF(days <= 30, n, 0))",
                within_365="sum(IF(days <= 365, n, 0))",
                median_days="percentile(days, 0.5, n)",
                case_rate="sum(with_case) / sum(n)",
            )
        )
    )


def unmatched_incident_numbers(records: DataFrame, victims: DataFrame) -> DataFrame:
    """Return the court incident numbers that match no victim, flagging malformed ones."""
    return (
        records.filter("dc_number IS NOT NULL")
        .groupBy("dc_number")
        .agg(*named_exprs(n_records="count(*)", last_fetched="max(fetched_at)"))
        .selectExpr("*", _DC_KEY)
        .join(victims.select("dc_key").distinct(), "dc_key", "left_anti")
        .selectExpr(
            "dc_number",
            f"IF({is_court_number('dc_number')}, 'no_victim', 'malformed') AS reason",
            "n_records",
            "last_fetched",
        )
    )


def incident_groups(records: DataFrame) -> DataFrame:
    """Group incidents into connected components linked by shared dockets."""
    incident_dockets = records.filter(is_court_number("dc_number")).selectExpr(
        f"try_cast({to_incident_key('dc_number')} AS BIGINT) AS incident",
        "nullif(docket_number, '') AS docket",
    )
    return group_by_shared_values(incident_dockets, "incident", ["docket"]).selectExpr(
        "string(incident) AS dc_key", "string(group_id) AS group_key", "group_size"
    )


def as_docket_states(records: DataFrame) -> DataFrame:
    """Convert each court record with a docket key to the docket's state at fetch time."""
    return records.filter(HAS_DOCKET_KEY).selectExpr(
        "* EXCEPT (fetched_at)", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )


def merge_docket_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each incident and docket.

    Ties are broken by the greatest text, so the merge is commutative, associative and idempotent.
    """
    latest_expr = "max(struct(last_seen, case_status, filing_date, case_notes))"
    return (
        states.groupBy(*DOCKET)
        .agg(*named_exprs(latest=latest_expr, first_seen="min(first_seen)"))
        .selectExpr(
            *DOCKET, "latest.* EXCEPT (last_seen)", "first_seen", "latest.last_seen"
        )
    )
