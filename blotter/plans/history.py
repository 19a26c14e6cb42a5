"""The daily history of each agency's year-to-date homicide total."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.functions.cleaning import month_day_key
from blotter.functions.sql import named_exprs
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import last_per_key, number_rows, with_lag_columns
from blotter.plans.pages import FETCH_ORDER, SNAPSHOT_COLUMNS
from blotter.storage.scratch import materialize, materialize_with_metrics

READING_KEY = ["agency_id", "as_of"]
IS_COMPLETE = "as_of IS NOT NULL AND total IS NOT NULL"
FALLING_TOTAL_REASON = "falling_total"
# Maximum number of snapshots per agency that a single task validates.
CANDIDATES_PER_PASS = 2_000_000

_CANDIDATE_COLUMNS = [*SNAPSHOT_COLUMNS, "as_of", "total"]


def compact_history(daily_totals: DataFrame) -> DataFrame:
    """Return the last-written `total` for each agency and `as_of`, ignoring incomplete rows."""
    return (
        daily_totals.filter(IS_COMPLETE)
        .groupBy(*READING_KEY)
        .agg(*named_exprs(total="max_by(total, line_no)"))
    )


def falling_totals(history: DataFrame) -> DataFrame:
    """Return the readings that are lower than the agency's previous reading in the same year."""
    return with_lag_columns(
        history,
        ["agency_id"],
        ["as_of"],
        previous_as_of="as_of",
        previous_total="total",
    ).filter("total < previous_total AND year(as_of) = year(previous_as_of)")


def headline_totals(history: DataFrame) -> DataFrame:
    """Return each agency's latest and previous readings, and its total at that date a year earlier."""
    latest_as_of = history.groupBy("agency_id").agg(*named_exprs(newest="max(as_of)"))
    earlier_as_of = "IF(as_of < newest, as_of, NULL)"
    year_ago_as_of = f"""IF(year(as_of) = year(newest) - 1
        AND {month_day_key("as_of")} <= {month_day_key("newest")}, as_of, NULL)"""
    return (
        lookup_join(history, latest_as_of, ["agency_id"], "inner")
        .groupBy("agency_id")
        .agg(
            *named_exprs(
                as_of="max(as_of)",
                total="max_by(total, as_of)",
                previous_as_of=f"max({earlier_as_of})",
                previous_total=f"max_by(total, {earlier_as_of})",
                year_ago_total=f"max_by(total, {year_ago_as_of})",
            )
        )
    )


def daily_series(history: DataFrame) -> DataFrame:
    """Return one row per day from each agency's first reading to its last, with the day's `increase`.

    Totals are forward-filled within a year and reset to 0 in the next. The window runs over at most
    one row per day, and each row is then exploded to fill the gap that follows it.
    """
    window = "OVER (PARTITION BY agency_id ORDER BY read_on)"
    return (
        history.groupBy("agency_id", *named_exprs(read_on="date(as_of)"))
        .agg(*named_exprs(reading="max_by(total, as_of)"))
        .selectExpr(
            "*",
            f"coalesce(date_sub(lead(read_on) {window}, 1), read_on) AS until",
            f"IF(year(lag(read_on) {window}) = year(read_on), lag(reading) {window}, 0) AS before",
        )
        .selectExpr("*", "explode(sequence(0, datediff(until, read_on))) AS later")
        .selectExpr(
            "agency_id",
            "date_add(read_on, later) AS day",
            "later = 0 AS observed",
            "IF(year(date_add(read_on, later)) = year(read_on), reading, 0) AS total",
            "IF(later = 0, reading - before, 0) AS increase",
        )
    )


def validate_candidate_totals(
    candidates: DataFrame,
    history: DataFrame,
    force: bool = False,
    offers_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Add `refusal` to each candidate total: null if accepted, otherwise the rejection reason.

    An invalid page is always rejected. Unless `force` is set, so is a total below the agency's
    latest reading with a different `as_of`, if that is in the same year. Each decision depends on
    earlier ones, so an agency's candidates are validated in fetch order, at most `offers_per_pass`
    per pass; only its two latest readings are kept as state.
    """
    invalid = candidates.filter("status != 'ok'").selectExpr(
        *_CANDIDATE_COLUMNS, "status AS refusal"
    )
    valid = candidates.filter("status = 'ok'").select(*_CANDIDATE_COLUMNS)
    if force:
        return invalid.unionByName(valid, allowMissingColumns=True)
    numbered, metrics = materialize_with_metrics(
        number_rows(valid, FETCH_ORDER, within=["agency_id"]),
        last="coalesce(max(position), 0)",
    )
    decisions = []
    for start in range(0, metrics["last"] + 1, offers_per_pass):
        if decisions:
            decisions[-1] = materialize(decisions[-1])
            history = materialize(apply_decisions(history, decisions[-1]))
        history = _latest_two_readings(history)
        batch = numbered.filter(
            f"position BETWEEN {start} AND {start + offers_per_pass - 1}"
        )
        decisions.append(_validate_in_order(batch, history))
    return reduce(DataFrame.unionByName, decisions, invalid)


def apply_decisions(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert the last accepted candidate for each agency and `as_of` into the history."""
    accepted = decisions.filter("refusal IS NULL").select(*_CANDIDATE_COLUMNS)
    combined = history.unionByName(accepted, allowMissingColumns=True)
    return last_per_key(combined, READING_KEY, FETCH_ORDER).select(
        *READING_KEY, "total", "snapshot_id"
    )


def _latest_two_readings(history: DataFrame) -> DataFrame:
    """Return the two latest readings for each agency.

    Spark applies the rank limit map-side, so no task receives an agency's whole history.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY agency_id ORDER BY as_of DESC) AS recency"
    )
    return (
        history.selectExpr(*READING_KEY, "total", rank_expr)
        .filter("recency <= 2")
        .drop("recency")
    )


def _validate_in_order(candidates: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Validate each agency's candidates sequentially by `position`.

    Stored readings have a null position, so they sort first and initialize each agency's state.
    """
    sorted_df = (
        candidates.unionByName(stored_readings, allowMissingColumns=True)
        .selectExpr("*", "year(as_of) AS year", "false AS falls")
        .repartition("agency_id")
        .sortWithinPartitions("agency_id", "position")
    )
    return (
        sorted_df.mapInArrow(_flag_falling_totals, sorted_df.schema)
        .filter("position IS NOT NULL")
        .selectExpr(
            *_CANDIDATE_COLUMNS, f"IF(falls, '{FALLING_TOTAL_REASON}', NULL) AS refusal"
        )
    )


def _flag_falling_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_agency_id, latest_readings = None, []
    for batch in batches:
        names = ("agency_id", "as_of", "year", "total")
        columns = [batch[name].cast(pa.int64()).to_numpy().tolist() for name in names]
        candidate_mask = (
            batch["position"].is_valid().to_numpy(zero_copy_only=False).tolist()
        )
        flags = []
        for agency_id, as_of, year, total, is_candidate in zip(
            *columns, candidate_mask
        ):
            if agency_id != current_agency_id:
                current_agency_id, latest_readings = agency_id, []
            other_readings = [
                reading for reading in latest_readings if reading[0] != as_of
            ]
            _, latest_year, latest_total = (
                other_readings[0] if other_readings else (None, None, None)
            )
            is_falling = is_candidate and latest_year == year and latest_total > total
            if not is_falling:
                latest_readings = sorted(
                    [(as_of, year, total), *other_readings], reverse=True
                )[:2]
            flags.append(is_falling)
        field_idx = batch.schema.get_field_index("falls")
        yield batch.set_column(
            field_idx, batch.schema.field(field_idx), pa.array(flags, pa.bool_())
        )
