"""Sessionization of each key's events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.cleaning import hours_between
from blotter.functions.sql import named_exprs
from blotter.operators.joins import lookup_join


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_hours: float
) -> DataFrame:
    """Add `start_at`, the timestamp of the first event in each event's session.

    A gap of more than `gap_hours` starts a new session. No such gap fits within one day, so the
    window runs over daily aggregates rather than events, which limits it to one row per day.
    """
    if gap_hours < 24:
        raise ValueError("The gap must be at least 24 hours.")
    events = events.selectExpr("*", f"date({time_col}) AS _day")
    day_window = f"OVER (PARTITION BY {key} ORDER BY _day)"
    is_same_session = f"{hours_between('previous_at', 'first_at')} <= {gap_hours}"
    session_starts = (
        events.groupBy(key, "_day")
        .agg(*named_exprs(first_at=f"min({time_col})", last_at=f"max({time_col})"))
        .selectExpr("*", f"lag(last_at) {day_window} AS previous_at")
        .selectExpr(
            key,
            "_day",
            f"max(IF({is_same_session}, NULL, first_at)) {day_window} AS start_at",
        )
    )
    return lookup_join(events, session_starts, [key, "_day"], "inner").drop("_day")
