"""Update the daily homicide history and yearly totals from page snapshots.

Snapshot decisions act as a write-ahead log: they are committed before the resulting history, with
the same version number. A rerun resumes an interrupted update and never applies a snapshot twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from blotter.functions.json import serialize_json
from blotter.functions.sql import named_exprs
from blotter.jobs.outputs import Outputs
from blotter.operators.joins import lookup_join
from blotter.plans.history import (
    FALLING_TOTAL_REASON,
    IS_COMPLETE,
    apply_decisions,
    compact_history,
    validate_candidate_totals,
)
from blotter.plans.pages import (
    FETCH_ORDER,
    candidate_totals,
    parse_stats_pages,
    totals_by_year,
)
from blotter.session import run_concurrently
from blotter.sinks.documents import write_files
from blotter.sources.saved_pages import read_page_index, with_saved_files
from blotter.sources.tables import Sources
from blotter.storage.files import find_files
from blotter.storage.scratch import materialize_if_large, materialize_with_metrics

log = logging.getLogger(__name__)

_YEARLY_FOLDER = "homicide_totals"
_YEARLY_SCHEMA = "map<string, struct<annual:bigint, ytd:bigint>>"


def update_homicide_totals(
    sources: Sources, outputs: Outputs, force: bool = False, whole_history: bool = True
) -> None:
    """Validate and apply snapshots that have no recorded decision.

    `force` accepts decreasing totals, including those rejected since the agency's latest accepted
    snapshot. The first run seeds the history from the `daily_totals` source table. If
    `whole_history` is set, each update writes the full history as a new CSV; otherwise it upserts
    only the changed rows.
    """
    decision_log = outputs.snapshot_decisions
    pages = sources["stats_pages"]
    prior_decisions = decision_log.read_matching(pages.select("agency_id"))

    def prepare_history() -> DataFrame:
        if not outputs.history.exists():
            import_history(sources["daily_totals"], outputs)
        _apply_pending_decisions(outputs, whole_history)
        return read_history(
            outputs, None if whole_history else pages.select("agency_id")
        )

    def read_new_pages() -> tuple[DataFrame, dict]:
        new_pages = pages
        if decision_log.exists():
            processed = (
                _drop_recent_decreases(prior_decisions) if force else prior_decisions
            )
            new_ids = pages.select("snapshot_id").join(
                processed, "snapshot_id", "left_anti"
            )
            new_pages = pages.join(
                materialize_if_large(new_ids), "snapshot_id", "left_semi"
            )
        return materialize_with_metrics(
            parse_stats_pages(new_pages), snapshots="count(*)"
        )

    (parsed_pages, metrics), history = run_concurrently(
        outputs.spark, read_new_pages, prepare_history
    )
    if not metrics["snapshots"]:
        return
    decisions, metrics = materialize_with_metrics(
        validate_candidate_totals(candidate_totals(parsed_pages), history, force),
        offered="count(*)",
        refused="count(refusal)",
    )
    log.info("%(refused)d of %(offered)d new snapshots are refused", metrics)
    _write_yearly_totals(parsed_pages, decisions.unionByName(prior_decisions), outputs)
    decision_log.upsert(decisions, outputs.history.next_version())
    _apply_pending_decisions(outputs, whole_history)


def import_saved_pages(folder: str, outputs: Outputs) -> None:
    """Append the snapshots in `folder` to `saved_pages`, skipping those already imported."""
    table = outputs.saved_pages
    new_pages = read_page_index(outputs.spark, folder).join(
        table.read(), "snapshot_id", "left_anti"
    )
    new_pages, metrics = materialize_with_metrics(new_pages, snapshots="count(*)")
    log.info("%(snapshots)d saved snapshots are new", metrics)
    if metrics["snapshots"]:
        table.append(with_saved_files(new_pages, folder))


def import_history(daily_totals: DataFrame, outputs: Outputs) -> None:
    """Overwrite the history with `daily_totals`, quarantining rows missing a date or total."""
    compacted = compact_history(daily_totals).selectExpr(
        "*", "bigint(NULL) AS snapshot_id"
    )
    outputs.incomplete_history.replace(daily_totals.filter(f"NOT ({IS_COMPLETE})"))
    outputs.history.replace(_to_history_lines(compacted))


def read_history(outputs: Outputs, agencies: DataFrame | None = None) -> DataFrame:
    """Read `agency_id, as_of, total, snapshot_id` rows, optionally filtered to `agencies`."""
    table = outputs.history
    return (
        table.read() if agencies is None else table.read_matching(agencies)
    ).selectExpr(
        "agency_id", "CAST(date AS TIMESTAMP_NTZ) AS as_of", "total", "snapshot_id"
    )


def read_yearly_totals(outputs: Outputs) -> DataFrame:
    """Read the published JSON files as `agency_id, year, annual, ytd` rows."""
    return (
        outputs.spark.read.text(
            find_files(outputs.spark, outputs.folder, _YEARLY_FOLDER)
        )
        .selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS agency_id",
            f"explode(from_json(value, '{_YEARLY_SCHEMA}')) AS (year, totals)",
        )
        .selectExpr("agency_id", "int(year) AS year", "totals.*")
    )


def _drop_recent_decreases(decisions: DataFrame) -> DataFrame:
    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    accepted = decisions.filter("refusal IS NULL").groupBy("agency_id")
    return lookup_join(
        decisions, accepted.agg(*named_exprs(newest=f"max({sort_key})")), ["agency_id"]
    ).filter(f"NOT refusal <=> '{FALLING_TOTAL_REASON}' OR {sort_key} < newest")


def _apply_pending_decisions(outputs: Outputs, whole_history: bool) -> None:
    history = outputs.history
    version = outputs.history.next_version()
    if outputs.snapshot_decisions.next_version() > version:
        decisions = outputs.snapshot_decisions.read_version(version)
        existing = read_history(outputs)
        if whole_history:
            history.replace(_to_history_lines(apply_decisions(existing, decisions)))
        else:
            history.upsert(
                _to_history_lines(apply_decisions(existing.limit(0), decisions))
            )


def _to_history_lines(history: DataFrame) -> DataFrame:
    return history.selectExpr("*", "string(as_of) AS date")


def _write_yearly_totals(
    parsed_pages: DataFrame, decisions: DataFrame, outputs: Outputs
) -> None:
    """Overwrite the file of each agency whose latest accepted snapshot is in `parsed_pages`."""
    latest = (
        decisions.filter("refusal IS NULL")
        .groupBy("agency_id")
        .agg(
            *named_exprs(
                snapshot_id=f"max_by(snapshot_id, struct({', '.join(FETCH_ORDER)}))"
            )
        )
    )
    by_year = "map_from_entries(sort_array(collect_list(struct(year, struct(annual, ytd))), false))"
    files = (
        totals_by_year(parsed_pages.join(latest, "snapshot_id", "left_semi"))
        .groupBy(*named_exprs(name="concat(agency_id, '.json')"))
        .agg(*named_exprs(content=serialize_json(by_year)))
    )
    write_files(files, outputs.path(_YEARLY_FOLDER))
