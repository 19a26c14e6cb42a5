"""Daily refresh of the homicide totals, victims and freshness metadata, in that order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from blotter.jobs.freshness import (
    HOMICIDES_KEY,
    META_FILE,
    SHOOTINGS_KEY,
    read_freshness,
    update_freshness,
)
from blotter.jobs.homicides import read_yearly_totals, update_homicide_totals
from blotter.jobs.outputs import Outputs
from blotter.jobs.victims import publish_victims, save_cumulative_victims
from blotter.plans.quality import DataQualityError
from blotter.sources.tables import Sources
from blotter.storage.files import read_json

_RUNS = """run_no int, n_download bigint, drift bigint, failed_checks string, outcome string,
    n_archived bigint, n_quarantined bigint, last_updated string"""


def run_daily_update(
    sources: Sources,
    outputs: Outputs,
    started_at: datetime | None = None,
    *,
    homicides_only: bool = False,
    shootings_only: bool = False,
    ignore_checks: bool = False,
    force: bool = False,
    strict: bool = False,
) -> None:
    """Run the selected refresh steps; setting both or neither `*_only` flag runs all of them.

    A download with null keys or excessive row count drift raises `DataQualityError` unless
    `ignore_checks` is set. Invalid victim records are quarantined, or fail the run if `strict`.

    A failed step aborts the remaining ones, and freshness timestamps are updated only after every
    selected step succeeds. Court flags come from the weekly job's dataset once it exists.
    """
    started_at = started_at or datetime.now()
    refreshed_keys = []
    if homicides_only or not shootings_only:
        update_homicide_totals(sources, outputs, force)
        refreshed_keys.append(HOMICIDES_KEY)
    if shootings_only or not homicides_only:
        if outputs.court_records.exists():
            sources = sources.replacing(court_records=outputs.court_records.read())
        publish_victims(sources, outputs, strict, ignore_checks, guarded=True)
        save_cumulative_victims(sources, outputs)
        refreshed_keys.append(SHOOTINGS_KEY)
    update_freshness(sources, outputs, refreshed_keys, started_at)


def replay_downloads(
    sources: Sources, outputs: Outputs, days: Iterable[tuple[datetime, DataFrame, bool]]
) -> DataFrame:
    """Backfill victims from a backlog of downloads, and return each run's outcome and row counts.

    Each item in `days` holds a start time, the raw victims and whether to skip their checks. A run
    that fails a data quality check does not block later runs.
    """

    def count_stored_rows() -> tuple[int, int]:
        return outputs.archive.count(), outputs.invalid_victims.read().count()

    runs, stored_counts = [], count_stored_rows()
    for run_no, (started_at, raw_df, ignore_checks) in enumerate(days, 1):
        row_count = raw_df.count()
        failed_checks = None
        run_sources = sources.replacing(raw_victims=raw_df)
        drift = row_count - sum(stored_counts) if outputs.archive.exists() else None
        try:
            run_daily_update(
                run_sources,
                outputs,
                started_at,
                shootings_only=True,
                ignore_checks=ignore_checks,
            )
        except DataQualityError as error:
            failed_checks = ",".join(check.name for check in error.failed) or str(error)
        stored_counts = count_stored_rows()
        freshness = read_json(outputs.path(META_FILE), {})
        outcome = "stopped" if failed_checks else "published"
        runs.append(
            (
                run_no,
                row_count,
                drift,
                failed_checks,
                outcome,
                *stored_counts,
                freshness.get(SHOOTINGS_KEY),
            )
        )
    return outputs.spark.createDataFrame(runs, _RUNS)


def summarize_datasets(outputs: Outputs) -> DataFrame:
    """Return the row count and last-updated timestamp of each dataset in the daily refresh."""
    freshness_df = read_freshness(outputs)
    datasets = [
        ("daily_totals", outputs.history.read(), HOMICIDES_KEY),
        ("homicide_totals", read_yearly_totals(outputs), HOMICIDES_KEY),
        ("quarantine", outputs.invalid_victims.read(), SHOOTINGS_KEY),
        ("data_years", outputs.archive.manifest(), SHOOTINGS_KEY),
        ("cumulative_victims", outputs.cumulative_victims.read(), SHOOTINGS_KEY),
    ]
    count_dfs = [
        df.selectExpr(
            f"'{name}' AS dataset", "count(*) AS n_rows", f"'{key}' AS meta_key"
        )
        for name, df, key in datasets
    ]
    yearly_counts_df = outputs.archive.read().groupBy("year").count()
    count_dfs.append(
        yearly_counts_df.selectExpr(
            "concat('shootings_', year)", "count", f"'{SHOOTINGS_KEY}'"
        )
    )
    count_dfs.append(freshness_df.selectExpr("'meta'", "count(*)", "NULL"))
    return (
        reduce(DataFrame.union, count_dfs)
        .join(freshness_df, "meta_key", "left")
        .selectExpr("dataset", "n_rows", "meta_value AS last_updated")
    )
