"""Homicide queries: totals parsed from statistics pages and the daily history built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.homicides import (
    import_history,
    read_history,
    read_yearly_totals,
    update_homicide_totals,
)
from blotter.jobs.outputs import Outputs
from blotter.operators.ordering import number_rows
from blotter.plans import history, pages
from blotter.plans.summaries import reconcile_homicides
from blotter.queries.inputs import load_clean_victims
from blotter.sources.html_tables import extract_table_cells
from blotter.sources.tables import Sources, read_table


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table header and body cells from the stored statistics pages."""
    return extract_table_cells(
        read_table(spark, data_dir, "stats_pages"), "snapshot_id"
    )


def page_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's years, as-of time and totals, with arrays as comma-separated strings."""

    def array_join_exprs(*columns: str) -> list[str]:
        return [
            f"array_join(CAST({name} AS array<string>), ',') AS {name}"
            for name in columns
        ]

    return _load_readings(spark, data_dir).selectExpr(
        "snapshot_id",
        *array_join_exprs("years", "ytd_years", "annual_years"),
        "as_of",
        *array_join_exprs("annual_values", "ytd_values"),
    )


def page_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is valid, unparseable, awaiting year rollover or malformed."""
    return _load_readings(spark, data_dir).select("snapshot_id", "agency_id", "status")


def page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual and year-to-date totals from each valid page, by year."""
    totals = pages.totals_by_year(_load_readings(spark, data_dir))
    return totals.selectExpr(
        "snapshot_id", "year", "agency_id", "as_of", "annual", "ytd"
    )


def annual_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's revisions to the annual totals of past years."""
    return pages.annual_revisions(pages.totals_by_year(_load_readings(spark, data_dir)))


def homicide_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fatal shooting victim counts with each agency's official annual homicide total."""
    official_totals = pages.latest_annual_totals(
        pages.totals_by_year(_load_readings(spark, data_dir))
    )
    return reconcile_homicides(load_clean_victims(spark, data_dir), official_totals)


def history_csv_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to CSV, keeping the last-written total per date, and read it back."""
    outputs = Outputs.temporary(spark)
    import_history(read_table(spark, data_dir, "daily_totals"), outputs)
    numbered = number_rows(
        read_history(outputs).drop("snapshot_id"), ["as_of"], ["agency_id"]
    )
    return numbered.selectExpr(
        *history.READING_KEY, "total", "position + 1 AS position"
    )


def history_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the stored history where the year-to-date total decreased."""
    return history.falling_totals(_load_history(spark, data_dir))


def latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's latest total, previous total and total from a year earlier."""
    return history.headline_totals(_load_history(spark, data_dir))


def daily_homicide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's running total as a gap-filled daily series with daily increments."""
    return history.daily_series(_load_history(spark, data_dir))


def homicide_totals_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history after accepting or rejecting each snapshot in order."""
    return read_history(_run_totals_update(spark, data_dir))


def yearly_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each agency's annual and year-to-date totals as JSON and read them back."""
    return read_yearly_totals(_run_totals_update(spark, data_dir))


def refused_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots rejected by the update, with their proposed values and the reason."""
    return (
        _run_totals_update(spark, data_dir)
        .snapshot_decisions.read()
        .filter("refusal IS NOT NULL")
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_stats_pages(read_table(spark, data_dir, "stats_pages"))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.compact_history(read_table(spark, data_dir, "daily_totals"))


def _run_totals_update(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = Outputs.temporary(spark)
    update_homicide_totals(Sources(spark, data_dir), outputs)
    return outputs
