"""Tests for the daily update job and its CLI."""

from __future__ import annotations

import json

import pytest

from blotter.cli import main
from blotter.jobs import daily
from blotter.jobs.daily import summarize_datasets, run_daily_update
from tests.builders import (
    parse_timestamp,
    make_court_record,
    read_output_files,
    local,
    collect_sorted_rows,
    make_snapshot,
    make_town_sources,
    write_town_sources,
    victim,
)

TABLES = {
    "raw_victims": [victim(1), victim(2, sex=None)],
    "stats_pages": [make_snapshot(1)],
}


def meta(outputs) -> dict:
    return json.loads(local(outputs, "meta.json").read_text())


def test_updates_timestamps_only_for_refreshed_datasets(spark, tmp_path, outputs):
    sources = make_town_sources(spark, tmp_path, **TABLES)
    run_daily_update(
        sources, outputs, parse_timestamp("2021-06-01 11:15"), homicides_only=True
    )
    assert meta(outputs) == {
        "other": "2019-02-02 00:00:00",
        "last_updated_homicides": "2021-06-01 11:15:00",
    }
    assert not outputs.archive.years()

    run_daily_update(
        sources, outputs, parse_timestamp("2021-06-02 11:15"), shootings_only=True
    )
    datasets = collect_sorted_rows(summarize_datasets(outputs))
    assert datasets == [
        ("cumulative_victims", 153, "2021-06-02 11:15:00"),
        ("daily_totals", 1, "2021-06-01 11:15:00"),
        ("data_years", 1, "2021-06-02 11:15:00"),
        ("homicide_totals", 4, "2021-06-01 11:15:00"),
        ("meta", 3, None),
        ("quarantine", 1, "2021-06-02 11:15:00"),
        ("shootings_2020", 1, "2021-06-02 11:15:00"),
    ]

    run_daily_update(
        sources,
        outputs,
        parse_timestamp("2021-06-03"),
        homicides_only=True,
        shootings_only=True,
    )
    expected = [
        (name, row_count, updated_at and "2021-06-03 00:00:00")
        for name, row_count, updated_at in datasets
    ]
    assert collect_sorted_rows(summarize_datasets(outputs)) == expected


def test_failed_step_aborts_remaining_steps(spark, tmp_path, outputs, monkeypatch):
    monkeypatch.setattr(daily, "update_homicide_totals", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_daily_update(make_town_sources(spark, tmp_path, **TABLES), outputs)
    assert not local(outputs).exists()


def test_failed_check_returns_exit_code_one_and_writes_no_metadata(tmp_path, outputs):
    folder_args = [
        "--sources",
        write_town_sources(tmp_path, **TABLES),
        "--output",
        outputs.folder,
    ]
    assert main(["daily-update", "--strict", *folder_args]) == 1
    assert outputs.history.exists()
    assert not local(outputs, "meta.json").exists()


def test_cli_fails_by_default_on_drift_but_not_on_invalid_victims(tmp_path, outputs):
    def run_cli(victims, *options) -> int:
        source_dir = write_town_sources(tmp_path, raw_victims=victims)
        folder_args = ["--sources", source_dir, "--output", outputs.folder]
        return main(["daily-update", "--shootings-only", *options, *folder_args])

    assert run_cli([victim(n, sex="MF?"[n % 3]) for n in range(50)]) == 0
    files_before = read_output_files(outputs)
    assert run_cli([victim(1)]) == 1
    assert read_output_files(outputs) == files_before
    assert run_cli([victim(1)], "--ignore-checks") == 0
    assert outputs.archive.read().count() == 1


def test_daily_update_uses_court_refresh_output(tmp_path, outputs):
    folder_args = [
        "--sources",
        write_town_sources(tmp_path, **TABLES),
        "--output",
        outputs.folder,
    ]
    court_source_dir = write_town_sources(
        tmp_path, court_records=[make_court_record("2000000001")]
    )
    assert main(["daily-update", "--shootings-only", *folder_args]) == 0
    assert collect_sorted_rows(outputs.archive.read(), "has_court_case") == [(False,)]
    assert (
        main(
            [
                "court-refresh",
                "--chunks",
                "2",
                "--sources",
                court_source_dir,
                "--output",
                outputs.folder,
            ]
        )
        == 0
    )
    assert main(["daily-update", "--shootings-only", *folder_args]) == 0
    assert collect_sorted_rows(outputs.archive.read(), "has_court_case") == [(True,)]
