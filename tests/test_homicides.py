"""Tests for parsing statistics pages and maintaining the daily homicide history."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

import pytest

from blotter.cli import main
from blotter.jobs import homicides
from blotter.jobs.homicides import read_history, update_homicide_totals
from blotter.plans import history, pages
from blotter.sinks import saved_pages
from tests.builders import (
    parse_timestamp,
    make_df,
    local,
    make_page_html,
    collect_sorted_rows,
    make_snapshot,
    make_town_sources,
    write_town_sources,
)

HISTORY_SCHEMA = "agency_id bigint, as_of timestamp_ntz, total bigint"
STORED_TOTALS = [
    (1, 1, parse_timestamp("2021-03-01 11:59"), 99),
    (2, 1, parse_timestamp("2021-03-01 11:59"), 38),
    (3, 1, None, 5),
]


def test_parses_totals_from_valid_page(spark):
    page = make_page_html(day="\n mARCH 5 ", ytd=("<b>32</b>", "\n 30&nbsp;"))
    parsed_df = pages.parse_stats_pages(
        make_df(spark, "stats_pages", [make_snapshot(1, html=page)])
    )
    totals_df = pages.totals_by_year(parsed_df)
    assert totals_df.first().as_of == parse_timestamp("2021-03-05 11:59")
    assert collect_sorted_rows(totals_df, "year", "annual", "ytd") == [
        (2018, 180, None),
        (2019, 190, 30),
        (2020, 210, 32),
        (2021, None, 40),
    ]


def test_page_statuses(spark):
    cases = [
        ("ok", {"html": make_page_html(ytd=())}),
        ("unreadable", {"html": None}),
        ("unreadable", {"html": make_page_html(day="February 29")}),
        ("unreadable", {"html": make_page_html(day="Mar 5")}),
        ("unreadable", {"html": make_page_html(annual=("210", " ", "180"))}),
        ("unreadable", {"html": make_page_html(ytd=("-3", "30"))}),
        ("unreadable", {"html": make_page_html().replace("2019", "2019*")}),
        ("unreadable", {"html": make_page_html(year=2**41)}),
        ("unreadable", {"api_json": '{"error": "busy"}'}),
        ("rollover", {"fetched_at": parse_timestamp("2022-01-01")}),
        ("annual_mismatch", {"html": make_page_html(annual=("210", "", "180"))}),
        ("ytd_mismatch", {"html": make_page_html(ytd=("", "30"))}),
        ("ytd_mismatch", {"html": make_page_html().replace("2019", "2020", 1)}),
    ]
    snapshots_df = make_df(
        spark,
        "stats_pages",
        [make_snapshot(n, **case[1]) for n, case in enumerate(cases)],
    )
    statuses = collect_sorted_rows(
        pages.parse_stats_pages(snapshots_df), "snapshot_id", "status"
    )
    assert statuses == [(n, status) for n, (status, _) in enumerate(cases)]


@pytest.mark.parametrize("offers_per_pass", [60, 10_000])
def test_candidate_validation_matches_sequential_processing(spark, offers_per_pass):
    rng = random.Random(8)
    start = parse_timestamp("2020-12-20 11:59")
    stored_totals = {
        (agency, start + timedelta(day)): 5 for agency in (1, 2) for day in (0, 1, 3)
    }
    candidates = [
        (
            n,
            rng.choice([1, 1, 2, 3]),
            start,
            start + timedelta(n // 12 + rng.randint(-2, 1)),
            total,
            "ok",
        )
        for n, total in ((n, n // 12 + rng.randint(0, 7)) for n in range(300))
    ]
    history_df = make_df(
        spark, HISTORY_SCHEMA, [(*key, total) for key, total in stored_totals.items()]
    )
    schema = """snapshot_id bigint, agency_id bigint, fetched_at timestamp_ntz, as_of timestamp_ntz,
        total bigint, status string"""
    decisions_df = history.validate_candidate_totals(
        make_df(spark, schema, candidates), history_df, offers_per_pass=offers_per_pass
    )

    rejected_ids = []
    for snapshot_id, agency, _, as_of, total, _ in candidates:
        latest_other_day = max(
            (
                day
                for stored_agency, day in stored_totals
                if stored_agency == agency and day != as_of
            ),
            default=None,
        )
        if (
            latest_other_day
            and latest_other_day.year == as_of.year
            and stored_totals[agency, latest_other_day] > total
        ):
            rejected_ids.append((snapshot_id,))
        else:
            stored_totals[agency, as_of] = total
    assert 50 < len(rejected_ids) < 250
    assert (
        collect_sorted_rows(decisions_df.filter("refusal IS NOT NULL"), "snapshot_id")
        == rejected_ids
    )
    updated_df = history.apply_decisions(history_df, decisions_df).drop("snapshot_id")
    assert collect_sorted_rows(updated_df) == sorted(
        (*key, total) for key, total in stored_totals.items()
    )


def test_update_publishes_files_and_applies_each_snapshot_once(
    spark, tmp_path, outputs
):
    snapshots = [
        make_snapshot(1, "March 5", 50),
        make_snapshot(2, "March 6", 41),
        make_snapshot(3, "March 5", 40),
    ]
    for _ in range(2):
        update_homicide_totals(
            make_town_sources(
                spark, tmp_path, stats_pages=snapshots, daily_totals=STORED_TOTALS
            ),
            outputs,
        )

    expected = [
        (1, parse_timestamp("2021-03-01 11:59"), 38, None),
        (1, parse_timestamp("2021-03-05 11:59"), 40, 3),
    ]
    assert collect_sorted_rows(read_history(outputs)) == expected
    decisions = collect_sorted_rows(
        outputs.snapshot_decisions.read(), "snapshot_id", "refusal"
    )
    assert decisions == [(1, None), (2, "falling_total"), (3, None)]
    assert collect_sorted_rows(outputs.incomplete_history.read()) == STORED_TOTALS[2:]
    latest_file = max(local(outputs, "homicide_totals_daily").glob("*/*/*.csv"))
    lines = latest_file.read_text().splitlines()
    assert lines[:2] == [
        "agency_id,date,total,snapshot_id",
        "1,2021-03-01 11:59:00,38,",
    ]
    yearly_totals = json.loads(local(outputs, "homicide_totals/1.json").read_text())
    assert yearly_totals["2021"] == {"annual": None, "ytd": 40}
    assert list(yearly_totals) == ["2021", "2020", "2019", "2018"]


def test_force_accepts_decreasing_total_but_rejects_invalid_page(
    spark, tmp_path, outputs
):
    snapshots = [
        make_snapshot(1, "March 5", 3),
        make_snapshot(2, "March 6", 50, fetched_at=parse_timestamp("2022-01-01")),
    ]
    sources = make_town_sources(
        spark, tmp_path, stats_pages=snapshots, daily_totals=STORED_TOTALS
    )
    update_homicide_totals(sources, outputs, force=True)
    assert collect_sorted_rows(read_history(outputs), "total") == [(3,), (38,)]


def test_force_overrides_only_rejections_since_last_accepted_snapshot(
    spark, tmp_path, outputs
):
    snapshots = [
        make_snapshot(1, "March 4", 2),
        make_snapshot(2, "March 5", 50),
        make_snapshot(3, "March 6", 41),
    ]
    sources = make_town_sources(
        spark, tmp_path, stats_pages=snapshots, daily_totals=STORED_TOTALS
    )
    for force in (False, True, True):
        update_homicide_totals(sources, outputs, force)
    assert collect_sorted_rows(read_history(outputs), "snapshot_id", "total") == [
        (None, 38),
        (2, 50),
        (3, 41),
    ]
    decisions = collect_sorted_rows(
        outputs.snapshot_decisions.read(), "snapshot_id", "refusal"
    )
    assert decisions == [(1, "falling_total"), (2, None), (3, None)]
    assert (
        json.loads(local(outputs, "homicide_totals/1.json").read_text())["2021"]["ytd"]
        == 41
    )


def test_page_import_is_idempotent_and_preserves_content(tmp_path, outputs):
    page = make_page_html() + "\r\n é "
    index_lines = ["snapshot_id,agency_id,fetched_at"]
    index_lines += [
        f"{snapshot_id},1,2021-03-14 02:30:00" for snapshot_id in (1, 2, 3, 3)
    ]
    files = {
        "index/a.csv": "\n".join(index_lines),
        "pages/1.html": page,
        "pages/2.html": "",
    }
    for name, content in (files | {"pages/1.json": '{"total": 40}'}).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    folder_args = [
        "--sources",
        write_town_sources(tmp_path),
        "--output",
        outputs.folder,
    ]
    for _ in range(2):
        main(["import-pages", str(tmp_path), *folder_args])
    payloads = [(page, '{"total": 40}'), ("", None), (None, None)]
    expected = [
        (n, 1, parse_timestamp("2021-03-14 02:30"), *payload)
        for n, payload in enumerate(payloads, 1)
    ]
    assert collect_sorted_rows(outputs.saved_pages.read()) == expected
    assert collect_sorted_rows(read_history(outputs)) == [
        (1, parse_timestamp("2021-03-05 11:59"), 40, 1)
    ]


def test_saved_pages_are_sharded_into_subfolders_and_round_trip(
    spark, tmp_path, outputs
):
    snapshots_df = spark.range(0, 2500, 1, 1).selectExpr(
        "id AS snapshot_id",
        "1L AS agency_id",
        "TIMESTAMP_NTZ '2021-03-14 02:30:00' AS fetched_at",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE id || '\r\n é ' END AS html",
        "IF(id = 0, NULL, '{') AS api_json",
    )
    folder = tmp_path / "saved pages"
    saved_pages.save_pages(snapshots_df, str(folder))
    file_counts = [
        len(list(subfolder.iterdir())) for subfolder in (folder / "pages").iterdir()
    ]
    assert sum(file_counts) == 2 * 2499
    assert max(file_counts) <= 2 * saved_pages.SNAPSHOTS_PER_SUBFOLDER
    homicides.import_saved_pages(str(folder), outputs)
    assert collect_sorted_rows(outputs.saved_pages.read()) == collect_sorted_rows(
        snapshots_df
    )


def test_rerun_recovers_from_failure_before_history_write(
    spark, tmp_path, outputs, monkeypatch
):
    update_homicide_totals(
        make_town_sources(spark, tmp_path, daily_totals=STORED_TOTALS), outputs
    )
    sources = make_town_sources(spark, tmp_path, stats_pages=[make_snapshot(1)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(homicides, "apply_decisions", lambda *_: 1 / 0)
        update_homicide_totals(sources, outputs)
    assert collect_sorted_rows(read_history(outputs), "total") == [(38,)]
    update_homicide_totals(sources, outputs)
    assert collect_sorted_rows(read_history(outputs), "total") == [(38,), (40,)]
    assert outputs.snapshot_decisions.read().count() == 1


def test_daily_series_resets_at_year_boundary(spark):
    readings = [
        ("2020-12-29 08:00", 1),
        ("2020-12-29 11:59", 9),
        ("2020-12-31", 8),
        ("2021-01-02", 2),
    ]
    series_df = history.daily_series(
        make_df(
            spark,
            HISTORY_SCHEMA,
            [(1, parse_timestamp(time), n) for time, n in readings],
        )
    )
    assert collect_sorted_rows(series_df.drop("agency_id")) == [
        (date(2020, 12, 29), True, 9, 9),
        (date(2020, 12, 30), False, 9, 0),
        (date(2020, 12, 31), True, 8, -1),
        (date(2021, 1, 1), False, 0, 0),
        (date(2021, 1, 2), True, 2, 2),
    ]
