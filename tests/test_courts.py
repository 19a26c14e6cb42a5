"""Tests for the weekly court refresh, chunk finalization and the docket table."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from blotter.cli import main
from blotter.jobs.courts import (
    finalize_court_chunks,
    merge_court_load,
    refresh_court_records,
    get_run_folder,
)
from blotter.plans.victims import clean_victims
from blotter.schemas import CLEAN_PROPERTIES
from tests.builders import (
    parse_timestamp,
    make_court_record,
    make_df,
    local,
    collect_sorted_rows,
    victim,
)


@pytest.fixture
def archived(spark, outputs):
    """Return outputs whose archive holds incidents 1 to 5; incident 1 has two victims."""
    victims = [*map(victim, range(1, 6)), victim(6, dc_key="202000000001")]
    archive = replace(outputs.archive, properties=CLEAN_PROPERTIES)
    archive.write(clean_victims(make_df(spark, "raw_victims", victims)))
    return outputs


def portal(spark, docket_number: str):
    dc_numbers = [
        "2000000001",
        "2000000001",
        "2000000004",
        "2000000005 ",
        "2000000009",
        None,
    ]
    return make_df(
        spark,
        "court_records",
        [make_court_record(number, docket_number) for number in dc_numbers],
    )


def test_resumed_run_processes_only_incomplete_chunks(spark, archived):
    refresh_court_records(
        portal(spark, "before"), archived, "week 1", chunks=2, only_chunk=0
    )
    assert not archived.court_records.exists()
    refresh_court_records(portal(spark, "after"), archived, "week 1", chunks=2)
    expected = [(0, "before"), (0, "before"), (1, "after")]
    assert (
        collect_sorted_rows(archived.court_records.read(), "chunk", "docket_number")
        == expected
    )

    refresh_court_records(portal(spark, "next"), archived, "week 2", chunks=7)
    expected = [(0, "next"), (0, "next"), (3, "next")]
    assert (
        collect_sorted_rows(archived.court_records.read(), "chunk", "docket_number")
        == expected
    )


def test_dry_run_and_sample_do_not_write_court_dataset(spark, archived):
    assert (
        refresh_court_records(
            portal(spark, "a"), archived, "trial", dry_run=True
        ).count()
        == 3
    )
    assert [path.name for path in local(archived).iterdir()] == ["victims"]
    all_records_df = make_df(
        spark,
        "court_records",
        [make_court_record(f"200000000{n}") for n in range(1, 6)],
    )
    assert (
        refresh_court_records(
            all_records_df, archived, "trial", chunks=1, sample=2
        ).count()
        == 2
    )
    assert not archived.court_records.exists()
    with pytest.raises(ValueError, match="from 0 to 9"):
        refresh_court_records(all_records_df, archived, "trial", only_chunk=10)


def test_refresh_without_published_victims_raises_and_writes_nothing(spark, outputs):
    with pytest.raises(FileNotFoundError, match="No victims"):
        refresh_court_records(portal(spark, "a"), outputs, "week 1")
    assert not local(outputs).exists()


def test_finalize_preserves_text_and_overwrites_dataset(tmp_path, outputs):
    with pytest.raises(FileNotFoundError):
        finalize_court_chunks(str(tmp_path), outputs)
    record = {"dc_number": "007 ", "case_notes": 'a "b"\n é', "case_status": ""}
    record["fetched_at"] = "2024-03-10T02:30:00.000001"
    (tmp_path / "0.json").write_text(json.dumps([record, record], indent=2))
    (tmp_path / "1.json").write_text("[]")
    expected = [
        (
            "007 ",
            None,
            "",
            None,
            record["case_notes"],
            parse_timestamp(record["fetched_at"]),
        )
    ] * 2

    assert (
        collect_sorted_rows(finalize_court_chunks(str(tmp_path), outputs, dry_run=True))
        == expected
    )
    assert not local(outputs).exists()
    for _ in range(2):
        assert (
            collect_sorted_rows(finalize_court_chunks(str(tmp_path), outputs))
            == expected
        )


def test_docket_merge_is_independent_of_load_order(spark, outputs):
    early_load = [
        make_court_record("1", fetched_at=parse_timestamp("2020-01-01")),
        make_court_record(None),
    ]
    late_load = [
        make_court_record("1", case_status=status, filing_date=None)
        for status in (None, "Closed")
    ]
    for load in [late_load, early_load, early_load[::-1], late_load]:
        merge_court_load(make_df(spark, "court_records", load), outputs)
    expected = [
        (
            "1",
            "D-1",
            "Closed",
            None,
            None,
            parse_timestamp("2020-01-01"),
            parse_timestamp("2020-07-05"),
        )
    ]
    assert collect_sorted_rows(outputs.dockets.read()) == expected
    assert outputs.keyless_court_records.read().count() == 1
    assert outputs.dockets.next_version() == 2


def test_corrupt_archive_leaves_court_dataset_unchanged(spark, archived):
    refresh_court_records(portal(spark, "kept"), archived, "week 1", chunks=1)
    # Deliberately truncate the 2020 file to simulate a corrupt archive.
    year_file = local(archived, "victims/shootings_2020.json")
    year_file.write_text("".join(year_file.read_text().splitlines(keepends=True)[:3]))
    with pytest.raises(Exception, match="shootings_2020"):
        refresh_court_records(portal(spark, "lost"), archived, "week 2", chunks=1)
    assert (
        collect_sorted_rows(archived.court_records.read(), "docket_number")
        == [("kept",)] * 3
    )


def test_single_chunk_runs_preserve_undeclared_fields_in_final_dataset(
    tmp_path, archived
):
    source_records = [
        {
            "dc_number": "2000000001",
            "bail": {"set": 1.5, "paid": None},
            "charges": [1, "a"],
        },
        {"dc_number": "2000000004", "case_status": None},
    ]
    (tmp_path / "portal.json").write_text(json.dumps(source_records, indent=1))
    source_args = ["--sources", str(tmp_path)]
    output_args = ["--output", archived.folder]
    refresh_args = [
        "court-refresh",
        "--run",
        "w",
        "--chunks",
        "2",
        "--no-combine",
        *source_args,
        *output_args,
    ]
    finalize_args = ["court-finalize", get_run_folder(archived, "w", 2), *output_args]
    main(["import", "court_records", str(tmp_path / "portal.json"), *source_args])
    main([*refresh_args, "--chunk", "1"])
    with pytest.raises(FileNotFoundError, match=r"chunks \[0\]"):
        main(finalize_args)
    main([*refresh_args, "--chunk", "0"])
    assert not archived.court_records.exists()
    main(finalize_args)
    added_fields = [
        {"dc_key": f"20{record['dc_number']}", "chunk": n}
        for n, record in enumerate(source_records)
    ]
    stored_records = [
        json.loads(line)
        for (line,) in collect_sorted_rows(archived.court_record_lines.read())
    ]
    assert stored_records == [
        fields | record for fields, record in zip(added_fields, source_records)
    ]
