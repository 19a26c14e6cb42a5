"""Tests for streaming jobs with late data and failures between a batch's write and its commit."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from blotter.jobs.homicides import read_history
from blotter.plans.locations import Gazetteer
from blotter.storage.buckets import DEFAULT_BUCKETS, bucket_expr
from blotter.storage.versioned import VersionedTable
from blotter.streaming.courts import stream_court_flags, stream_lookup_queue
from blotter.streaming.homicides import stream_homicide_totals
from blotter.streaming.victims import (
    stream_block_bursts,
    stream_daily_counts,
    stream_enriched_victims,
)
from tests.builders import (
    LAT,
    LON,
    parse_timestamp,
    make_court_record,
    make_df,
    append_source_file,
    local,
    collect_sorted_rows,
    make_snapshot,
    make_town_sources,
    victim,
)


def corrupt_files(paths) -> None:
    """Deliberately corrupt the given files so that the test fails if they are read."""
    assert [path.write_bytes(b"spoilt") for path in paths]


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Return a helper that makes a job fail right after its first write, then restarts it."""
    original_write = VersionedTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("stopped for the test")

    def run_with_restart(job, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "_write", write_and_fail)
            job(*args)
        job(*args)

    return run_with_restart


@pytest.fixture
def arrive(tmp_path):
    return lambda *rows, table="raw_victims": append_source_file(
        tmp_path / "inbox" / table, table, rows
    )


def test_each_victim_is_appended_exactly_once(
    spark, tmp_path, outputs, arrive, stop_and_resume
):
    gazetteer = Gazetteer(make_town_sources(spark, tmp_path))
    stop_and_resume(
        stream_enriched_victims,
        arrive(victim(1), victim(2, sex="?")),
        gazetteer,
        outputs,
    )
    stream_enriched_victims(
        arrive(victim(3, date_="2015-01-01", geom=None)), gazetteer, outputs
    )
    stored_rows = collect_sorted_rows(
        outputs.streamed_victims.read(), "cartodb_id", "year", "street_name"
    )
    assert stored_rows == [(1, 2020, "MAIN ST"), (3, 2015, None)]
    assert collect_sorted_rows(
        outputs.invalid_streamed_victims.read(), "cartodb_id"
    ) == [(2,)]
    assert len(list(local(outputs, "live/victims").glob("*/year=2015"))) == 1


def test_static_tables_are_prepared_once_for_all_batches(
    spark, tmp_path, outputs, arrive, monkeypatch
):
    sources = make_town_sources(
        spark, tmp_path, court_records=[make_court_record("2077777777")]
    )
    gazetteer = Gazetteer(sources)
    off_street_point = (LON + 0.009, LAT + 0.009)
    stream_enriched_victims(
        arrive(victim(1, geom=off_street_point)), gazetteer, outputs
    )
    corrupt_files(
        [Path(urlsplit(uri).path) for uri in sources["court_records"].inputFiles()]
    )
    monkeypatch.setattr("blotter.operators.proximity._squares", lambda *_: 1 / 0)
    late_victim = victim(2, dc_key="202077777777", geom=off_street_point)
    stream_enriched_victims(arrive(late_victim), gazetteer, outputs)
    stored_rows = collect_sorted_rows(
        outputs.streamed_victims.read(), "cartodb_id", "has_court_case", "street_name"
    )
    assert stored_rows == [(1, False, "MAIN ST"), (2, True, "MAIN ST")]


def test_late_records_are_counted_by_event_date(outputs, arrive, stop_and_resume):
    stream_daily_counts(arrive(victim(1), victim(2, date_="2099-01-01")), outputs)
    late_victims = [
        victim(3, fatal=1, loaded_at=parse_timestamp("2021-01-01")),
        victim(4, loaded_at=parse_timestamp("2020-06-08 12:00")),
    ]
    stop_and_resume(stream_daily_counts, arrive(*late_victims), outputs)
    expected = [(1, date(2020, 6, 1), 3, 1, 1), (1, date(2099, 1, 1), 1, 0, 0)]
    assert collect_sorted_rows(outputs.daily_counts.read()) == expected


def test_late_record_merges_two_bursts(
    spark, tmp_path, outputs, arrive, stop_and_resume
):
    gazetteer = Gazetteer(make_town_sources(spark, tmp_path))
    stream_block_bursts(
        arrive(*(victim(day, date_=f"2020-06-{day}") for day in (10, 11, 25, 26))),
        gazetteer,
        outputs,
    )
    assert collect_sorted_rows(outputs.block_bursts.read(), "n_incidents") == [
        (2,),
        (2,),
    ]
    stop_and_resume(
        stream_block_bursts,
        arrive(victim(18, date_="2020-06-18", dc_key=None)),
        gazetteer,
        outputs,
    )
    expected = [
        (
            0,
            parse_timestamp("2020-06-10 12:00"),
            parse_timestamp("2020-06-26 12:00"),
            5,
            4,
        )
    ]
    assert collect_sorted_rows(outputs.block_bursts.read()) == expected


def test_new_shooting_rewrites_only_affected_bursts(spark, tmp_path, outputs, arrive):
    gazetteer = Gazetteer(make_town_sources(spark, tmp_path))
    days = [
        "2016-01-01",
        "2016-01-02",
        "2019-12-24",
        "2019-12-31",
        "2020-03-01",
        "2020-03-02",
    ]
    input_dir = arrive(*(victim(n, date_=day) for n, day in enumerate(days)))
    stream_block_bursts(input_dir, gazetteer, outputs)
    corrupt_files(local(outputs, "live/block_events").glob("*/year=2016/*/*.parquet"))
    stream_block_bursts(arrive(victim(9, date_="2020-01-07")), gazetteer, outputs)
    extended_burst = (
        0,
        parse_timestamp("2019-12-24 12:00"),
        parse_timestamp("2020-01-07 12:00"),
        3,
        3,
    )
    assert collect_sorted_rows(outputs.block_bursts.read_version(1).dropna()) == [
        extended_burst
    ]
    assert collect_sorted_rows(outputs.block_bursts.read(), "n_victims") == [
        (2,),
        (2,),
        (3,),
    ]


def test_single_row_batch_reads_only_matching_bucket(spark, outputs, arrive):
    stream_lookup_queue(arrive(*map(victim, range(100))), outputs)
    target_bucket = spark.sql(
        f"SELECT {bucket_expr(repr(victim(7)['dc_key']), DEFAULT_BUCKETS)}"
    ).first()[0]
    files = local(outputs, "live/lookup_queue").rglob("*.parquet")
    corrupt_files(
        path for path in files if not path.parent.name.endswith(target_bucket)
    )
    stream_lookup_queue(arrive(victim(7)), outputs)
    assert outputs.lookup_queue.next_version() == 2
    assert outputs.lookup_queue.read_version(1).count() == 0


def test_lookup_queue_deduplicates_incidents(outputs, arrive, stop_and_resume):
    stream_lookup_queue(
        arrive(victim(2, dc_key="7"), victim(1, dc_key="7.0"), victim(3, dc_key="")),
        outputs,
    )
    stop_and_resume(
        stream_lookup_queue,
        arrive(victim(4, dc_key=" 7"), victim(5, dc_key="8")),
        outputs,
    )
    assert collect_sorted_rows(outputs.lookup_queue.read(), "dc_key", "cartodb_id") == [
        ("7", 1),
        ("8", 5),
    ]


def test_court_records_match_victims_regardless_of_arrival_order(
    outputs, arrive, stop_and_resume
):
    def append_court_records(**fetch_dates):
        rows = [
            make_court_record(f"200000000{name[1]}", fetched_at=parse_timestamp(day))
            for name, day in fetch_dates.items()
        ]
        return arrive(*rows, table="court_records")

    victims_dir = arrive(victim(1), victim(3), victim(4, dc_key=None))
    stream_court_flags(
        victims_dir, append_court_records(v2="2015-01-01", v3="2023-01-01"), outputs
    )
    stop_and_resume(
        stream_court_flags,
        arrive(victim(2)),
        append_court_records(v1="2024-01-01", v3="2022-01-01"),
        outputs,
    )
    assert collect_sorted_rows(
        outputs.court_flags.read(), "cartodb_id", "has_court_case", "known_at"
    ) == [
        (1, True, parse_timestamp("2024-01-01")),
        (2, True, parse_timestamp("2020-06-02 08:00")),
        (3, True, parse_timestamp("2022-01-01")),
        (4, False, None),
    ]


def test_snapshots_are_applied_to_history_from_previous_batches(
    spark, outputs, arrive, stop_and_resume
):
    empty_totals_df = make_df(spark, "daily_totals", [])
    stream_homicide_totals(
        arrive(make_snapshot(1, "March 5", 50), table="stats_pages"),
        empty_totals_df,
        outputs,
    )
    input_dir = arrive(
        make_snapshot(2, "March 6", 41),
        make_snapshot(3, "March 5", 40),
        table="stats_pages",
    )
    stop_and_resume(stream_homicide_totals, input_dir, empty_totals_df, outputs)
    assert collect_sorted_rows(read_history(outputs)) == [
        (1, parse_timestamp("2021-03-05 11:59"), 40, 3)
    ]
    arrive(make_snapshot(4, "March 7", 44), table="stats_pages")
    stream_homicide_totals(input_dir, empty_totals_df, outputs)
    assert collect_sorted_rows(outputs.history.read_version(3), "total") == [(44,)]
    assert collect_sorted_rows(read_history(outputs), "total") == [(40,), (44,)]
