"""Tests for both victim archive layouts, including externally written and corrupt files."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace

import pytest

from blotter.plans.victims import clean_victims
from blotter.schemas import CLEAN_PROPERTIES
from blotter.storage.archive import YearlyArchive
from tests.builders import make_df, collect_sorted_rows, override_conf, victim

# Functions that deliberately corrupt the contents of a yearly JSON file.
CORRUPTIONS = {
    "empty": lambda text: "",
    "cut in a feature": lambda text: text[: len(text) // 2],
    "cut after a feature": lambda text: text[: text.rindex("\n]")],
    "broken feature": lambda text: text.replace('"cartodb_id":3', '"cartodb_id"3'),
    "lost comma": lambda text: text.replace("},\n", "}\n", 1),
    "written twice": lambda text: text + text,
}


def victims(spark, ids, **fields):
    return clean_victims(
        make_df(spark, "raw_victims", [victim(n, **fields) for n in ids])
    )


def read_stored_ids(archive) -> list[tuple]:
    rows = collect_sorted_rows(archive.read(placed=True), "year", "place", "cartodb_id")
    return [(year, cartodb_id) for year, _, cartodb_id in rows]


@pytest.fixture
def archive(spark, tmp_path) -> YearlyArchive:
    return YearlyArchive(spark, str(tmp_path), CLEAN_PROPERTIES)


def test_reads_same_rows_regardless_of_json_formatting(spark, tmp_path, archive):
    archive.write(victims(spark, range(5)))
    year_file = tmp_path / "shootings_2020.json"
    expected = collect_sorted_rows(archive.read())
    for indent in (None, 0, 2):
        year_file.write_text(
            json.dumps(json.loads(year_file.read_text()), indent=indent)
        )
        assert collect_sorted_rows(archive.read()) == expected
        assert read_stored_ids(archive) == [(2020, n) for n in range(5)]


def test_read_fails_on_corrupt_or_missing_year_file(spark, tmp_path, archive):
    archive.write(victims(spark, range(5)), gzip_copy=False)
    year_file = tmp_path / "shootings_2020.json"
    valid_json = year_file.read_text()
    for corrupt in CORRUPTIONS.values():
        year_file.write_text(corrupt(valid_json))
        with pytest.raises(Exception, match="shootings_2020.json"):
            archive.read().count()
    year_file.unlink()
    with pytest.raises(FileNotFoundError, match="2020"):
        archive.read()


def test_partitioned_archive_overwrites_only_years_in_input(spark, tmp_path, archive):
    two_years_df = victims(spark, range(60)).union(
        victims(spark, [99], date_="2019-01-01")
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        replace(archive, partitioned=True).write(two_years_df)
    archive.write(victims(spark, [77], date_="2019-05-05"))
    assert read_stored_ids(archive) == [(2019, 77), *((2020, n) for n in range(60))]
    assert collect_sorted_rows(archive.manifest()) == [(2019, 2), (2020, 1)]
    partition_dir = (
        tmp_path / json.loads((tmp_path / "year_folders.json").read_text())["2020"]
    )
    parts = [
        gzip.decompress(path.read_bytes()) for path in partition_dir.glob("part-*")
    ]
    assert len(parts) > 4
    assert [json.loads(line)["type"] for line in b"".join(parts).splitlines()] == [
        "Feature"
    ] * 60


@pytest.mark.parametrize("partitioned", [False, True])
def test_row_numbers_follow_storage_order_across_years_and_splits(
    spark, archive, partitioned
):
    two_years_df = victims(spark, range(40)).union(
        victims(spark, range(40, 70), date_="2019-01-01")
    )
    replace(archive, partitioned=partitioned).write(two_years_df, gzip_copy=False)
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        assert collect_sorted_rows(archive.read_numbered("cartodb_id")) == [
            (n, n) for n in range(70)
        ]


def test_count_parses_only_modified_year_files(spark, tmp_path, archive, monkeypatch):
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        archive.write(
            victims(spark, range(30)).union(victims(spark, [99], date_="2019-01-01"))
        )
    with monkeypatch.context() as patch:
        patch.setattr("blotter.storage.archive.read_features", lambda *_: 1 / 0)
        assert archive.count() == 31
    year_file = tmp_path / "shootings_2020.json"
    valid_json = year_file.read_text()
    year_file.write_text(
        json.dumps({"features": json.loads(valid_json)["features"][:7]})
    )
    assert archive.count() == archive.read().count() == 8
    # The last corruption leaves the file size unchanged.
    for corrupt in [
        *CORRUPTIONS.values(),
        lambda text: text.replace('_id":17', '_id";17'),
    ]:
        year_file.write_text(corrupt(valid_json))
        with pytest.raises(Exception, match="shootings_2020.json"):
            archive.count()
    year_file.unlink()
    with pytest.raises(FileNotFoundError, match="2020"):
        archive.count()
