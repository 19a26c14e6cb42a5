"""Tests for scratch storage, versioned tables and JSON file reads and writes."""

from __future__ import annotations

import json
import zlib
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter.sinks import documents
from blotter.sinks.documents import write_files, write_json_arrays
from blotter.sources.json_arrays import read_gzip_blocks, read_json_elements
from blotter.storage import versioned
from blotter.storage.buckets import BUCKETS_SETTING
from blotter.storage.scratch import is_small, materialize, scratch_folder, scratch_scope
from blotter.storage.versioned import VersionedTable
from tests.builders import make_df, collect_sorted_rows, override_conf

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, keys=["k"])


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_is_small_requires_known_file_sizes(spark):
    assert is_small(materialize(spark.range(3)))
    assert not is_small(spark.range(3))


def test_upserts_deletes_and_time_travel(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_CHANGE_SETS", 2)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, None)]),
        removed=make_df(spark, "k int", [(1,), (2,)]),
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(4, "d")]))
    assert collect_sorted_rows(
        table.read_matching(make_df(spark, "k int", [(1,), (1,), (2,)]))
    ) == [(1, None)]
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(2, "again")]),
        removed=make_df(spark, "k int", [(3,)]),
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "again"), (4, "d")]
    assert all("folded" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read(before=2)) == [(1, None), (3, "c")]


@pytest.mark.parametrize("version", [0, "monday"])
def test_write_with_numbered_or_named_version_is_idempotent(spark, table, version):
    for _ in range(2):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), version)
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_appends_are_compacted_across_bucket_count_changes(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_CHANGE_SETS", 1)
    table = replace(table, keys=(), bucket_by="k")
    for i in range(4):
        with override_conf(spark, BUCKETS_SETTING, i + 2):
            table.append(
                make_df(spark, KEY_VALUE_SCHEMA, [(k, str(i)) for k in range(9)])
            )
    assert collect_sorted_rows(
        table.read_matching(make_df(spark, "k int", [(5,)]))
    ) == [(5, v) for v in "0123"]
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 2
    assert table.read_version(2).count() == 9


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS k", "IF(id = 7, raise_error('lost'), 'b') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert (collect_sorted_rows(table.read()), table.next_version()) == ([(1, "a")], 1)


def test_document_partitions_merge_into_one_ordered_json_file(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "IF(id < 3, 'few.json', 'many.json') AS name", "id"
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        file_names = write_json_arrays(
            df,
            "string(id)",
            str(tmp_path),
            [F.desc("id")],
            gzip_copy=True,
            always=["none.json"],
        )
    expected = {
        "few.json": [2, 1, 0],
        "many.json": list(range(499, 2, -1)),
        "none.json": [],
    }
    assert {
        name: json.loads((tmp_path / name).read_text()) for name in file_names
    } == expected
    for name in file_names:
        decompressor = zlib.decompressobj(31)
        decompressed = decompressor.decompress((tmp_path / f"{name}.gz").read_bytes())
        assert decompressed == (tmp_path / name).read_bytes()
        assert decompressor.eof and not decompressor.unused_data
    blocks = read_gzip_blocks(spark, [str(tmp_path / "many.json.gz")]).collect()
    indexed_elements = [
        pair
        for block in blocks
        for pair in enumerate(json.loads(block.elements), block.first)
    ]
    assert len(blocks) > 4
    assert sorted(indexed_elements) == list(enumerate(expected["many.json"]))


def test_scratch_part_files_are_much_smaller_than_output_document(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "scratch_folder", lambda *_: str(tmp_path / "parts"))
    df = spark.range(0, 9000, 1, 2).selectExpr("id % 2 || '.json' AS name", "id")
    write_json_arrays(
        df, "to_json(struct(id, repeat('é', 600) AS note))", str(tmp_path)
    )
    for i in range(2):
        elements = json.loads((tmp_path / f"{i}.json").read_bytes())
        assert elements == [{"id": n, "note": "é" * 600} for n in range(i, 9000, 2)]
    part_files = [path for path in (tmp_path / "parts").rglob("*") if path.is_file()]
    assert (
        0
        < sum(path.stat().st_size for path in part_files)
        < (tmp_path / "0.json").stat().st_size / 9
    )


def test_line_delimited_array_is_read_in_splits_and_raises_if_malformed(
    spark, tmp_path
):
    df = spark.range(300).selectExpr("'a.json' AS name", "id")
    path = tmp_path / "a.json"
    write_json_arrays(df, "to_json(struct(id))", str(tmp_path))
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        elements_df = read_json_elements(spark, [str(path)])
        ids_df = elements_df.selectExpr("bigint(parse_json(element):id)")
        assert collect_sorted_rows(ids_df) == collect_sorted_rows(df, "id")
        assert ids_df.rdd.getNumPartitions() > 2

    # Deliberately corrupt the file in two ways: truncation and a malformed record.
    for malformed_json in (
        path.read_text()[:-3],
        path.read_text().replace(":7}", ":7"),
    ):
        path.write_text(malformed_json)
        with pytest.raises(Exception, match="a.json"):
            read_json_elements(spark, [str(path)]).collect()


def test_reads_valid_json_arrays_regardless_of_formatting(spark, tmp_path):
    payloads = [
        '[\n{"a":1},{"a":2}\n]',
        '[\n{"a":1},\n{"a":\n2}\n]',
        '[\n{"a":[{"b":1},\n{"b":2}]}\n]',
        '[{"a":[\n{"b":1},\n{"b":2}\n]}]',
        '[{"a":0},\r\n  {"a":1},\r\n\r\n  {"a":2}\r\n,{"a":3}]',
        '\ufeff[\n{"a":"]"}\n,\n{}\n]\n\n',
        "[\n]",
    ]
    for i, payload in enumerate(payloads):
        (tmp_path / f"{i}.json").write_bytes(payload.encode())
    rows = read_json_elements(spark, [str(tmp_path)]).collect()
    for i, payload in enumerate(payloads):
        file_elements = [
            json.loads(row.element) for row in rows if row.path.endswith(f"{i}.json")
        ]
        assert file_elements == json.loads(payload.encode())


def test_write_files_overwrites_only_matching_file_names(spark, tmp_path):
    schema = "name string, content string"
    write_files(make_df(spark, schema, [("a", "old"), ("b", "kept")]), str(tmp_path))
    write_files(make_df(spark, schema, [("a", "né")]), str(tmp_path))
    actual = {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()}
    assert actual == {"a": "né", "b": "kept"}
