"""Tests for victim location enrichment, validation, publishing and download merges."""

from __future__ import annotations

import gzip
import json

import pytest

from blotter.jobs.downloads import merge_download
from blotter.plans.downloads import diff_victims, raw_values
from blotter.plans.locations import Gazetteer, mask_outside_city, with_areas_and_street
from blotter.plans.victims import clean_victims
from tests.builders import (
    LAT,
    LON,
    make_df,
    collect_sorted_rows,
    make_town_sources,
    victim,
)

OUT_OF_TOWN = (LON + 0.025, LAT)


def test_locations_are_masked_backfilled_labelled_and_cleared_in_order(
    spark, tmp_path, either_way
):
    sources = make_town_sources(
        spark,
        tmp_path,
        raw_victims=[
            victim(1),
            victim(2, geom=OUT_OF_TOWN),
            victim(3, geom=None),
            victim(4, geom=(None, None)),
            victim(5, geom=(LON + 0.01, LAT + 0.01)),
            victim(6, geom=(LON, LAT - 0.003), dc_key="202000000001"),
            victim(7, geom=(LON - 0.02, LAT - 0.02), dc_key=None),
            victim(8, geom=(LON + 0.009, LAT + 0.009)),
        ],
        crime_incidents=[
            (10, "202000000001", OUT_OF_TOWN),
            (20, "202000000002.0", (LON, LAT)),
            (20, "202000000002.0", (LON, LAT)),
            (21, "202000000002", (0, 0)),
            (30, "202000000003", None),
            (31, "202000000003", (LON, LAT)),
            (40, "202000000004", OUT_OF_TOWN),
            (70, None, (LON, LAT)),
        ],
    )
    enriched_df = with_areas_and_street(
        clean_victims(sources["raw_victims"]), Gazetteer(sources)
    )
    columns = ["cartodb_id", "source", "lon", "zip_code", "street_name", "segment_id"]
    assert collect_sorted_rows(enriched_df, *columns) == [
        (1, "own", LON, "19104", "MAIN ST", 0),
        (2, "fallback", LON, "19104", "MAIN ST", 0),
        (3, "none", None, None, None, None),
        (4, "fallback", None, "19104", None, None),
        (5, "own", None, "19104", None, None),
        (6, "own", LON, "19104", None, None),
        (7, "none", None, None, None, None),
        (8, "own", LON + 0.009, "19104", "MAIN ST", 0),
    ]


def test_mask_outside_city_is_idempotent(spark, tmp_path):
    sources = make_town_sources(
        spark, tmp_path, raw_victims=[victim(1), victim(2, geom=OUT_OF_TOWN)]
    )
    city = Gazetteer(sources).city
    masked_df = mask_outside_city(clean_victims(sources["raw_victims"]), city)
    assert collect_sorted_rows(
        mask_outside_city(masked_df, city)
    ) == collect_sorted_rows(masked_df)


def test_merge_download_inserts_updates_soft_deletes_and_restores(spark, outputs):
    original_df = raw_values(
        make_df(spark, "raw_victims", [victim(1, age=None), victim(2), victim(3)])
    )
    updated_rows = [victim(1, age=None), victim(2, age="25.0", geom=None), victim(4)]
    updated_df = raw_values(make_df(spark, "raw_victims", updated_rows))
    expected = [(2, "changed", "age,x,y"), (3, "removed", None), (4, "added", None)]
    assert collect_sorted_rows(diff_victims(original_df, updated_df)) == expected

    def merge_and_collect(*downloads):
        for download_df in downloads:
            merge_download(download_df, outputs)
        stored_rows = collect_sorted_rows(
            outputs.stored_victims.read(), "cartodb_id", "age", "revision", "withdrawn"
        )
        return [row[1:] for row in stored_rows]

    assert merge_and_collect(original_df, updated_df, updated_df) == [
        (None, 1, 0),
        ("25.0", 2, 0),
        ("25", 2, 1),
        ("25", 1, 0),
    ]
    assert merge_and_collect(original_df) == [
        (None, 1, 0),
        ("25", 3, 0),
        ("25", 3, 0),
        ("25", 2, 1),
    ]
