"""Tests for reading valid and malformed GeoJSON, shapefiles, HTML tables and landed files."""

from __future__ import annotations

import json
import math

import pytest

from blotter.cli import main
from blotter.jobs.downloads import load_download
from blotter.sources.geojson import POINT_GEOMETRY, read_features
from blotter.sources.html_tables import extract_table_cells
from blotter.sources.tables import Sources, select_features
from tests.builders import (
    LAT,
    LON,
    X,
    Y,
    parse_timestamp,
    make_dbf_bytes,
    make_df,
    collect_sorted_rows,
    override_conf,
    make_shp_bytes,
    make_square,
)


def feature(geometry=None, **properties) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features, indent=None) -> str:
    return json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=indent
    )


def test_load_download_parses_features_and_quarantines_unreadable_pages(spark, outputs):
    point = {"coordinates": [-75.5, 40, 12.0], "type": "Point"}
    line = {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}
    valid_page = make_feature_collection(
        feature(point, cartodb_id=1, dc_key=" 7 "),
        feature({**point, "coordinates": []}),
    )
    edge_case_page = make_feature_collection(
        feature(line, cartodb_id=2),
        None,
        feature(point, cartodb_id="x", dc_key="é"),
        indent=1,
    )
    # Synthetic responses, deliberately corrupted for the test.
    malformed_pages = [
        valid_page[:-1],
        valid_page + "}",
        valid_page + valid_page,
        '{"error": ["busy"]}',
        '{"features": 5}',
        "",
        None,
    ]
    pages = list(
        enumerate(
            [valid_page, edge_case_page, make_feature_collection(), *malformed_pages]
        )
    )

    victims_df = load_download(make_df(spark, "prior_download", pages), outputs)

    assert collect_sorted_rows(
        victims_df, "page_id", "feature_no", "cartodb_id", "dc_key", "x", "y"
    ) == [
        (0, 0, 1, " 7 ", -75.5, 40),
        (0, 1, None, None, None, None),
        (1, 0, 2, None, None, None),
        (1, 1, None, None, None, None),
        (1, 2, None, "é", -75.5, 40),
    ]
    assert collect_sorted_rows(outputs.unreadable_pages.read()) == pages[3:]


def test_feature_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [
        json.dumps(feature({"type": "Point", "coordinates": [n, 0]}, n=n))
        for n in range(300)
    ]
    path = tmp_path / "year.json"
    path.write_text(
        '{\n"type": "FeatureCollection",\n"features": [\n'
        + ",\n".join(lines)
        + "\n]\n}\n"
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        features_df = read_features(spark, [str(path)], {"n": "int"})
        rows = collect_sorted_rows(
            features_df.selectExpr("place", "n", f"{POINT_GEOMETRY}.x")
        )
    assert [row[1:] for row in rows] == [(n, n) for n in range(300)]
    assert len({position.split for position, *_ in rows}) > 3


def test_extract_table_cells_ignores_non_table_markup(spark):
    page = """<!-- <table><tbody><tr><td>no</td></tr></tbody></table> -->
        <script>let t = "<!-- <table><tr><td>no</td></tr></table>";</script><track>
        <table title="a > <td>"><caption>no</caption>
          <thead><tr><th scope="col"> Y<b>ea</b><!-- x -->r\n</th><td></td></tr></thead>
          <tbody><tr></tr><tr><td>a&amp;b &lt;td&gt;<br>c</td></tr></tbody>
          <tfoot><tr><td colspan="2">end</td></tr></tfoot></table>
        <table></table><p>between</p><table><tbody><tr><th>last</th></tr></tbody></table>"""
    pages_df = make_df(
        spark, "id int, html string", [(1, page), (2, None), (3, "<p>down</p>")]
    )
    assert collect_sorted_rows(extract_table_cells(pages_df, "id").drop("id")) == [
        (0, 0, 0, "thead", "th", " Year\n"),
        (0, 0, 1, "thead", "td", ""),
        (0, 2, 0, "tbody", "td", "a&b <td>c"),
        (0, 3, 0, "tfoot", "td", "end"),
        (2, 0, 0, "tbody", "th", "last"),
    ]


def test_select_features_always_includes_geometry(spark):
    incidents_df = make_df(spark, "crime_incidents", [(1, "a", (1, 2)), (2, "b", None)])
    assert collect_sorted_rows(
        select_features(incidents_df, ["dc_key"], "objectid = 1")
    ) == [("a", (1, 2))]
    assert select_features(incidents_df, ["geom"]).columns == ["geom"]
    assert select_features(incidents_df).count() == 2


def test_sources_reject_unknown_tables(spark):
    with pytest.raises(ValueError, match="victim"):
        Sources(spark, victim=spark.range(1))


def test_imports_street_shapefiles(spark, tmp_path):
    (tmp_path / "n.shp").write_bytes(
        make_shp_bytes([[[(9, 9), (9, 8)], [(0, 0), (3, 4)]], None])
    )
    records = [(7, "5.5", "MAIN ST"), (8, None, None)]
    (tmp_path / "n.dbf").write_bytes(
        make_dbf_bytes(records, ("SEG_ID", "LENGTH", "STNAME"))
    )
    for table in ("street_network", "street_centerlines"):
        main(["import", table, str(tmp_path), "--sources", str(tmp_path / "tables")])
    sources = Sources(spark, str(tmp_path / "tables"))
    assert collect_sorted_rows(sources["street_network"]) == [
        (0, 7, None, None, 5.5, [(0, 0), (3, 4)]),
        (1, 8, None, None, None, None),
    ]
    street_names = collect_sorted_rows(
        sources["street_centerlines"], "seg_id", "stname"
    )
    assert street_names == [(7, "MAIN ST"), (8, None)]


def test_import_reprojects_supported_crs_and_quarantines_unsupported(spark, tmp_path):
    wgs84_wkt = 'GEOGCS["x", DATUM["WGS_1984"], PRIMEM["x", 0], UNIT["degree", 0.01745329251994]]'
    mercator_wkt = f'PROJCS["WGS 84 / Pseudo-Mercator", {wgs84_wkt}, UNIT["metre", 1]]'
    mercator_point = 6378137 * math.radians(LON), 6378137 * math.asinh(
        math.tan(math.radians(LAT))
    )
    bundles = {
        "degrees": (wgs84_wkt, (LON, LAT)),
        "mercator": (mercator_wkt, mercator_point),
        "old_datum": (wgs84_wkt.replace("WGS_1984", "North_American_1927"), (LON, LAT)),
        "other_unit": (
            mercator_wkt.replace('"metre", 1', '"foot", 0.3048'),
            mercator_point,
        ),
        "utm": (
            mercator_wkt.replace("Pseudo-Mercator", "UTM zone 18N"),
            mercator_point,
        ),
    }
    for name, (wkt, vertex) in bundles.items():
        (tmp_path / f"{name}.shp").write_bytes(make_shp_bytes([[[vertex, vertex]]]))
        (tmp_path / f"{name}.dbf").write_bytes(make_dbf_bytes([(1, name, 0)]))
        (tmp_path / f"{name}.prj").write_text(wkt)
    main(["import", "street_centerlines", str(tmp_path), "--sources", str(tmp_path)])
    imported_df = Sources(spark, str(tmp_path))["street_centerlines"].selectExpr(
        "stname", "geom[0]"
    )
    assert collect_sorted_rows(imported_df) == [
        (n, pytest.approx((X, Y), abs=0.01)) for n in list(bundles)[:2]
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine/street_centerlines.parquet"))
    )
    assert [
        path.rpartition("/")[2] for path, reason in quarantined if ".prj" in reason
    ] == list(bundles)[2:]


def test_imports_daily_totals_from_csv(spark, tmp_path):
    (tmp_path / "daily.csv").write_text(
        "date,total\n2020-06-02 11:59:00,166.0\nsoon,1\n"
    )
    main(
        [
            "import",
            "daily_totals",
            str(tmp_path / "daily.csv"),
            "--sources",
            str(tmp_path),
        ]
    )
    rows = collect_sorted_rows(Sources(spark, str(tmp_path))["daily_totals"])
    assert rows == [(0, 1, parse_timestamp("2020-06-02 11:59"), 166), (1, 1, None, 1)]
