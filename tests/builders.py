"""Builders for small test source tables. All people, incidents, cases and streets are fictional."""

from __future__ import annotations

import json
import struct
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.jobs.outputs import Outputs
from blotter.schemas import SOURCE_SCHEMAS
from blotter.sources.tables import Sources

# Centre of the test town, in geographic (degrees) and projected (feet) coordinates.
LON, LAT = -75.2, 39.95
X, Y = 2683335.302, 234964.579


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a source table name."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), SOURCE_SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


@contextmanager
def override_conf(spark, name: str, value):
    """Set a Spark config value inside a `with` block and unset it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def append_source_file(folder: Path, table_name: str, rows) -> str:
    """Write source table rows to a new Parquet file in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows), folder / f"{uuid4().hex}.parquet"
    )
    return str(folder)


def local(outputs: Outputs, name: str = "") -> Path:
    return Path(outputs.path(name).removeprefix("file:"))


def read_output_files(outputs: Outputs, name: str = "") -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in local(outputs, name).rglob("*")
        if path.is_file()
    }


def make_square(x: float, y: float, half_side: float) -> list[tuple]:
    return [
        (x + dx * half_side, y + dy * half_side)
        for dx, dy in [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    ]


def victim(cartodb_id: int, **fields) -> dict:
    defaults = {
        "cartodb_id": cartodb_id,
        "agency_id": 1,
        "dc_key": str(202000000000 + cartodb_id),
        "date_": "2020-06-01T00:00:00Z",
        "time_": "12:00:00",
        "race": "B",
        "latino": 0,
        "sex": "M",
        "age": "25",
        "fatal": 0,
        "geom": (LON, LAT),
        "loaded_at": parse_timestamp("2020-06-02 08:00"),
    }
    return defaults | fields


def make_court_record(
    dc_number: str | None, docket: str | None = "D-1", **fields
) -> dict:
    defaults = {
        "case_status": "Active",
        "filing_date": "07/01/2020",
        "fetched_at": parse_timestamp("2020-07-05"),
    }
    return {"dc_number": dc_number, "docket_number": docket, **defaults, **fields}


def make_page_html(
    day="March 5", year=2021, ytd=("32", "30"), annual=("210", "190", "180")
) -> str:
    def render_cells(tag, values):
        return "".join(f"<{tag}>{value}</{tag}>" for value in values)

    ytd_header = render_cells(
        "th", ["Date", year, "Change", *(year - 1 - n for n in range(len(ytd)))]
    )
    annual_header = render_cells("th", ["Year", year - 1, year - 2, year - 3])
    return (
        f"<table><thead><tr>{ytd_header}</tr></thead>"
        f"<tbody><tr><th>{day}</th>{render_cells('td', ['', '25%', *ytd])}</tr></tbody></table>"
        f"<table><thead><tr>{annual_header}</tr></thead>"
        f"<tbody><tr>{render_cells('td', ['', *annual])}</tr></tbody></table>"
    )


def make_snapshot(
    snapshot_id: int, day: str = "March 5", total: int = 40, **fields
) -> dict:
    defaults = {
        "snapshot_id": snapshot_id,
        "agency_id": 1,
        "fetched_at": parse_timestamp("2021-06-01"),
        "html": make_page_html(day),
        "api_json": json.dumps({"total": total}),
    }
    return defaults | fields


def make_shp_bytes(shapes) -> bytes:
    """Serialize polylines as a .shp file. Each shape is a list of lines, or None for a null shape."""
    body = b""
    for record_number, lines in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if lines is not None:
            offsets = [sum(map(len, lines[:i])) for i in range(len(lines))]
            coords = [value for line in lines for vertex in line for value in vertex]
            fmt = f"<i32xii{len(offsets)}i{len(coords)}d"
            content = struct.pack(
                fmt, 3, len(lines), len(coords) // 2, *offsets, *coords
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 3)
        + body
    )


def make_dbf_bytes(
    records, fields=("SEG_ID", "STNAME", "L_F_ADD"), encoding="utf-8", deleted=()
) -> bytes:
    """Serialize records as a .dbf file with fixed-width 20-byte fields."""
    data = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), 1 + 20 * len(fields)
    )
    data += (
        b"".join(struct.pack("11sc4xB15x", name.encode(), b"C", 20) for name in fields)
        + b"\r"
    )
    for i, record in enumerate(records):
        data += b"*" if i in deleted else b" "
        for value in record:
            encoded = ("" if value is None else str(value)).encode(encoding)
            data += encoded.rjust(20) if isinstance(value, int) else encoded.ljust(20)
    return data + b"\x1a"


def bundle(stem: str, records, delivered: str = "2024-01-01") -> list[tuple]:
    """Build the `street_files` rows for a valid shapefile bundle (.shp and .dbf)."""
    shp_bytes = make_shp_bytes([[[(0, 0), (3, 4)]]] * len(records))
    return [
        (f"{stem}.shp", parse_timestamp(delivered), shp_bytes),
        (f"{stem}.dbf", parse_timestamp(delivered), make_dbf_bytes(records)),
    ]


def write_town_sources(parent_dir: Path, **tables) -> str:
    """Write a square test town's source tables to a new directory; keyword arguments override tables.

    Only the middle of the town has a neighborhood. Main Street runs 50 feet north of the centre,
    and a highway without addresses runs 1,500 feet south of it.
    """
    defaults = {
        "city_limits": [(1, [[make_square(LON, LAT, 0.02)]])],
        "boundaries": [
            (1, "neighborhood", 'Côte "Centre"', [[make_square(LON, LAT, 0.01)]]),
            (
                2,
                "zip_code",
                " 019104.0",
                [[make_square(LON, LAT, 0.03), make_square(LON, LAT + 0.025, 0.001)]],
            ),
            (3, "zip_code", "19105", [[make_square(LON, LAT, 0.005)]]),
            (4, "police_district", "7", None),
        ],
        "street_network": [
            (1, 11, None, None, 400.0, [(X - 400, Y + 50), (X, Y + 50)]),
            (2, 12, None, None, 400.0, [(X + 400, Y + 50), (X, Y + 50)]),
            (3, 13, None, None, 5200.0, [(X - 2600, Y - 1500), (X + 2600, Y - 1500)]),
        ],
        "street_centerlines": [
            (1, 11, "MAIN ST", 100, None),
            (2, 12, "MAIN ST", 150, None),
            (3, 13, "RIVER EXPY", 0, None),
        ],
        "dataset_meta": [
            ("last_updated", "2019-01-01 00:00:00"),
            ("other", "2019-02-02 00:00:00"),
        ],
    }
    folder = parent_dir / f"sources-{uuid4().hex}"
    for name in SOURCE_SCHEMAS:
        append_source_file(
            folder / f"{name}.parquet", name, (defaults | tables).get(name, [])
        )
    return str(folder)


def make_town_sources(spark, parent_dir: Path, **tables) -> Sources:
    return Sources(spark, write_town_sources(parent_dir, **tables))


def _make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(SOURCE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
