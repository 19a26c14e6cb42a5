"""Tests for scalar SQL expressions: cleaning, projection and geometry."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions import cleaning, geometry, html
from blotter.functions.json import parse_json_strict
from blotter.functions.projection import is_valid_location, to_degrees, to_feet
from blotter.functions.sql import text
from blotter.schemas import AREA, POINT
from tests.builders import parse_timestamp, make_df, make_square


def evaluate(spark, expression: str, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def assert_evaluates_to(
    spark, expression: str, expected: dict, schema: str = "v string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


def test_equivalent_number_formats_normalize_to_same_key(spark):
    equivalent_values = [
        "202000000003",
        "202000000003.0",
        " 202000000003 ",
        "2.02000000003E11",
        "+0202000000003",
    ]
    invalid_values = [
        None,
        "",
        "PENDING",
        "1,000",
        "NaN",
        "0x10",
        "12d",
        "1 2",
        "12\n",
        ".",
        "1e",
        "1e999",
    ]
    edge_cases = {
        "07.9": "7",
        "-7.9": "-7",
        "-0.6": "0",
        "1e-999999999": "0",
        "999999999999999.99": "999999999999999",
        "9.9999999999999999e14": "999999999999999",
        "1000000000000000": None,
    }
    expected = (
        dict.fromkeys(equivalent_values, "202000000003")
        | dict.fromkeys(invalid_values)
        | edge_cases
    )
    assert_evaluates_to(spark, cleaning.normalize_integer_string("v"), expected)


def test_parse_incident_time_requires_valid_values_in_exact_format(spark):
    expected = {
        ("2020-02-29T00:00:00Z", "<Null>"): "2020/02/29 00:00:00",
        ("2020-02-29 05:00:00+05", None): "2020/02/29 00:00:00",
        ("2024-03-10", "02:30:00"): "2024/03/10 02:30:00",
        ("2099-12-31", "23:59:59"): "2099/12/31 23:59:59",
        ("2021-02-29", "10:00:00"): None,
        ("2021-2-3", "10:00:00"): None,
        ("02/03/2021", "10:00:00"): None,
        ("2021-02-03", "24:00:00"): None,
        ("2021-02-03", "23:59:60"): None,
        ("2021-02-03", "10:00"): None,
        ("2021-02-03", ""): None,
        (None, "10:00:00"): None,
    }
    published_date_expr = cleaning.format_published_date(
        cleaning.parse_incident_time("d", "t")
    )
    assert_evaluates_to(spark, published_date_expr, expected, "d string, t string")


def test_age_group_upper_bounds_are_inclusive(spark):
    expected = {
        "17": "Younger than 18",
        "17.5": "18 to 30",
        " 30": "18 to 30",
        "30.5": "31 to 45",
        "45": "31 to 45",
        "45.5": "Older than 45",
        **dict.fromkeys(
            [None, "", "NaN", "Infinity", "1e999", "unk", "20f"], "Unknown"
        ),
    }
    assert_evaluates_to(
        spark, cleaning.age_group(cleaning.parse_finite_double("v")), expected
    )


def test_ethnicity_takes_precedence_over_race(spark):
    expected = {
        ("W", 1): "H",
        (None, 1): "H",
        ("B", None): "B",
        ("w", 0): "Other/Unknown",
    }
    assert_evaluates_to(
        spark, cleaning.map_race_group("r", "l"), expected, "r string, l int"
    )


def test_addresses_are_floored_to_hundred_block(spark):
    expected = {0: 0, 99: 0, 100: 100, 1299: 1200, -1: -100, None: None}
    assert_evaluates_to(
        spark, cleaning.floor_to_hundred_block("v"), expected, "v bigint"
    )


def test_parse_filing_date_is_strict(spark):
    invalid_values = [
        "02/30/2020",
        "2/3/2020",
        " 02/03/2020",
        "2020-02-03",
        "00/00/0000",
        "sealed",
        None,
    ]
    assert_evaluates_to(
        spark,
        cleaning.parse_filing_date("v"),
        {"02/29/2020": date(2020, 2, 29)} | dict.fromkeys(invalid_values),
    )


def test_hours_between_uses_wall_clock_time_across_dst_change(spark):
    expected = {
        (parse_timestamp("2024-03-09 12:00"), parse_timestamp("2024-03-10 12:30")): 24.5
    }
    assert_evaluates_to(
        spark,
        cleaning.hours_between("a", "b"),
        expected,
        "a timestamp_ntz, b timestamp_ntz",
    )


def test_string_literals_escape_quotes_and_backslashes(spark):
    assert spark.sql(f"SELECT {text("it's \\n")}").first()[0] == "it's \\n"


def test_html_entities_are_decoded_once(spark):
    expected = {
        "a&amp;lt;b": "a&lt;b",
        "&nbsp;&lt;&gt;": "\xa0<>",
        "caf&eacute; &#39;&#x1F600;": "café '\U0001f600",
        "R&D; & &#; &#xD800;": "R&D; & &#; &#xD800;",
    }
    assert_evaluates_to(spark, html.decode_entities("v"), expected)


def test_parse_json_strict_rejects_malformed_and_mismatched_documents(spark):
    # Synthetic API responses, deliberately malformed for this test.
    malformed = [
        '{"total": 5',
        '{"total": 5} x',
        '{"total": 5}}',
        "{'total': 5}",
        '[{"total": 5}]',
        "",
    ]
    schema_mismatches = [
        '{"total": "5"}',
        '{"total": 5.5}',
        '{"previous": {"total": 5}}',
        None,
    ]
    expected = {' {"previous": {"total": 4}, "total": 5} ': 5} | dict.fromkeys(
        malformed + schema_mismatches
    )
    assert_evaluates_to(
        spark, parse_json_strict("v", "struct<total:bigint>") + ".total", expected
    )


def test_projection_of_known_points(spark):
    points = [
        ((-77.75, 39 + 20 / 60),),
        ((-75.2, 39.95),),
        ((180.0, 10.0),),
        ((-180.0, 10.0),),
    ]
    origin, town, east, west = evaluate(spark, to_feet("p"), f"p {POINT}", points)
    assert tuple(origin) == pytest.approx((1968500, 0), abs=1e-3)
    assert tuple(town) == pytest.approx((2683335.302, 234964.579), abs=1e-3)
    assert east == west


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.floats(-179, 102), st.floats(-80, 89)), min_size=20, max_size=50
    )
)
def test_projection_round_trips(spark, points):
    projected_df = make_df(spark, f"p {POINT}", [(p,) for p in points]).selectExpr(
        f"{to_feet('p')} AS p"
    )
    for (actual,), point in zip(
        projected_df.selectExpr(to_degrees("p")).collect(), points
    ):
        assert tuple(actual) == pytest.approx(point, abs=1e-8)


def test_null_nan_and_polar_locations_are_invalid(spark):
    points = [
        (0.0, 0.0),
        None,
        (None, None),
        (1.0, None),
        (float("nan"), 1.0),
        (1.0, 90.0),
    ]
    valid_flags = evaluate(
        spark, is_valid_location("p"), f"p {POINT}", [(p,) for p in points]
    )
    assert valid_flags == [True, False, False, False, False, False]


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    multipolygon = [
        [make_square(1e6, 1e6, 5)[::-1], make_square(1e6, 1e6, 1)[::-1]],
        [make_square(0, 0, 2)],
    ]
    assert evaluate(
        spark, geometry.multipolygon_area("a"), f"a {AREA}", [(multipolygon,), None]
    ) == [112, None]


def test_distance_to_edge_interior_and_endpoints(spark):
    expected = {(5, 3, 0, 0, 10, 0): 3, (13, 4, 0, 0, 10, 0): 5, (3, 4, 0, 0, 0, 0): 5}
    schema = ", ".join(f"{name} double" for name in ("x", "y", *geometry.EDGE_COLUMNS))
    assert_evaluates_to(spark, geometry.DISTANCE_TO_EDGE, expected, schema)
