"""Tests for street runs (connected segments), blocks and centerline deliveries."""

from __future__ import annotations
from blotter.plans import streets
from tests.builders import bundle, make_df, collect_sorted_rows


def make_network(spark, lines_by_street: dict):
    """Build network and centerline DataFrames with one segment of declared length 1 per line."""
    lines = [
        (name, line)
        for name, street_lines in lines_by_street.items()
        for line in street_lines
    ]
    network_rows = [(n, n, None, None, 1.0, line) for n, (_, line) in enumerate(lines)]
    centerline_rows = [(n, n, name, 0, None) for n, (name, _) in enumerate(lines)]
    return make_df(spark, "street_network", network_rows), make_df(
        spark, "street_centerlines", centerline_rows
    )


SHAPES = {
    "reversed": [[(0, 0), (1, 0)], [(3, 0), (1, 0)], [(1, 0), (1, 0)]],
    "gap": [[(0, 0), (1, 0)], [(2, 0), (5, 0)]],
    "fork": [[(0, 0), (1, 0)], [(0, 0), (0, 2)], [(-2, 0), (0, 0)]],
    "loop": [[(0, 0), (3, 0)], [(3, 0), (3, 4)], [(0, 0), (3, 4)]],
    "lasso": [[(0, 0), (3, 0), (3, 4), (0, 0)], [(0, 0), (-1, 0)]],
    "Éparse": [None],
    None: [[(0, 0), (1, 0)]],
}


def test_lines_merge_only_where_exactly_two_endpoints_meet(spark, either_way):
    runs_df = streets.block_runs(*make_network(spark, SHAPES))
    assert collect_sorted_rows(runs_df.drop("block_number")) == [
        ("fork", 1, 1, 6, 2.0),
        ("fork", 2, 1, 7, 2.0),
        ("fork", 3, 1, 5, 1.0),
        ("gap", 1, 1, 4, 3.0),
        ("gap", 2, 1, 3, 1.0),
        ("lasso", 1, 1, 11, 12.0),
        ("lasso", 2, 1, 12, 1.0),
        ("loop", 1, 3, 8, 12.0),
        ("reversed", 1, 2, 0, 3.0),
    ]


def test_block_length_sums_all_segments_and_geometry_uses_longest_run(spark):
    blocks = streets.street_blocks(*make_network(spark, SHAPES))
    assert collect_sorted_rows(
        blocks.table, "segment_id", "street_name", "length_ft", "line_ft", "max_x"
    ) == [
        (0, "fork", 3.0, 2.0, 0.0),
        (1, "gap", 2.0, 3.0, 5.0),
        (2, "lasso", 2.0, 12.0, 3.0),
        (3, "loop", 3.0, 12.0, 3.0),
        (4, "reversed", 3.0, 3.0, 3.0),
        (5, "Éparse", 1.0, None, None),
    ]
    assert collect_sorted_rows(blocks.lines.groupBy("segment_id").count()) == list(
        enumerate([1, 1, 1, 3, 2])
    )


EARLY_BUNDLE = bundle(
    "b",
    [(11, "OLD NAME", 1), (12, "MAIN ST", 150), (14, "NEW RD", 5), (None, "NONE", 1)],
)
LATE_BUNDLE = bundle(
    "a", [(11, "TYPO", 1), (11, "ASH ST", 1), (13, None, None)], delivered="2024-02-01"
)
