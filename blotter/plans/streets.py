"""Aggregate street segments into hundred blocks, the reporting unit for hot spots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.cleaning import floor_to_hundred_block
from blotter.functions.sql import named_exprs
from blotter.operators.components import (
    connected_components_by_group,
    group_by_shared_values,
    with_component,
)
from blotter.operators.joins import skew_join, hot_key_condition, lookup_join
from blotter.operators.lines import BOTH_ENDS, find_line_joints
from blotter.operators.ordering import number_rows
from blotter.storage.scratch import materialize

# Blocks this long are whole highways without address numbers; victims are not assigned to them.
LONG_BLOCK_FT = 5200
# Victims are normally located within this distance of a street.
STREET_RADIUS_FT = 200

BLOCK_KEY = ["street_name", "block_number"]
IS_NAMED = "street_name IS NOT NULL AND block_number IS NOT NULL"
IS_SHORT = f"length_ft < {LONG_BLOCK_FT}"

_LONGEST_FIRST = ["shortness", "min_seg_id", "min_network_id", "run_id"]


@dataclass(frozen=True)
class StreetBlocks:
    """The block table and its geometry. Ids are row numbers, so both must come from the same build.

    `table` has one row per block. `lines` has one `segment_id, geom` row per network line in a
    block's longest run, so row size does not grow with street length.
    """

    table: DataFrame
    lines: DataFrame


def named_segments(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Join each network segment to the street name and hundred block of every matching centerline."""
    street_names = centerlines.selectExpr(
        "objectid AS centerline_id",
        "seg_id",
        "stname AS street_name",
        f"{floor_to_hundred_block('l_f_add')} AS block_number",
    )
    segments = network.selectExpr(
        "objectid AS network_id", "seg_id", "length_ft", "geom"
    )
    return skew_join(segments, street_names, ["seg_id"])


def street_directory(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Return `named_segments` plus the network segments with no matching centerline."""
    segments = network.selectExpr(
        "objectid AS network_id", "seg_id", "length_ft", "geom"
    )
    unmatched = lookup_join(
        segments, centerlines.select("seg_id").distinct(), ["seg_id"], "left_anti"
    )
    return named_segments(network, centerlines).unionByName(
        unmatched, allowMissingColumns=True
    )


def block_runs(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Return each block's contiguous runs, with `run_no` starting at 1 for the longest."""
    runs = _aggregate_runs(_assign_run_ids(network, centerlines)).filter("run_ft > 0")
    return number_rows(runs, _LONGEST_FIRST, within=BLOCK_KEY).selectExpr(
        *BLOCK_KEY,
        "int(position + 1) AS run_no",
        "int(n_lines) AS n_lines",
        "min_seg_id",
        "run_ft",
    )


def street_blocks(network: DataFrame, centerlines: DataFrame) -> StreetBlocks:
    """Build one block per street name and block number, assigning ids in that order.

    A block's `length_ft` is the sum over all its segments, but only its longest run is used for
    rendering and spatial matching.
    """
    segments = _assign_run_ids(network, centerlines)
    longest_run = f"""min_by(struct(run_id, run_ft AS line_ft, {", ".join(geometry.BBOX_COLUMNS)}),
        IF(run_ft > 0, struct({", ".join(_LONGEST_FIRST)}), NULL))"""
    blocks = (
        _aggregate_runs(segments)
        .groupBy(*BLOCK_KEY)
        .agg(
            *named_exprs(
                n_segments="sum(n_lines)",
                length_ft="sum(length_ft)",
                longest=longest_run,
            )
        )
    )
    table = number_rows(blocks, BLOCK_KEY, name="segment_id").selectExpr(
        *BLOCK_KEY, "segment_id", "n_segments", "length_ft", "longest.*"
    )
    lines = lookup_join(
        segments.select("run_id", "geom"),
        table.select("run_id", "segment_id"),
        ["run_id"],
        "inner",
    )
    return StreetBlocks(table.drop("run_id"), lines.select("segment_id", "geom"))


def block_ids(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Return the same block keys and ids as `street_blocks` without computing geometry."""
    blocks = (
        named_segments(network, centerlines)
        .filter(IS_NAMED)
        .select(*BLOCK_KEY)
        .distinct()
    )
    return number_rows(blocks, BLOCK_KEY, name="segment_id")


def remap_block_ids(old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Map each block's old id to its new id and classify the change."""
    return (
        old_blocks.selectExpr(*BLOCK_KEY, "segment_id AS old_segment_id")
        .join(
            new_blocks.selectExpr(*BLOCK_KEY, "segment_id AS new_segment_id"),
            BLOCK_KEY,
            "full",
        )
        .selectExpr(
            "*",
            """CASE WHEN old_segment_id IS NULL THEN 'added'
                    WHEN new_segment_id IS NULL THEN 'removed'
                    WHEN old_segment_id = new_segment_id THEN 'same'
                    ELSE 'renumbered' END AS change""",
        )
    )


def describe_rematch(before: DataFrame, after: DataFrame, join_key: str) -> DataFrame:
    """Join two published versions on `join_key` and classify the change in each victim's block."""
    old_matches = before.selectExpr(
        join_key,
        "cartodb_id",
        "segment_id AS old_segment_id",
        f"struct({', '.join(BLOCK_KEY)}) AS was",
    )
    return old_matches.join(after, join_key).selectExpr(
        *("cartodb_id", "old_segment_id", "segment_id", "street_name"),
        "bigint(block_number) AS block_number",
        f"""CASE WHEN old_segment_id IS NULL THEN IF(segment_id IS NULL, 'unmatched', 'gained')
                WHEN segment_id IS NULL THEN 'lost'
                WHEN was != struct({", ".join(BLOCK_KEY)}) THEN 'moved'
                WHEN old_segment_id != segment_id THEN 'renumbered'
                ELSE 'same' END AS change""",
    )


def network_components(network: DataFrame) -> DataFrame:
    """Assign each network line to a connected component. Lines connect only at their endpoints."""
    endpoints = network.filter("geom IS NOT NULL").selectExpr("objectid", BOTH_ENDS)
    return group_by_shared_values(endpoints, "objectid", ["x", "y"]).selectExpr(
        "objectid", "group_id AS component_id", "group_size AS component_size"
    )


def _assign_run_ids(network: DataFrame, centerlines: DataFrame) -> DataFrame:
    """Assign a `run_id` to every segment of every block.

    Two lines are connected when they are the only two in their block to share an endpoint, so a
    fork ends a run. A zero-length segment forms its own run, which is ignored when ranking runs.
    """
    lines = materialize(
        named_segments(network, centerlines)
        .filter(IS_NAMED)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS line_id",
            f"{geometry.line_length('geom')} AS line_ft",
        ),
        compact=True,
    )
    edges = find_line_joints(lines.filter("line_ft > 0"), BLOCK_KEY)
    runs = connected_components_by_group(
        edges, BLOCK_KEY, hot_key_condition(lines, BLOCK_KEY)
    )
    return materialize(with_component(lines, "line_id", runs, "run_id"), compact=True)


def _aggregate_runs(segments: DataFrame) -> DataFrame:
    return (
        segments.selectExpr("*", *geometry.bounds("geom"))
        .groupBy(*BLOCK_KEY, "run_id")
        .agg(
            *named_exprs(
                n_lines="count(*)",
                min_seg_id="min(seg_id)",
                min_network_id="min(network_id)",
                length_ft="sum(coalesce(length_ft, 0D))",
                run_ft="sum(line_ft)",
                shortness="-round(sum(line_ft), 6)",
                **geometry.bounds_aggregates(),
            )
        )
    )
