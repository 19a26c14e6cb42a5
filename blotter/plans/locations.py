"""Enrich victims with repaired coordinates, containing areas and the nearest street block.

Spatial lookups run once per distinct location and are joined back, so a default geocode shared by
a third of all victims costs no more than any other point.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.cleaning import normalize_integer_string
from blotter.functions.projection import (
    projected_xy_columns,
    to_feet,
    valid_lon_lat_columns,
)
from blotter.functions.sql import named_exprs
from blotter.operators.containment import AreaIndex, Region
from blotter.operators.joins import lookup_join
from blotter.operators.layout import evaluate_once
from blotter.operators.proximity import LineIndex
from blotter.plans.boundaries import boundary_layers, deduplicate_shapes
from blotter.plans.courts import known_cases
from blotter.plans.streets import (
    BLOCK_KEY,
    IS_SHORT,
    STREET_RADIUS_FT,
    StreetBlocks,
    street_blocks,
)
from blotter.schemas import LAYERS
from blotter.session import run_concurrently
from blotter.sources.tables import Sources, select_features
from blotter.storage.buckets import BucketedLookupTable
from blotter.storage.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ["lon", "lat"]


class Gazetteer:
    """Reference data and spatial indexes for locating victims, built lazily and cached."""

    def __init__(self, sources: Sources, blocks: StreetBlocks | None = None):
        """Pass `blocks` to match against a stored block table instead of building one."""
        self.sources = sources
        self._blocks = blocks
        self._first_reports = None

    def prepare(self) -> None:
        """Eagerly build the spatial indexes and report lookup for reuse across micro-batches."""
        index_loaders = (
            lambda: self.city,
            lambda: self.areas,
            lambda: self.block_lines,
        )
        reports = _first_reports(_keyed_reports(self.sources["crime_incidents"]))
        self._first_reports, *_ = run_concurrently(
            self.sources.spark,
            lambda: self._first_reports or BucketedLookupTable(reports, "dc_key"),
            *index_loaders,
        )

    def first_reports(self, masked: DataFrame) -> DataFrame:
        """Return `dc_key, lon, lat` from the first crime report of each incident needing a location."""
        if self._first_reports:
            return self._first_reports.matching(masked.filter("NOT inside"))
        return _first_reports(fallback_reports(masked, self.sources["crime_incidents"]))

    @cached_property
    def cases(self) -> BucketedLookupTable:
        """The `dc_key` of each incident with a court case, bucketed for streaming lookups."""
        return BucketedLookupTable(
            known_cases(self.sources["court_records"]).select("dc_key"), "dc_key"
        )

    @cached_property
    def city(self) -> Region:
        """The city limits in projected coordinates."""
        limits = self.sources["city_limits"]
        return Region(
            limits.selectExpr(
                "feature_id", f"{geometry.map_area('geom', to_feet)} AS geom"
            )
        )

    @cached_property
    def areas(self) -> AreaIndex:
        """Spatial index of the boundary layers, keeping the first of a layer's duplicate shapes."""
        return AreaIndex(
            boundary_layers(deduplicate_shapes(self.sources["boundaries"]))
        )

    @cached_property
    def blocks(self) -> StreetBlocks:
        """The street blocks."""
        return self._blocks or street_blocks(
            self.sources["street_network"], self.sources["street_centerlines"]
        )

    @cached_property
    def block_lines(self) -> LineIndex:
        """Spatial index of the street block lines, including long blocks."""
        return LineIndex(self.blocks.lines, "segment_id")


def filter_inside_city(victims: DataFrame, city: Region) -> DataFrame:
    """Keep victims whose original coordinates are inside the city, adding projected `x, y`."""
    return city.keep(victims.selectExpr("*", *projected_xy_columns()))


def mask_outside_city(victims: DataFrame, city: Region) -> DataFrame:
    """Add an `inside` flag and set `lon` and `lat` to null for victims outside the city."""
    other_columns = [
        name for name in victims.columns if name not in ("inside", "lon", "lat")
    ]
    return city.flag(
        victims.selectExpr(*other_columns, "lon", "lat", *projected_xy_columns())
    ).selectExpr(
        *other_columns,
        "inside",
        "IF(inside, lon, NULL) AS lon",
        "IF(inside, lat, NULL) AS lat",
    )


def fallback_reports(masked: DataFrame, crime_incidents: DataFrame) -> DataFrame:
    """Return the crime reports for incidents where a victim has no valid location."""
    incident_keys = masked.filter("NOT inside").select("dc_key").distinct()
    return lookup_join(
        _keyed_reports(crime_incidents), incident_keys, ["dc_key"], "left_semi"
    )


def repair_locations(victims: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Replace missing or out-of-city coordinates with those of the incident's first crime report.

    `source` records the origin of `lon` and `lat`: `own`, `fallback` or `none`. If the first
    report is unusable, later reports are not tried. Only rows that need repair are materialized
    and shuffled.
    """
    masked = mask_outside_city(victims, gazetteer.city)
    return _union_with_own_points(
        masked, _resolve_fallback_locations(masked, gazetteer)
    )


def distinct_places(points: DataFrame) -> DataFrame:
    """Return the distinct non-null `lon, lat` pairs with their projected `x, y`."""
    locations = points.select(*LOCATION_COLUMNS).dropna().distinct()
    return materialize_if_large(locations).selectExpr("*", *projected_xy_columns())


def with_areas(victims: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Repair locations and add one label column per boundary layer.

    Where features of a layer overlap, the one with the lowest id is used. A point outside every
    neighborhood is considered unreliable: its `lon` and `lat` are set to null, but its other
    labels are kept.
    """
    return _join_place_attributes(*_locate_and_label(victims, gazetteer))


def with_areas_and_street(
    victims: DataFrame, gazetteer: Gazetteer, long_blocks: bool = False
) -> DataFrame:
    """Like `with_areas`, but also add the nearest block and its `distance` for valid locations.

    Unless `long_blocks` is set, a victim nearest to a long block gets no block; there is no
    fallback to the second nearest.
    """

    def label_locations() -> tuple[DataFrame, DataFrame]:
        located_victims, locations = _locate_and_label(victims, gazetteer)
        locations = materialize_if_large(locations.drop("x", "y"), compact=True)
        return located_victims, locations.selectExpr("*", *projected_xy_columns())

    (located_victims, locations), _ = run_concurrently(
        victims.sparkSession, label_locations, lambda: gazetteer.block_lines
    )
    locations = _join_nearest_blocks(
        locations, gazetteer, long_blocks, only="neighborhood IS NOT NULL"
    )
    return _join_place_attributes(located_victims, locations)


def with_street(victims: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add only the nearest block, as in `with_areas_and_street`, to already located victims."""
    locations = _join_nearest_blocks(distinct_places(victims), gazetteer).select(
        *LOCATION_COLUMNS, "segment_id", *BLOCK_KEY
    )
    return lookup_join(victims, materialize(locations, compact=True), LOCATION_COLUMNS)


def blocks_nearby(
    victims: DataFrame, gazetteer: Gazetteer, radius_ft: float = STREET_RADIUS_FT
) -> DataFrame:
    """Return the victim and block pairs closer than `radius_ft`, with their `distance`.

    Only victims whose original coordinates are inside the city are included.
    """
    city, line_index = run_concurrently(
        victims.sparkSession, lambda: gazetteer.city, lambda: gazetteer.block_lines
    )
    points = filter_inside_city(victims, city).select("cartodb_id", "x", "y")
    return line_index.within(materialize_if_large(points), radius_ft)


def find_off_street_victims(
    victims: DataFrame, gazetteer: Gazetteer, radius_ft: float = STREET_RADIUS_FT
) -> DataFrame:
    """Return victims at least `radius_ft` from every block, along with their nearest block.

    Uses the original coordinates, even if they are outside the city.
    """
    off_street = gazetteer.block_lines.nearest(distinct_places(victims)).filter(
        f"distance >= {radius_ft}"
    )
    return lookup_join(victims, off_street, LOCATION_COLUMNS, "inner")


def reports_in_areas(crime_incidents: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each crime report to every feature that contains it, with the match count per layer."""
    reports = (
        crime_incidents.selectExpr("objectid", *valid_lon_lat_columns("geom"))
        .dropna()
        .distinct()
    )
    points = materialize_if_large(
        reports.selectExpr("objectid", *projected_xy_columns())
    )
    matches = AreaIndex(boundary_layers(boundaries)).containing(points)
    return matches.selectExpr(
        "objectid",
        "feature_id",
        "layer",
        "n_matches",
        "feature_id = first_id AS is_first",
    )


def _keyed_reports(crime_incidents: DataFrame) -> DataFrame:
    reports = select_features(
        crime_incidents, ["objectid", "dc_key"], where="dc_key IS NOT NULL"
    )
    key_expr = f"{normalize_integer_string('dc_key')} AS dc_key"
    return evaluate_once(
        reports.selectExpr("objectid", key_expr, *valid_lon_lat_columns("geom")),
        "dc_key",
    )


def _first_reports(reports: DataFrame) -> DataFrame:
    first_location = named_exprs(
        lon="min_by(lon, objectid)", lat="min_by(lat, objectid)"
    )
    return reports.groupBy("dc_key").agg(*first_location)


def _resolve_fallback_locations(masked: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Look up fallback coordinates for victims not inside the city and materialize the result."""
    unlocated = materialize(masked.filter("NOT inside"))
    repaired, metrics = materialize_with_metrics(
        lookup_join(
            unlocated.drop("inside", *LOCATION_COLUMNS),
            gazetteer.first_reports(unlocated),
            ["dc_key"],
        ).selectExpr("*", "IF(lon IS NULL, 'none', 'fallback') AS source"),
        missing="count(*)",
        filled="count(lon)",
    )
    log.info(
        "%(missing)d victims are not inside the city; crime reports locate %(filled)d",
        metrics,
    )
    return repaired


def _union_with_own_points(masked: DataFrame, repaired: DataFrame) -> DataFrame:
    inside_city = masked.filter("inside")
    return inside_city.selectExpr("* EXCEPT (inside)", "'own' AS source").unionByName(
        repaired
    )


def _locate_and_label(
    victims: DataFrame, gazetteer: Gazetteer
) -> tuple[DataFrame, DataFrame]:
    """Return the victims with repaired coordinates, and their distinct locations with area labels.

    The input is evaluated and tested against the city limits only once.
    """

    def locate_victims() -> DataFrame:
        masked = materialize(mask_outside_city(victims, gazetteer.city), compact=True)
        return _union_with_own_points(
            masked, _resolve_fallback_locations(masked, gazetteer)
        )

    located_victims, area_index = run_concurrently(
        victims.sparkSession, locate_victims, lambda: gazetteer.areas
    )
    return located_victims, area_index.label(distinct_places(located_victims), LAYERS)


def _join_nearest_blocks(
    locations: DataFrame,
    gazetteer: Gazetteer,
    long_blocks: bool = False,
    only: str = "true",
) -> DataFrame:
    locations = gazetteer.block_lines.nearest(locations, only=only).withColumnRenamed(
        "segment_id", "nearest"
    )
    blocks = gazetteer.blocks.table.filter("true" if long_blocks else IS_SHORT)
    blocks = blocks.selectExpr(
        "segment_id AS nearest", "segment_id", *BLOCK_KEY, "length_ft"
    )
    return lookup_join(locations, blocks, ["nearest"]).drop("nearest")


def _join_place_attributes(
    located_victims: DataFrame, locations: DataFrame
) -> DataFrame:
    return lookup_join(located_victims, locations, LOCATION_COLUMNS).selectExpr(
        "* EXCEPT (lon, lat, x, y)",
        "IF(neighborhood IS NULL, NULL, lon) AS lon",
        "IF(neighborhood IS NULL, NULL, lat) AS lat",
    )
