"""Point pattern analysis of victim locations, independent of blocks and boundaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import cell
from blotter.functions.projection import to_web_mercator
from blotter.functions.sql import double, named_exprs
from blotter.operators.clustering import density_clusters
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import first_per_key
from blotter.operators.recent_nearby import count_recent_nearby
from blotter.plans.summaries import COUNTS
from blotter.plans.victims import filter_non_null
from blotter.storage.scratch import materialize, materialize_if_large

ZOOM_LEVELS = range(8, 19)
HEAT_CELL_FT, HEAT_RADIUS_FT = 200, 600
REPEAT_RADIUS_FT, REPEAT_DAYS = 400, 14
CLUSTER_RADIUS_FT, CLUSTER_VICTIMS = 200, 20
# A single coordinate with this share of all victims is probably a geocoder default.
SUSPICIOUS_SHARE = 0.0015


def frequent_places(victims: DataFrame, share: float = SUSPICIOUS_SHARE) -> DataFrame:
    """Find the exact coordinates that account for at least `share` of geocoded victims.

    A frequent-items sketch with about `1 / share` counters finds candidates with no false
    negatives. The candidates are then counted exactly, with all other locations collapsed into one
    group, so the shuffle size is also bounded.
    """
    geocoded = victims.filter("lon IS NOT NULL").selectExpr(
        "lon", "lat", "xxhash64(lon, lat) AS key"
    )
    (candidate_keys,) = geocoded.freqItems(["key"], share).first()
    is_candidate = F.col("key").isin(candidate_keys)
    return (
        geocoded.groupBy(
            *(F.when(is_candidate, F.col(name)).alias(name) for name in ("lon", "lat"))
        )
        .agg(*named_exprs(n_victims="count(*)"))
        .selectExpr("*", "sum(n_victims) OVER () AS everyone")
        .filter(f"lon IS NOT NULL AND n_victims >= everyone * {double(share)}")
        .drop("everyone")
    )


def tile_counts(victims: DataFrame, zoom_levels: range = ZOOM_LEVELS) -> DataFrame:
    """Count victims and deaths per web map tile, rolling up from the highest zoom level."""
    max_zoom = max(zoom_levels)
    mercator_x, mercator_y = to_web_mercator("lon", "lat")
    return (
        victims.groupBy(
            *named_exprs(
                col=f"floor({1 << max_zoom} * {mercator_x})",
                row=f"floor({1 << max_zoom} * {mercator_y})",
            )
        )
        .agg(*named_exprs(**COUNTS))
        .selectExpr("*", f"explode(array({', '.join(map(str, zoom_levels))})) AS zoom")
        .groupBy(
            "zoom",
            *named_exprs(
                tile_x=f"int(shiftright(col, {max_zoom} - zoom))",
                tile_y=f"int(shiftright(row, {max_zoom} - zoom))",
            ),
        )
        .agg(*named_exprs(n_victims="sum(n_victims)", n_fatal="sum(n_fatal)"))
    )


def heat_map(
    points: DataFrame,
    cell_ft: float = HEAT_CELL_FT,
    radius_ft: float = HEAT_RADIUS_FT,
    min_intensity: float = 0.01,
) -> DataFrame:
    """Compute the quartic kernel density of projected points at grid cell centers."""
    radius_cells = math.ceil(radius_ft / cell_ft - 0.5)
    cell_size = double(cell_ft)
    dx = f"((cell_x + 0.5D) * {cell_size} - x)"
    dy = f"((cell_y + 0.5D) * {cell_size} - y)"
    offsets = f"explode(sequence({-radius_cells}, {radius_cells}))"
    return (
        points.groupBy("x", "y")
        .count()
        .selectExpr("*", f"{offsets} AS over")
        .selectExpr("*", f"{offsets} AS up")
        .selectExpr(
            "*",
            f"{cell('x', cell_ft)} + over AS cell_x",
            f"{cell('y', cell_ft)} + up AS cell_y",
        )
        .selectExpr(
            "*",
            f"1 - ({dx} * {dx} + {dy} * {dy}) / {double(radius_ft**2)} AS closeness",
        )
        .filter("closeness > 0")
        .groupBy("cell_x", "cell_y")
        .agg(*named_exprs(intensity="sum(count * closeness * closeness)"))
        .filter(f"intensity >= {double(min_intensity)}")
    )


def incident_points(victims: DataFrame) -> DataFrame:
    """Return one row per incident, with the projected `x, y` and `day` of its earliest victim."""
    valid_victims = filter_non_null(victims, "dc_key", "incident_at")
    earliest = first_per_key(
        valid_victims.select("dc_key", "x", "y", "incident_at", "cartodb_id"),
        ["dc_key"],
        ["incident_at", "cartodb_id"],
    )
    return earliest.selectExpr("dc_key", "x", "y", "date(incident_at) AS day")


def near_repeats(
    incidents: DataFrame,
    radius_ft: float = REPEAT_RADIUS_FT,
    lookback_days: int = REPEAT_DAYS,
) -> DataFrame:
    """Count nearby incidents in each incident's lookback window, and the days since the latest.

    `incidents` is the output of `incident_points`. Incidents with the same location and day are
    aggregated into one weighted event.
    """
    event_key = ["x", "y", "day_no"]
    incidents = materialize(incidents.selectExpr("*", "unix_date(day) AS day_no"))
    events = materialize_if_large(
        incidents.groupBy(*event_key).agg(*named_exprs(weight="count(*)"))
    )
    prior_counts = count_recent_nearby(events, radius_ft, lookback_days)
    return lookup_join(incidents, prior_counts, event_key).select(
        "dc_key", "day", "n_prior", "days_since"
    )


def cluster_victims(
    victims: DataFrame,
    radius_ft: float = CLUSTER_RADIUS_FT,
    min_victims: int = CLUSTER_VICTIMS,
) -> DataFrame:
    """Assign each victim a `role` and `cluster_id` by density-based clustering on projected `x, y`."""
    points = materialize(victims.select("cartodb_id", "x", "y"))
    locations = points.groupBy("x", "y").agg(
        *named_exprs(weight="count(*)", place_id="min(cartodb_id)")
    )
    clusters = density_clusters(locations, radius_ft, min_victims)
    return lookup_join(points, clusters, ["x", "y"], "inner").drop("x", "y")
