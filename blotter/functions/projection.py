"""Coordinate transforms between longitude/latitude, State Plane feet and Web Mercator.

The conic formulas follow Snyder, "Map Projections: A Working Manual" (USGS Professional
Paper 1395), chapter 15.
"""

from __future__ import annotations

import math

from blotter.functions.geometry import point
from blotter.functions.sql import double


class LambertConic:
    """An ellipsoidal Lambert conformal conic projection with two northern standard parallels."""

    def __init__(
        self,
        semi_major_metres: float,
        inverse_flattening: float,
        parallels: tuple[float, float],
        origin_lon: float,
        origin_lat: float,
        false_easting: float,
        false_northing: float,
        metres_per_unit: float,
    ):
        flattening = 1 / inverse_flattening
        self._e = math.sqrt(flattening * (2 - flattening))
        (m1, t1), (m2, t2) = map(self._parallel, parallels)
        self._cone = math.log(m1 / m2) / math.log(t1 / t2)
        self._scale = (
            semi_major_metres / metres_per_unit * m1 / (self._cone * t1**self._cone)
        )
        self._origin_lon = origin_lon
        self._apex_x = false_easting
        self._apex_y = (
            false_northing + self._scale * self._parallel(origin_lat)[1] ** self._cone
        )

    def _parallel(self, lat: float) -> tuple[float, float]:
        phi = math.radians(lat)
        e_sin = self._e * math.sin(phi)
        m = math.cos(phi) / math.sqrt(1 - e_sin**2)
        t = math.tan(math.pi / 4 - phi / 2) / ((1 - e_sin) / (1 + e_sin)) ** (
            self._e / 2
        )
        return m, t

    def forward(self, lon: str, lat: str) -> tuple[str, str]:
        """Project to x and y, wrapping the offset from the central meridian to [-180, 180]."""
        e_sin = f"{double(self._e)} * sin(radians({lat}))"
        t = (
            f"tan(pi() / 4 - radians({lat}) / 2)"
            f" / pow((1 - {e_sin}) / (1 + {e_sin}), {double(self._e / 2)})"
        )
        radius = f"{double(self._scale)} * pow({t}, {double(self._cone)})"
        delta_lon = f"({lon} - {double(self._origin_lon)})"
        angle = f"{double(self._cone)} * radians({delta_lon} - 360 * rint({delta_lon} / 360))"
        return (
            f"({double(self._apex_x)} + {radius} * sin({angle}))",
            f"({double(self._apex_y)} - {radius} * cos({angle}))",
        )

    def inverse(self, x: str, y: str) -> tuple[str, str]:
        """Convert x and y to longitude and latitude, using the conformal latitude series."""
        offsets = f"{x} - {double(self._apex_x)}, {double(self._apex_y)} - {y}"
        t = f"pow(hypot({offsets}) / {double(self._scale)}, {double(1 / self._cone)})"
        chi = f"(pi() / 2 - 2 * atan({t}))"
        e2, e4, e6, e8 = (self._e**power for power in (2, 4, 6, 8))
        coefficients = {
            2: e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            4: 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            6: 7 * e6 / 120 + 81 * e8 / 1120,
            8: 4279 * e8 / 161280,
        }
        series = " + ".join(
            f"{double(c)} * sin({k} * {chi})" for k, c in coefficients.items()
        )
        lon = f"({double(self._origin_lon)} + degrees(atan2({offsets}) / {double(self._cone)}))"
        return f"({lon} - 360 * rint({lon} / 360))", f"degrees({chi} + {series})"


# EPSG:2272, NAD83 / Pennsylvania South in US survey feet. NAD83 is treated as equivalent to WGS84.
STATE_PLANE = LambertConic(
    semi_major_metres=6378137.0,
    inverse_flattening=298.257222101,
    parallels=(39 + 56 / 60, 40 + 58 / 60),
    origin_lon=-77.75,
    origin_lat=39 + 20 / 60,
    false_easting=1968500.0,
    false_northing=0.0,
    metres_per_unit=1200 / 3937,
)


def is_valid_location(location: str) -> str:
    """Check whether a lon/lat point can be projected: non-null, finite and in range."""
    return f"coalesce(abs({location}.x) <= 180 AND abs({location}.y) < 90, false)"


def valid_lon_lat_columns(location: str) -> list[str]:
    """Return `lon` and `lat` columns for a point in degrees, both null if it is invalid."""
    return [
        f"IF({is_valid_location(location)}, {location}.x, NULL) AS lon",
        f"IF({is_valid_location(location)}, {location}.y, NULL) AS lat",
    ]


def projected_xy_columns(lon: str = "lon", lat: str = "lat") -> list[str]:
    """Return `x` and `y` columns in State Plane feet."""
    x, y = STATE_PLANE.forward(lon, lat)
    return [f"{x} AS x", f"{y} AS y"]


def to_feet(vertex: str) -> str:
    """Project a lon/lat point to State Plane feet."""
    return point(*STATE_PLANE.forward(f"{vertex}.x", f"{vertex}.y"))


def to_degrees(vertex: str) -> str:
    """Convert a point in State Plane feet to lon/lat degrees."""
    return point(*STATE_PLANE.inverse(f"{vertex}.x", f"{vertex}.y"))


def web_mercator_to_feet(vertex: str) -> str:
    """Reproject a point from EPSG:3857 (spherical, equatorial radius) to State Plane feet."""
    scaled_x, scaled_y = (f"{vertex}.{axis} / 6378137D" for axis in "xy")
    return point(
        *STATE_PLANE.forward(f"degrees({scaled_x})", f"degrees(atan(sinh({scaled_y})))")
    )


def to_web_mercator(lon: str, lat: str) -> tuple[str, str]:
    """Return Web Mercator coordinates normalized to [0, 1], with x increasing east and y south."""
    return f"(({lon} + 180) / 360)", f"((1 - asinh(tan(radians({lat}))) / pi()) / 2)"
