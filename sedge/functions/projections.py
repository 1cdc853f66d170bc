"""Map projections with a shared implementation for numpy arrays and Spark columns.

A transformation is a list of steps. Each step maps one tuple of values to the next using the math
functions of ``m``, which is ``numpy`` or ``pyspark.sql.functions``. The formulas follow
Snyder (1987) for Albers and Mercator, and Karney (2011, 2024) for the series expansions.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LON_LAT = 4326
WEB_MERCATOR = 3857
CONUS_ALBERS = 5070
BRITISH_GRID = 27700


class Ellipsoid(NamedTuple):
    major: float
    minor: float

    @property
    def eccentricity(self) -> float:
        return (
            math.sqrt((self.major - self.minor) * (self.major + self.minor))
            / self.major
        )

    @property
    def third_flattening(self) -> float:
        return (self.major - self.minor) / (self.major + self.minor)


GRS80 = Ellipsoid(6378137.0, 6378137.0 * (1 - 1 / 298.257222101))
WGS84 = Ellipsoid(6378137.0, 6378137.0 * (1 - 1 / 298.257223563))
AIRY_1830 = Ellipsoid(6377563.396, 6356256.909)

# Series coefficients: row k multiplies sin(2k * angle), column j the j-th power of the third flattening.
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)
_CONFORMAL_TO_GEODETIC = ((2, -2 / 3, -2), (0, 7 / 3, -8 / 5), (0, 0, 56 / 15))
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16),
    (0, 13 / 48, -3 / 5),
    (0, 0, 61 / 240),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96),
    (0, -1 / 48, -1 / 15),
    (0, 0, -17 / 480),
)

# Helmert transformation parameters from OSGB36 to WGS84, in the position vector convention.
_HELMERT_TRANSLATION_METRES = (446.448, -125.157, 542.060)
_HELMERT_ROTATION_ARCSECONDS = (0.150, 0.247, 0.842)
_HELMERT_SCALE_PPM = -20.489


def _series_terms(series: tuple, ellipsoid: Ellipsoid) -> list[tuple[int, float]]:
    n = ellipsoid.third_flattening
    return [
        (2 * k, sum(c * n**j for j, c in enumerate(row, 1)))
        for k, row in enumerate(series, 1)
    ]


class Albers:
    """Albers equal-area conic projection for a region in the northern hemisphere."""

    def __init__(
        self,
        ellipsoid: Ellipsoid,
        parallels: tuple[float, float],
        lon: float,
        lat: float,
    ):
        self.ellipsoid, self.lon = ellipsoid, lon
        sin_parallels = [math.sin(math.radians(parallel)) for parallel in parallels]
        squared_radii = [
            (1 - sin_lat**2) / (1 - (ellipsoid.eccentricity * sin_lat) ** 2)
            for sin_lat in sin_parallels
        ]
        authalic_q = [self._zone(math, sin_lat) for sin_lat in sin_parallels]
        self.cone = (squared_radii[0] - squared_radii[1]) / (
            authalic_q[1] - authalic_q[0]
        )
        self.constant = squared_radii[0] + self.cone * authalic_q[0]
        self.apex = self._polar(math, lon, lat)[0]
        self.forward, self.inverse = [self._polar, self._plane], [
            self._authalic,
            self._geodetic,
        ]

    def _zone(self, m, sin_lat):
        e = self.ellipsoid.eccentricity
        e_sin = e * sin_lat
        return (1 - e * e) * (
            sin_lat / (1 - e_sin * e_sin) + m.log((1 + e_sin) / (1 - e_sin)) / (2 * e)
        )

    def _polar(self, m, lon, lat):
        radius = m.sqrt(
            self.constant - self.cone * self._zone(m, m.sin(m.radians(lat)))
        )
        return radius * (self.ellipsoid.major / self.cone), self.cone * m.radians(
            lon - self.lon
        )

    def _plane(self, m, radius, angle):
        return radius * m.sin(angle), self.apex - radius * m.cos(angle)

    def _authalic(self, m, x, y):
        dy = self.apex - y
        authalic_q = (
            self.constant - (x * x + dy * dy) * (self.cone / self.ellipsoid.major) ** 2
        ) / self.cone
        return self.lon + m.degrees(m.atan2(x, dy) / self.cone), m.asin(
            authalic_q / self._zone(math, 1.0)
        )

    def _geodetic(self, m, lon, authalic_lat):
        terms = _series_terms(_AUTHALIC_TO_GEODETIC, self.ellipsoid)
        return lon, m.degrees(
            authalic_lat + sum(c * m.sin(k * authalic_lat) for k, c in terms)
        )


class TransverseMercator:
    """Transverse Mercator projection that maps ``origin`` (lon, lat) to ``false_origin`` (easting, northing)."""

    def __init__(
        self, ellipsoid: Ellipsoid, scale: float, origin: tuple, false_origin: tuple
    ):
        n = ellipsoid.third_flattening
        self.ellipsoid, self.lon = ellipsoid, origin[0]
        self.radius = scale * ellipsoid.major * (1 + n**2 / 4 + n**4 / 64) / (1 + n)
        _, north = self._bend(
            math, _CONFORMAL_TO_RECTIFYING, *self._sphere(math, *origin)
        )
        self.east, self.north = false_origin[0], false_origin[1] - self.radius * north
        self.forward, self.inverse = [self._sphere, self._plane], [
            self._unbend,
            self._geodetic,
        ]

    def _bend(self, m, series, east, north):
        terms = _series_terms(series, self.ellipsoid)
        return (
            east + sum(c * m.cos(k * north) * m.sinh(k * east) for k, c in terms),
            north + sum(c * m.sin(k * north) * m.cosh(k * east) for k, c in terms),
        )

    def _sphere(self, m, lon, lat):
        e = self.ellipsoid.eccentricity
        sin_lat = m.sin(m.radians(lat))
        dlon = m.radians(lon - self.lon)
        tan_conformal = m.sinh(m.atanh(sin_lat) - e * m.atanh(e * sin_lat))
        return m.atanh(
            m.sin(dlon) / m.sqrt(1 + tan_conformal * tan_conformal)
        ), m.atan2(tan_conformal, m.cos(dlon))

    def _plane(self, m, east, north):
        east, north = self._bend(m, _CONFORMAL_TO_RECTIFYING, east, north)
        return self.east + self.radius * east, self.north + self.radius * north

    def _unbend(self, m, x, y):
        east = (x - self.east) / self.radius
        north = (y - self.north) / self.radius
        return self._bend(m, _RECTIFYING_TO_CONFORMAL, east, north)

    def _geodetic(self, m, east, north):
        conformal_lat = m.asin(m.sin(north) / m.cosh(east))
        terms = _series_terms(_CONFORMAL_TO_GEODETIC, self.ellipsoid)
        lat = conformal_lat + sum(c * m.sin(k * conformal_lat) for k, c in terms)
        return self.lon + m.degrees(m.atan2(m.sinh(east), m.cos(north))), m.degrees(lat)


def _datum_shift(
    source: Ellipsoid, target: Ellipsoid, matrix: np.ndarray
) -> list[Callable]:
    """Return the steps that transform lon/lat degrees between datums at height 0, via geocentric (ECEF) coordinates."""

    def to_geocentric(m, lon, lat):
        e2 = source.eccentricity**2
        sin_lat = m.sin(m.radians(lat))
        normal_radius = source.major / m.sqrt(1 - e2 * sin_lat * sin_lat)
        xy_radius = normal_radius * m.cos(m.radians(lat))
        return (
            xy_radius * m.cos(m.radians(lon)),
            xy_radius * m.sin(m.radians(lon)),
            (1 - e2) * normal_radius * sin_lat,
        )

    def apply_helmert(m, x, y, z):
        return tuple(
            a * x + b * y + c * z + offset for a, b, c, offset in matrix[:3].tolist()
        )

    def to_geodetic(m, x, y, z):
        (major, minor), xy_radius = target, m.hypot(x, y)
        reduced_lat = m.atan2(z * major, xy_radius * minor)
        linear_ecc_sq = major**2 - minor**2
        normal_z = z + linear_ecc_sq / minor * m.sin(reduced_lat) ** 3
        normal_xy = xy_radius - linear_ecc_sq / major * m.cos(reduced_lat) ** 3
        return m.degrees(m.atan2(y, x)), m.degrees(m.atan2(normal_z, normal_xy))

    return [to_geocentric, apply_helmert, to_geodetic]


def _helmert_matrix() -> np.ndarray:
    rx, ry, rz = np.radians(_HELMERT_ROTATION_ARCSECONDS) / 3600
    matrix = np.eye(4)
    matrix[:3, :3] = (1 + _HELMERT_SCALE_PPM / 1e6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    )
    matrix[:3, 3] = _HELMERT_TRANSLATION_METRES
    return matrix


def _to_mercator(m, lon, lat):
    return WGS84.major * m.radians(lon), WGS84.major * m.asinh(m.tan(m.radians(lat)))


def _from_mercator(m, x, y):
    return m.degrees(x / WGS84.major), m.degrees(m.atan(m.sinh(y / WGS84.major)))


_CONUS = Albers(GRS80, parallels=(29.5, 45.5), lon=-96.0, lat=23.0)
NATIONAL_GRID = TransverseMercator(
    AIRY_1830, 0.9996012717, (-2.0, 49.0), (400_000.0, -100_000.0)
)

_FROM_DEGREES = {
    LON_LAT: [],
    WEB_MERCATOR: [_to_mercator],
    CONUS_ALBERS: _CONUS.forward,
    BRITISH_GRID: _datum_shift(WGS84, AIRY_1830, np.linalg.inv(_helmert_matrix()))
    + NATIONAL_GRID.forward,
}
_TO_DEGREES = {
    LON_LAT: [],
    WEB_MERCATOR: [_from_mercator],
    CONUS_ALBERS: _CONUS.inverse,
    BRITISH_GRID: NATIONAL_GRID.inverse
    + _datum_shift(AIRY_1830, WGS84, _helmert_matrix()),
}
SRIDS = tuple(_TO_DEGREES)


def get_transform_steps(source_srid: int, target_srid: int) -> list[Callable]:
    """Return the steps that transform coordinates from one EPSG code to another."""
    if source_srid not in SRIDS or target_srid not in SRIDS:
        raise ValueError(
            f"cannot convert from {source_srid} to {target_srid}; the known systems are {SRIDS}"
        )
    return (
        []
        if source_srid == target_srid
        else _TO_DEGREES[source_srid] + _FROM_DEGREES[target_srid]
    )


def transform_coordinates(
    x: np.ndarray, y: np.ndarray, source_srid: int, target_srid: int
) -> tuple:
    """Reproject coordinate arrays; points outside a projection's domain become NaN."""
    coords = (x, y)
    with np.errstate(all="ignore"):
        for step in get_transform_steps(source_srid, target_srid):
            coords = step(np, *coords)
    return coords


def project_points(
    df: DataFrame, x: str, y: str, source_srid: int, target_srid: int, into=("x", "y")
) -> DataFrame:
    """Add the reprojected coordinates as the columns named by ``into``, using only built-in Spark expressions."""
    coords, temp_cols = [F.col(x), F.col(y)], []
    for step_index, step in enumerate(get_transform_steps(source_srid, target_srid)):
        # Store each step's results in temporary columns so that the next step does not duplicate their expressions.
        step_cols = {
            f"_step{step_index}_{i}": value for i, value in enumerate(step(F, *coords))
        }
        df, coords = df.withColumns(step_cols), [F.col(name) for name in step_cols]
        temp_cols += step_cols
    return df.withColumns(dict(zip(into, coords))).drop(*temp_cols)
