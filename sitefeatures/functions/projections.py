"""Coordinates of common reference systems as degrees, chosen row by row from an EPSG code.

Known are degrees (4326), Web Mercator (3857) and the UTM zones on WGS84 (32601 to 32660 north,
32701 to 32760 south), NAD83 (26901 to 26923) and NAD27 (26701 to 26722). The result stays on
the system's own datum; :mod:`sitefeatures.plans.datum` moves it to another.

UTM is inverted by Krüger's series in the third flattening, to its fourth power, which is
exact to well below a millimetre inside a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.functions.regions import let_sql

# Ellipsoids: semi-major axis in metres and inverse flattening.
WGS84 = (6378137.0, 298.257223563)
GRS80 = (6378137.0, 298.257222101)
CLARKE_1866 = (6378206.4, 294.978698213898)

# Hundreds of the EPSG code: ellipsoid, last zone and northing of the equator.
UTM_SYSTEMS = {267: (CLARKE_1866, 22, 0.0), 269: (GRS80, 23, 0.0), 326: (WGS84, 60, 0.0), 327: (WGS84, 60, 1e7)}
SCALE, EASTING = 0.9996, 500_000.0


def _series(ellipsoid: tuple[float, float]) -> tuple[float, list[float], list[float]]:
    """Rectifying radius, and the terms that undo the projection and the conformal latitude."""
    a, inverse = ellipsoid
    n = 1 / (2 * inverse - 1)
    radius = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    plane = [n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360, n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
             17 * n**3 / 480 - 37 * n**4 / 840, 4397 * n**4 / 161280]
    latitude = [2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45, 7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
                56 * n**3 / 15 - 136 * n**4 / 35, 4279 * n**4 / 630]
    return radius, plane, latitude


def _utm_sql(p: str, zone: str, ellipsoid: tuple[float, float], equator: float) -> str:
    radius, plane, latitude = _series(ellipsoid)
    u, v, c = G._v("u"), G._v("v"), G._v("c")
    scaled = f"named_struct('n', ({p}.y - {equator!r}D) / {SCALE * radius!r}D, 'e', ({p}.x - {EASTING!r}D) / {SCALE * radius!r}D)"
    north = "".join(f" - ({b!r}D) * sin({2 * j} * {u}.n) * cosh({2 * j} * {u}.e)" for j, b in enumerate(plane, 1))
    east = "".join(f" - ({b!r}D) * cos({2 * j} * {u}.n) * sinh({2 * j} * {u}.e)" for j, b in enumerate(plane, 1))
    lat = "".join(f" + ({d!r}D) * sin({2 * j} * {c})" for j, d in enumerate(latitude, 1))
    point = (f"named_struct('x', 6.0D * {zone} - 183 + degrees(atan2(sinh({v}.e), cos({v}.n))), "
             f"'y', {let_sql(f'asin(sin({v}.n) / cosh({v}.e))', c, f'degrees({c}{lat})')})")
    return let_sql(scaled, u, let_sql(f"named_struct('n', {u}.n{north}, 'e', {u}.e{east})", v, point))


def known_srid(srid: str) -> Column:
    """Whether a column holds the code of a known reference system (false for null)."""
    zones = " OR ".join(f"{srid} BETWEEN {code * 100 + 1} AND {code * 100 + last}" for code, (_, last, _) in UTM_SYSTEMS.items())
    return F.expr(f"coalesce({srid} IN (4326, 3857) OR {zones}, false)")


def point_degrees_sql(p: str, srid: str) -> str:
    """A point in degrees; null if the code is unknown."""
    utm = " ".join(f"WHEN {srid} BETWEEN {code * 100 + 1} AND {code * 100 + last} THEN {_utm_sql(p, f'({srid} % 100)', shape, equator)}"
                   for code, (shape, last, equator) in UTM_SYSTEMS.items())
    return f"CASE WHEN {srid} = 4326 OR {p} IS NULL THEN {p} WHEN {srid} = 3857 THEN {G.mercator_point_sql(p)} {utm} END"


def polygon_degrees_sql(geom: str, srid: str) -> str:
    r, p = G._v("r"), G._v("p")
    return f"transform({geom}, {r} -> transform({r}, {p} -> {point_degrees_sql(p, srid)}))"
