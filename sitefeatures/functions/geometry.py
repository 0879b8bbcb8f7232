"""Geometry as Spark column expressions.

Points are ``struct<x, y>`` (longitude, latitude in degrees) and polygons are
``array<array<point>>``, a list of rings. Every function here returns a
JVM-side expression built from Spark SQL higher-order array functions and
arithmetic, so no Python runs per row. Arguments are SQL expressions given as
text (usually a column name); builders such as :func:`haversine_sql` return SQL
text to compose, and the public wrappers return a ``Column``. Composing SQL text
keeps plan construction to one JVM call per expression, however large.

Conventions
-----------
* Regions follow the even-odd rule over all rings: a point is inside when a ray
  from it crosses the rings an odd number of times. Holes and separate parts
  need no ring-role flags, and ring orientation does not matter.
* Containment includes the boundary: a point on any ring edge or vertex is in.
* Areas and centroids are planar in longitude/latitude degrees.
* Distances are great-circle on a sphere of radius 6,371,008.8 m (the mean
  Earth radius), computed with the haversine formula.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
# Web Mercator (EPSG:3857) sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0

_ids = itertools.count()


def _v(prefix: str = "v") -> str:
    """A fresh lambda variable name, so nested lambdas never shadow each other."""
    return f"{prefix}_{next(_ids)}"


def _q(name: str) -> str:
    """Quote a plain column name for SQL text; expressions pass through."""
    if name.replace("_", "").isalnum():
        return f"`{name}`"
    return name


def col_sql(name: str) -> str:
    return _q(name)


# ---------------------------------------------------------------- projections

def mercator_point_sql(p: str) -> str:
    r = MERCATOR_RADIUS_M
    return (f"named_struct('x', degrees({p}.x / {r!r}D), "
            f"'y', degrees(2.0D * atan(exp({p}.y / {r!r}D)) - {math.pi / 2!r}D))")


def mercator_to_wgs84(geom: str) -> Column:
    """EPSG:3857 metres to EPSG:4326 degrees for a point column (null stays null)."""
    g = _q(geom)
    return F.expr(f"CASE WHEN {g} IS NULL THEN NULL ELSE {mercator_point_sql(g)} END")


def mercator_polygon_sql(geom: str) -> str:
    r, p = _v("r"), _v("p")
    return f"transform({geom}, {r} -> transform({r}, {p} -> {mercator_point_sql(p)}))"


def close_rings_sql(geom: str) -> str:
    r = _v("r")
    return (f"transform({geom}, {r} -> CASE WHEN size({r}) > 0 AND "
            f"(element_at({r}, 1).x != element_at({r}, -1).x OR element_at({r}, 1).y != element_at({r}, -1).y) "
            f"THEN concat({r}, slice({r}, 1, 1)) ELSE {r} END)")


# ---------------------------------------------------------------- edges, bbox

def ring_edges_sql(ring: str) -> str:
    """Edges of a ring as ``struct<ax, ay, bx, by>``, including the closing edge.

    For a closed ring the closing edge has zero length and changes nothing.
    """
    a, b = _v("a"), _v("b")
    nxt = f"concat(slice({ring}, 2, greatest(size({ring}) - 1, 0)), slice({ring}, 1, 1))"
    return (f"zip_with({ring}, {nxt}, ({a}, {b}) -> named_struct("
            f"'ax', {a}.x, 'ay', {a}.y, 'bx', {b}.x, 'by', {b}.y))")


def polygon_edges_sql(geom: str) -> str:
    r = _v("r")
    return f"flatten(transform({geom}, {r} -> {ring_edges_sql(r)}))"


def polygon_edges(geom: str) -> Column:
    """All edges of all rings of a polygon, flattened."""
    return F.expr(polygon_edges_sql(_q(geom)))


def bbox_sql(geom: str) -> str:
    p = _v("p")
    pts = f"flatten({geom})"
    return (f"named_struct('minx', array_min(transform({pts}, {p} -> {p}.x)), "
            f"'miny', array_min(transform({pts}, {p} -> {p}.y)), "
            f"'maxx', array_max(transform({pts}, {p} -> {p}.x)), "
            f"'maxy', array_max(transform({pts}, {p} -> {p}.y)))")


def bbox(geom: str) -> Column:
    """``struct<minx, miny, maxx, maxy>`` over all vertices of a polygon."""
    return F.expr(bbox_sql(_q(geom)))


# ---------------------------------------------------------------- containment

def _crosses_sql(e: str, px: str, py: str) -> str:
    """A ray from (px, py) towards +x crosses edge e (half-open in y)."""
    return (f"(({e}.ay > {py}) != ({e}.by > {py}) AND "
            f"{px} < {e}.ax + ({py} - {e}.ay) * ({e}.bx - {e}.ax) / ({e}.by - {e}.ay))")


def _on_edge_sql(e: str, px: str, py: str) -> str:
    return (f"(({e}.bx - {e}.ax) * ({py} - {e}.ay) - ({e}.by - {e}.ay) * ({px} - {e}.ax) = 0 "
            f"AND {px} >= least({e}.ax, {e}.bx) AND {px} <= greatest({e}.ax, {e}.bx) "
            f"AND {py} >= least({e}.ay, {e}.by) AND {py} <= greatest({e}.ay, {e}.by))")


def crossings_sql(edges: str, px: str, py: str) -> str:
    acc, e = _v("acc"), _v("e")
    return (f"aggregate({edges}, 0, ({acc}, {e}) -> {acc} + "
            f"CASE WHEN {_crosses_sql(e, px, py)} THEN 1 ELSE 0 END)")


def on_boundary_sql(edges: str, px: str, py: str) -> str:
    e = _v("e")
    return f"exists({edges}, {e} -> {_on_edge_sql(e, px, py)})"


def edges_contain_sql(edges: str, px: str, py: str) -> str:
    """Point-in-region over a flat edge array: on the boundary, or odd crossings."""
    return f"({on_boundary_sql(edges, px, py)} OR {crossings_sql(edges, px, py)} % 2 = 1)"


def edges_contain(edges: str, pt: str) -> Column:
    p = _q(pt)
    return F.expr(edges_contain_sql(_q(edges), f"{p}.x", f"{p}.y"))


def contains(geom: str, pt: str) -> Column:
    """Whether polygon ``geom`` contains point ``pt`` (even-odd, boundary included)."""
    p = _q(pt)
    return F.expr(edges_contain_sql(polygon_edges_sql(_q(geom)), f"{p}.x", f"{p}.y"))


# ---------------------------------------------------------------- area, centroid

def with_area_centroid(df: DataFrame, geom: str = "geom", out: str = "ac") -> DataFrame:
    """Add ``out = struct<area, cx, cy>``: even-odd region area (square degrees) and centroid.

    Rings may nest, touch, overlap or cross, in any direction. A region of zero area gives
    null cx and cy, a missing or empty polygon a null struct.
    """
    from sitefeatures.functions import regions as R
    g = _q(geom)
    # Out of an exploded array of one, the edges are worked out once a row; as plain columns
    # every later filter and field access would work them out again.
    df = df.withColumn(f"_{out}_e", F.explode(F.array(F.expr(
        f"CASE WHEN size({g}) > 0 THEN {R.signed_edges_sql(g)} END"))))
    expr = f"CASE WHEN `_{out}_e` IS NOT NULL THEN {R.area_centroid_sql(f'`_{out}_e`')} END"
    return df.withColumn(out, F.explode(F.array(F.expr(expr)))).drop(f"_{out}_e")


def with_centroid(df: DataFrame, geom: str = "geom", out: str = "centre") -> DataFrame:
    """Add ``out``: the area centroid point of polygon ``geom`` (null for zero area)."""
    tmp = f"_{out}_ac"
    df = with_area_centroid(df, geom, tmp)
    return df.withColumn(out, F.expr(
        f"CASE WHEN `{tmp}`.cx IS NULL THEN NULL "
        f"ELSE named_struct('x', `{tmp}`.cx, 'y', `{tmp}`.cy) END")).drop(tmp)


# ---------------------------------------------------------------- distance

def haversine_sql(a: str, b: str) -> str:
    """Great-circle distance in metres between two point expressions (degrees)."""
    return (f"({2.0 * EARTH_RADIUS_M!r}D * asin(least(1.0D, sqrt("
            f"pow(sin(radians({b}.y - {a}.y) / 2), 2) + "
            f"cos(radians({a}.y)) * cos(radians({b}.y)) * pow(sin(radians({b}.x - {a}.x) / 2), 2)))))")


def haversine_m(a: str, b: str) -> Column:
    return F.expr(haversine_sql(_q(a), _q(b)))
