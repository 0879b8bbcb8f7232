"""Point-in-polygon join planned as an equi join on grid cells.

A range condition such as "point inside polygon" would plan as a nested-loop
join. Instead each point gets the one grid cell it falls in, and each polygon is
exploded over the cells of its bounding box. For every cell row of a polygon we
keep only the edges that overlap that cell's horizontal band, because a
horizontal ray from a point in the band can only cross those edges. The join is
then an ordinary equi join on ``(cx, cy)`` (broadcast or shuffled, as the
planner and adaptive execution decide from sizes), followed by the exact
even-odd test with boundary inclusion as a residual filter. A point lies in
exactly one cell, so every (point, polygon) pair appears at most once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G

_MIN_CELL = 1e-5
_MAX_CELL = 10.0


def polygon_cell_size(polygons: DataFrame, geom: str = "geom") -> float:
    """Cell side (degrees) for a polygon table, from one global aggregate.

    A typical polygon is cut into about sqrt(vertices) cells per side (2 to 16),
    so that each boundary cell holds only a few edges.
    """
    row = (polygons.where(F.col(geom).isNotNull())
                   .select(G.bbox(geom).alias("bb"), F.size(F.flatten(geom)).alias("nv"))
                   .agg(F.avg(F.greatest(F.col("bb.maxx") - F.col("bb.minx"),
                                         F.col("bb.maxy") - F.col("bb.miny"))).alias("side"),
                        F.avg("nv").alias("nv"))
                   .first())
    side = row["side"] if row and row["side"] else 1.0
    nv = row["nv"] if row and row["nv"] else 4.0
    per_side = min(16.0, max(2.0, math.sqrt(nv)))
    size = side / per_side
    if not math.isfinite(size) or size <= 0:
        size = 1.0
    return min(_MAX_CELL, max(_MIN_CELL, size))


def polygon_cells(polygons: DataFrame, keys: list[str], cell: float, geom: str = "geom") -> DataFrame:
    """Explode polygons into ``(keys..., cx, cy, all_in, edges)`` rows over their bbox cells.

    A cell that no edge touches is wholly inside or wholly outside; outside cells
    are dropped and inside cells get ``all_in = true`` with no edges, so points
    there need no test at all. Boundary cells keep only the band edges that a
    ray from the cell towards +x can meet.
    """
    s = repr(float(cell)) + "D"
    eps = repr(float(cell) * 1e-9) + "D"
    base = (polygons.where(F.col(geom).isNotNull())
                    .select(*keys, G.polygon_edges(geom).alias("_edges"), G.bbox(geom).alias("_bb")))
    bands = base.select(*keys, "_edges", "_bb", F.expr(
        f"explode(sequence(CAST(floor(_bb.miny / {s}) AS BIGINT), CAST(floor(_bb.maxy / {s}) AS BIGINT))) AS cy"))
    lo_y, hi_y = f"(cy * {s} - {eps})", f"((cy + 1) * {s} + {eps})"
    e = G._v("e")
    banded = bands.select(*keys, "cy", "_bb", F.expr(
        f"filter(_edges, {e} -> greatest({e}.ay, {e}.by) >= {lo_y} AND least({e}.ay, {e}.by) <= {hi_y}) AS _band"))
    cells = banded.select(*keys, "cy", "_band", F.expr(
        f"explode(sequence(CAST(floor(_bb.minx / {s}) AS BIGINT), CAST(floor(_bb.maxx / {s}) AS BIGINT))) AS cx"))
    lo_x, hi_x = f"(cx * {s} - {eps})", f"((cx + 1) * {s} + {eps})"
    e1, e2 = G._v("e"), G._v("e")
    right = f"filter(_band, {e1} -> greatest({e1}.ax, {e1}.bx) >= {lo_x})"
    touched = (f"exists(_band, {e2} -> greatest({e2}.ax, {e2}.bx) >= {lo_x} AND least({e2}.ax, {e2}.bx) <= {hi_x} "
               f"AND greatest({e2}.ay, {e2}.by) >= {lo_y} AND least({e2}.ay, {e2}.by) <= {hi_y})")
    cells = cells.select(*keys, "cx", "cy", F.expr(right).alias("_right"), F.expr(touched).alias("_touched"))
    inside_centre = G.edges_contain_sql("_right", f"((cx + 0.5D) * {s})", f"((cy + 0.5D) * {s})")
    classified = cells.select(
        *keys, "cx", "cy",
        F.expr(f"NOT _touched AND {inside_centre}").alias("all_in"),
        F.expr("CASE WHEN _touched THEN _right ELSE filter(_right, x -> false) END").alias("edges"),
        "_touched")
    return classified.where(F.col("_touched") | F.col("all_in")).drop("_touched")


def points_in_polygons(points: DataFrame, polygons: DataFrame, poly_keys: list[str],
                       point_col: str = "geom", poly_geom: str = "geom",
                       cell: float | None = None) -> DataFrame:
    """All (point row, polygon key) pairs where the polygon contains the point.

    Returns the columns of ``points`` plus ``poly_keys``. Points with a null
    location match nothing. Containment: even-odd rule over all rings, boundary
    included, planar in longitude/latitude.
    """
    if cell is None:
        cell = polygon_cell_size(polygons, poly_geom)
    s = repr(float(cell)) + "D"
    cells = polygon_cells(polygons, poly_keys, float(cell), poly_geom)
    p = G.col_sql(point_col)
    # Null points get null cell keys, which an inner equi join never matches.
    pts = (points.withColumn("_cx", F.expr(f"CAST(floor({p}.x / {s}) AS BIGINT)"))
                 .withColumn("_cy", F.expr(f"CAST(floor({p}.y / {s}) AS BIGINT)")))
    joined = pts.join(cells, (pts["_cx"] == cells["cx"]) & (pts["_cy"] == cells["cy"]), "inner")
    hit = joined.where(F.expr(f"all_in OR {G.edges_contain_sql('edges', f'{p}.x', f'{p}.y')}"))
    return hit.select(*[pts[c] for c in points.columns], *[cells[k] for k in poly_keys])


def first_containing(points: DataFrame, point_key: str, polygons: DataFrame, poly_key: str,
                     point_col: str = "geom", out: str | None = None,
                     cell: float | None = None) -> DataFrame:
    """For each point, the lowest ``poly_key`` (in its type's order) of the polygons containing it.

    Returns ``(point_key, out)`` for points inside at least one polygon.
    """
    out = out or poly_key
    pairs = points_in_polygons(points.select(point_key, point_col),
                               polygons.select(F.col(poly_key).alias("_pk"), "geom"),
                               ["_pk"], point_col=point_col, cell=cell)
    return pairs.groupBy(point_key).agg(F.min("_pk").alias(out))
