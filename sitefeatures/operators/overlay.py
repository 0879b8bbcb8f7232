"""Polygon overlay: pairs of regions that may meet, and the exact area they share.

Pairs whose bounding boxes overlap are found with a grid-cell equi join; a pair is kept only in
the cell holding the lower-left corner of the two boxes' overlap, so each pair appears once
without a global distinct. The shared area of two even-odd regions is a column expression over
their signed edges (see :mod:`sitefeatures.functions.regions`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.functions import regions as R

# Overlaps below this share of the smaller region are rounding noise of borders that touch.
TOUCHING = 1e-11


def with_region(df: DataFrame, geom: str = "geom", out: str = "region") -> DataFrame:
    """Add ``out = struct<box, edges, area>``, worked out once a row; rows without a polygon go."""
    g = G.col_sql(geom)
    edges, numbers, box = f"_{out}_edges", f"_{out}_numbers", G._v("box")
    # Exploded arrays of one are worked out once a row. They hold no struct, whose fields the
    # optimiser would try to read from below the explode.
    df = df.where(F.expr(f"{g} IS NOT NULL AND size(flatten({g})) > 0"))
    df = df.withColumn(edges, F.explode(F.array(F.expr(R.signed_edges_sql(g)))))
    df = df.withColumn(numbers, F.explode(F.array(F.expr(R.let_sql(
        G.bbox_sql(g), box, f"array({box}.minx, {box}.miny, {box}.maxx, {box}.maxy, ({R.area_centroid_sql(edges)}).area)")))))
    sides = ", ".join(f"'{side}', {numbers}[{i}]" for i, side in enumerate(("minx", "miny", "maxx", "maxy")))
    return df.withColumn(out, F.expr(
        f"named_struct('box', named_struct({sides}), 'edges', {edges}, 'area', {numbers}[4])")).drop(edges, numbers)


def overlap_area(a: str, b: str) -> Column:
    """Shared area (square degrees) of two region columns, 0 for regions that only touch."""
    area, v = R.overlap_area_sql(f"{a}.edges", f"{b}.edges", f"{b}.box", f"{b}.area"), G._v("v")
    return F.expr(R.let_sql(area, v, f"CASE WHEN {v} > {TOUCHING!r}D * least({a}.area, {b}.area) THEN {v} ELSE 0.0D END"))


def region_pairs(left: DataFrame, right: DataFrame, left_region: str, right_region: str,
                 cell: float | None = None) -> DataFrame:
    """Pairs of rows whose regions' bounding boxes overlap (each pair once)."""
    if cell is None:
        box = f"{left_region}.box"
        side = left.agg(F.expr(f"avg(greatest({box}.maxx - {box}.minx, {box}.maxy - {box}.miny))")).first()[0] or 1.0
        cell = max(side, 1e-6) if math.isfinite(side) else 1.0
    s = repr(float(cell)) + "D"

    def cells(df: DataFrame, region: str, tag: str) -> DataFrame:
        b = f"{region}.box"
        return df.withColumn(f"_c{tag}", F.expr(
            f"explode(flatten(transform(sequence(CAST(floor({b}.minx / {s}) AS BIGINT), "
            f"CAST(floor({b}.maxx / {s}) AS BIGINT)), cx -> transform(sequence("
            f"CAST(floor({b}.miny / {s}) AS BIGINT), CAST(floor({b}.maxy / {s}) AS BIGINT)), "
            f"cy -> named_struct('cx', cx, 'cy', cy)))))"))

    pairs = cells(left, left_region, "l").join(cells(right, right_region, "r"), F.expr("_cl.cx = _cr.cx AND _cl.cy = _cr.cy"))
    l, r = f"{left_region}.box", f"{right_region}.box"
    return pairs.where(F.expr(
        f"{l}.minx <= {r}.maxx AND {r}.minx <= {l}.maxx AND {l}.miny <= {r}.maxy AND {r}.miny <= {l}.maxy "
        f"AND _cl.cx = CAST(floor(greatest({l}.minx, {r}.minx) / {s}) AS BIGINT) "
        f"AND _cl.cy = CAST(floor(greatest({l}.miny, {r}.miny) / {s}) AS BIGINT)")).drop("_cl", "_cr")
