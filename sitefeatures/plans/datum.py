"""Datum shift: move coordinates from a source datum to WGS84.

A datum transformation is given as seven Helmert parameters (position-vector
convention): translations in metres, rotations in arc-seconds and a scale
difference in parts per million. Points are taken to geocentric coordinates on
the source ellipsoid, transformed, and brought back to latitude and longitude
on WGS84 (Bowring's closed form), all as column arithmetic. The first
transformation in the list is applied; with none, coordinates pass unchanged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.plans import layers as L
from sitefeatures.sources.aoi import aoi_regions
from sitefeatures.sources.tables import Tables

# WGS84 ellipsoid: semi-major axis (m) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563


@dataclass(frozen=True)
class Helmert:
    name: str
    tx: float
    ty: float
    tz: float
    rx_sec: float
    ry_sec: float
    rz_sec: float
    ds_ppm: float
    src_a: float = WGS84_A
    src_inv_f: float = WGS84_INV_F


def _shift_point_sql(p: str, h: Helmert) -> str:
    a, f = h.src_a, 1.0 / h.src_inv_f
    e2 = f * (2 - f)
    af, ff = WGS84_A, 1.0 / WGS84_INV_F
    e2f = ff * (2 - ff)
    bf = af * (1 - ff)
    ep2 = (af * af - bf * bf) / (bf * bf)
    sec = math.pi / (180 * 3600)
    rx, ry, rz, s = h.rx_sec * sec, h.ry_sec * sec, h.rz_sec * sec, 1 + h.ds_ppm * 1e-6
    lat, lon = f"radians({p}.y)", f"radians({p}.x)"
    n = f"({a!r}D / sqrt(1 - {e2!r}D * pow(sin({lat}), 2)))"
    x = f"({n} * cos({lat}) * cos({lon}))"
    y = f"({n} * cos({lat}) * sin({lon}))"
    z = f"({n} * (1 - {e2!r}D) * sin({lat}))"
    x2 = f"({h.tx!r}D + {s!r}D * ({x} - {rz!r}D * {y} + {ry!r}D * {z}))"
    y2 = f"({h.ty!r}D + {s!r}D * ({rz!r}D * {x} + {y} - {rx!r}D * {z}))"
    z2 = f"({h.tz!r}D + {s!r}D * (-({ry!r}D) * {x} + {rx!r}D * {y} + {z}))"
    pr = f"sqrt(pow({x2}, 2) + pow({y2}, 2))"
    th = f"atan2({z2} * {af!r}D, {pr} * {bf!r}D)"
    lat2 = (f"atan2({z2} + {ep2 * bf!r}D * pow(sin({th}), 3), "
            f"{pr} - {e2f * af!r}D * pow(cos({th}), 3))")
    return f"named_struct('x', degrees(atan2({y2}, {x2})), 'y', degrees({lat2}))"


def shift_point(p: str, h: Helmert | None) -> str:
    return p if h is None else f"CASE WHEN {p} IS NULL THEN NULL ELSE {_shift_point_sql(p, h)} END"


def shift_polygon(geom: str, h: Helmert | None) -> str:
    if h is None:
        return geom
    r, q = G._v("r"), G._v("q")
    return f"transform({geom}, {r} -> transform({r}, {q} -> {_shift_point_sql(q, h)}))"


def shift_datum(spark: SparkSession, root: str, transformations: list[Helmert] | None = None) -> DataFrame:
    """Store, business, AOI and boundary coordinates moved to WGS84 by the first transformation.

    Returns ``(layer, feature_id, geom, shift_m)``: points come back as
    one-point polygons so that all layers share one column type, and
    ``shift_m`` is the largest great-circle move of any vertex.
    """
    h = (transformations or [None])[0]
    t = Tables(spark, root)
    pt_layers = [
        ("store_sites", L.store_register(t).select(F.col("store_id").alias("feature_id"), "geom")),
        ("businesses", L.businesses_once(t, with_geom_only=False)
         .select(F.col("business_id").cast("string").alias("feature_id"), "geom")),
    ]
    poly_layers = [
        ("aoi", aoi_regions(t.aoi).select(F.col("aoi_id").cast("string").alias("feature_id"), "geom")),
        ("geographies", t.geographies.select(F.col("geo_id").alias("feature_id"), "geom")),
    ]
    out = None
    for name, df in pt_layers:
        moved = df.select(F.lit(name).alias("layer"), "feature_id",
                          F.expr(f"array(array({shift_point('geom', h)}))").alias("geom"),
                          F.expr(f"CASE WHEN geom IS NULL THEN NULL ELSE "
                                 f"{G.haversine_sql('geom', shift_point('geom', h))} END").alias("shift_m"))
        moved = moved.withColumn("geom", F.when(F.col("shift_m").isNull(), F.lit(None)).otherwise(F.col("geom")))
        out = moved if out is None else out.unionByName(moved)
    for name, df in poly_layers:
        q = G._v("q")
        moved = df.select(F.lit(name).alias("layer"), "feature_id",
                          F.expr(shift_polygon("geom", h)).alias("geom"),
                          F.expr(f"array_max(transform(flatten(geom), {q} -> "
                                 f"{G.haversine_sql(q, shift_point(q, h))}))").alias("shift_m"))
        out = out.unionByName(moved)
    return out
