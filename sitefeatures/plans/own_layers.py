"""Export of a user's own layers, as they come, in the tables that feature building reads.

Each layer says which columns hold its ids and names, which reference system its coordinates
are in, and which datum transformations lead to WGS84 (the first one is used). Layers may be
stores, competitors and origin areas, one of them or all. Everything is checked before the
first table is written, so a faulty layer leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefeatures.functions import geometry as G
from sitefeatures.functions.projections import CLARKE_1866, known_srid, point_degrees_sql, polygon_degrees_sql
from sitefeatures.plans.datum import Helmert, shift_point, shift_polygon
from sitefeatures.plans.export import write_layers

NAD27_TO_WGS84 = Helmert("NAD27 to WGS84, conterminous United States", -8.0, 160.0, 176.0, 0.0, 0.0, 0.0, 0.0, *CLARKE_1866)


@dataclass(frozen=True)
class OwnLayer:
    """A table with a ``geom`` column of points or polygons; rows without a shape are left out."""

    rows: DataFrame
    id_col: str
    name_col: str | None = None
    srid: int | str = 4326                    # a code, or the column that holds each row's
    transformations: Sequence[Helmert] = ()


@dataclass(frozen=True)
class Target:
    """A table of the export: its columns and whether it holds polygons."""

    name: str
    id_col: str
    name_col: str | None
    polygons: bool


LOCATION = Target("location", "dest_id", None, False)
COMPETITION = Target("location_competition", "comp_dest_id", "comp_brand_name", False)
ORIGINS = Target("origin_geography", "origin_id", None, True)


def _prepare(layer: OwnLayer, target: Target) -> DataFrame:
    """Rows under the target's column names, with ``_stored`` holding them as they came."""
    columns = [layer.id_col, "geom"] + ([layer.name_col] if target.name_col and layer.name_col else [])
    columns += [layer.srid] if isinstance(layer.srid, str) else []
    missing = [c for c in columns if c not in layer.rows.columns]
    if missing or (target.name_col and not layer.name_col):
        raise ValueError(f"layer for {target.name} lacks columns: {missing or 'a name column'}")
    if isinstance(layer.rows.schema["geom"].dataType, T.ArrayType) != target.polygons:
        raise TypeError(f"layer for {target.name} must hold {'polygons' if target.polygons else 'points'}")
    names = [F.col(f"`{layer.name_col}`").alias(target.name_col)] if target.name_col else []
    srid = F.col(f"`{layer.srid}`") if isinstance(layer.srid, str) else F.lit(layer.srid)
    rows = layer.rows.where(F.col("geom").isNotNull()).select(
        F.col(f"`{layer.id_col}`").alias(target.id_col), *names, "geom", srid.cast("int").alias("_srid"),
        F.struct(*[F.col(f"`{c}`") for c in layer.rows.columns]).alias("_stored"))
    unknown = [r[0] for r in rows.where(~known_srid("_srid")).select("_srid").distinct().limit(5).collect()]
    if unknown:
        raise ValueError(f"layer for {target.name} has unknown reference systems: {unknown}")
    return rows


def _to_wgs84(rows: DataFrame, layer: OwnLayer, polygons: bool) -> DataFrame:
    to_degrees, shift = (polygon_degrees_sql, shift_polygon) if polygons else (point_degrees_sql, shift_point)
    first = next(iter(layer.transformations), None)
    degrees = rows.withColumn("_degrees", F.explode(F.array(F.expr(to_degrees("geom", "_srid")))))
    return degrees.withColumn("geom", F.expr(shift("_degrees", first))).drop("_degrees")


def export_layers(out: str, locations: OwnLayer | None = None, competitors: OwnLayer | None = None,
                  origins: OwnLayer | None = None) -> DataFrame:
    """Write the layers given to folders of ``out`` and report every feature written.

    Columns: ``table_name, feature_id``, the source's code and first point as stored
    (``source_srid, source_x, source_y``) and the written shape's bounds. Ids must be filled,
    all digits and unique once exact repeats collapse.
    """
    given = [(layer, target) for layer, target in ((locations, LOCATION), (competitors, COMPETITION), (origins, ORIGINS)) if layer]
    if not given:
        raise ValueError("no layer to export")
    prepared = [(_prepare(layer, target), layer, target) for layer, target in given]
    write_layers({target.name: (_to_wgs84(rows, layer, target.polygons), target.id_col,
                                [c for c in (target.id_col, target.name_col, "geom") if c])
                  for rows, layer, target in prepared}, out)
    return reduce(DataFrame.union, [_written(rows, target, out) for rows, _, target in prepared])


def _written(rows: DataFrame, target: Target, out: str) -> DataFrame:
    first, shape = ("element_at(element_at(geom, 1), 1)", "geom") if target.polygons else ("geom", "array(array(geom))")
    stored = rows.dropDuplicates([target.id_col]).selectExpr(
        target.id_col, "_srid AS source_srid", f"{first}.x AS source_x", f"{first}.y AS source_y")
    bounds = rows.sparkSession.read.parquet(f"{out}/{target.name}").selectExpr(target.id_col, f"{G.bbox_sql(shape)} AS box")
    return bounds.join(stored, target.id_col).selectExpr(
        f"'{target.name}' AS table_name", f"CAST({target.id_col} AS STRING) AS feature_id", "source_srid", "source_x", "source_y",
        "box.minx AS x_min", "box.miny AS y_min", "box.maxx AS x_max", "box.maxy AS y_max")
