"""GeoJSON layers: features read into declared column types, unusable ones reported.

Spark's JSON reader takes the files apart and ``from_json`` applies the types, so nothing
leaves the JVM. A file that holds one feature collection is read by one task. A layer too
large for that can be written with one feature on each line and read with ``lines=True``;
its files are then split like any other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefeatures.plans.outputs import worked_out, write_table
from sitefeatures.sources.tables import POINT, POLYGON

FEATURE = "geometry STRING, properties STRING"
ROOT = f"type STRING, {FEATURE}, features ARRAY<STRUCT<geometry: STRING, properties: STRING>>"


def _position_ok(p: Column) -> Column:
    """Whether a position begins with two finite numbers."""
    finite = [F.coalesce(F.abs(F.get(p, F.lit(i))) < float("inf"), F.lit(False)) for i in (0, 1)]
    return finite[0] & finite[1]


def _as_point(p: Column) -> Column:
    return F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))


def _point(kind: Column, coordinates: Column) -> Column:
    position = F.from_json(coordinates, "array<double>")
    return F.when((kind == "Point") & _position_ok(position), _as_point(position))


def _polygon(kind: Column, coordinates: Column) -> Column:
    """All rings of a Polygon or MultiPolygon; each must be closed and have four positions or more."""
    one = F.from_json(coordinates, "array<array<array<double>>>")
    many = F.flatten(F.from_json(coordinates, "array<array<array<array<double>>>>"))
    rings = F.when(kind == "Polygon", one).when(kind == "MultiPolygon", many)
    points = F.transform(rings, lambda ring: F.transform(ring, _as_point))
    sound = F.forall(rings, lambda ring: F.coalesce((F.size(ring) >= 4) & F.forall(ring, _position_ok), F.lit(False)))
    closed = F.forall(points, lambda ring: F.get(ring, F.lit(0)) == F.element_at(ring, -1))
    return F.when((F.size(rings) > 0) & sound, F.when(closed, points))


def read_features(spark: SparkSession, path: str, schema: T.StructType, id_column: str,
                  geometry_column: str = "geom", lines: bool = False) -> DataFrame:
    """One row per feature with the columns of ``schema`` and ``problem``.

    The type of ``geometry_column`` says what the layer holds: points, or polygons as lists of
    rings. Every other column is a property of that name; a missing one is null. ``problem`` is
    null for a good feature, else the first of 'no geometry', 'bad geometry' (another kind, or
    positions that aren't lists of numbers with two finite ones first) and 'bad value' (a property doesn't fit its
    type; text is never taken for a number). Such rows keep only their id, if that can be read.
    Files are in UTF-8; one that isn't JSON is an error. Other members and properties are ignored.
    """
    shapes = {POINT.simpleString(): _point, POLYGON.simpleString(): _polygon}
    as_shape = shapes[schema[geometry_column].dataType.simpleString()]
    columns = [f for f in schema if f.name != geometry_column]
    if lines:
        root = spark.read.schema(ROOT).json(path, mode="FAILFAST")
    else:
        # The reader for JSON over many lines goes back to the file for each geometry and each set of properties.
        text = F.ltrim(F.col("value"), F.lit("\ufeff"))
        root = spark.read.text(path, wholetext=True).select(
            F.inline(F.from_json(text, f"ARRAY<STRUCT<{ROOT}>>", {"mode": "FAILFAST"})))
    alone = F.when(F.col("type") == "Feature", F.array(F.struct("geometry", "properties")))
    features = root.select(F.explode(F.coalesce(alone, "features")).alias("f")).select("f.*")
    typed = T.StructType([T.StructField(f.name, f.dataType) for f in columns])
    read = features.select(
        F.from_json("geometry", "type STRING, coordinates STRING").alias("shape"),
        F.from_json("properties", typed).alias("value"),
        F.from_json("properties", "map<string,string>").alias("text"))
    misfits = [F.col("text").getItem(f.name).isNotNull() & F.col("value").getField(f.name).isNull() for f in columns]
    read = read.withColumn("point", as_shape(F.col("shape.type"), F.col("shape.coordinates")))
    problem = (F.when(F.col("shape").isNull(), "no geometry").when(F.col("point").isNull(), "bad geometry")
               .when(F.exists(F.array(*misfits), lambda bad: bad), "bad value"))
    read = read.withColumn("problem", problem)
    good = F.col("problem").isNull()
    value = {f.name: F.col("value").getField(f.name) for f in columns}
    out = [F.when(good, F.col("point")) if name == geometry_column
           else value[name] if name == id_column else F.when(good, value[name]) for name in schema.names]
    return read.select(*[c.alias(name) for c, name in zip(out, schema.names)], "problem")


def ingest_layer(spark: SparkSession, path: str, schema: T.StructType, id_column: str, out_dir: str,
                 geometry_column: str = "geom", lines: bool = False) -> DataFrame:
    """Read a GeoJSON layer, write its good features as ``layer`` and the ids of others as ``layer_quarantine``."""
    found = worked_out(read_features(spark, path, schema, id_column, geometry_column, lines))
    write_table(found.where("problem IS NULL").drop("problem"), f"{out_dir}/layer")
    write_table(found.where("problem IS NOT NULL").select(id_column, "problem"), f"{out_dir}/layer_quarantine")
    return found
