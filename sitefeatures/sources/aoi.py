"""Areas of interest: parse raw ring JSON into EPSG:4326 polygons.

The raw ``geom_json`` holds ``{"rings": [[[x, y], ...], ...],
"spatialReference": {"wkid": W}}`` with W 4326 (degrees) or 3857 (Web Mercator
metres). Parsing is one ``from_json`` over the column; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefeatures.functions import geometry as G

RAW_AOI_SCHEMA = T.StructType([
    T.StructField("rings", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    T.StructField("spatialReference", T.StructType([
        T.StructField("wkid", T.IntegerType()),
        T.StructField("latestWkid", T.IntegerType()),
    ])),
])

SUPPORTED_WKIDS = (4326, 3857)


def _parse_sql() -> dict[str, str]:
    r, p, v, r2, r3, r4, r5 = (G._v(n) for n in ("r", "p", "v", "r", "r", "r", "p"))
    rings = "_p.rings"
    well_formed = (f"(_p IS NOT NULL AND {rings} IS NOT NULL AND forall({rings}, {r} -> {r} IS NOT NULL "
                   f"AND forall({r}, {p} -> {p} IS NOT NULL AND size({p}) = 2 "
                   f"AND forall({p}, {v} -> {v} IS NOT NULL AND NOT isnan({v})))))")
    known = "(_p.spatialReference.wkid IN (4326, 3857))"
    pts = f"transform({rings}, {r2} -> transform({r2}, {r5} -> named_struct('x', {r5}[0], 'y', {r5}[1])))"
    geom = f"CASE WHEN _p.spatialReference.wkid = 3857 THEN {G.mercator_polygon_sql(pts)} ELSE {pts} END"
    unclosed = (f"exists({rings}, {r3} -> size({r3}) > 0 AND (element_at({r3}, 1)[0] != element_at({r3}, -1)[0] "
                f"OR element_at({r3}, 1)[1] != element_at({r3}, -1)[1]))")
    short = f"exists({rings}, {r4} -> size({r4}) < 4)"
    return {"well_formed": well_formed, "known": known, "geom": geom, "unclosed": unclosed, "short": short}


def parse_aoi(aoi: DataFrame) -> DataFrame:
    """Parse every AOI row; adds ``srid``, ``geom`` (degrees, stored ring order) and ``problem``.

    ``problem`` is null for a valid row, else the first failing check:
    'bad json', 'unknown srid', 'unclosed ring', 'short ring'.
    ``geom`` is set for every row that parsed with a known srid, rings as stored
    (unclosed rings are left open here; :func:`aoi_regions` closes them).
    """
    q = _parse_sql()
    df = aoi.withColumn("_p", F.from_json(F.col("geom_json"), RAW_AOI_SCHEMA))
    df = df.withColumn("_ok", F.expr(q["well_formed"])).withColumn("_known", F.expr(q["known"]))
    problem = (f"CASE WHEN NOT _ok THEN 'bad json' WHEN NOT coalesce(_known, false) THEN 'unknown srid' "
               f"WHEN {q['unclosed']} THEN 'unclosed ring' WHEN {q['short']} THEN 'short ring' END")
    return (df.withColumn("srid", F.expr("CASE WHEN _p IS NOT NULL THEN _p.spatialReference.wkid END"))
              .withColumn("geom", F.expr(f"CASE WHEN _ok AND coalesce(_known, false) THEN {q['geom']} END"))
              .withColumn("problem", F.expr(problem))
              .drop("_p", "_ok", "_known"))


def aoi_regions(aoi: DataFrame) -> DataFrame:
    """Every usable AOI as ``(aoi_id, geom)`` in degrees with unclosed rings closed.

    Rows whose JSON cannot be read or whose srid is unknown cannot be placed and
    are left out; see :func:`ingest_aoi` for the report of such rows.
    """
    parsed = parse_aoi(aoi.select("aoi_id", "geom_json"))
    return (parsed.where(F.col("geom").isNotNull())
                  .select("aoi_id", F.expr(G.close_rings_sql("geom")).alias("geom")))


def ingest_aoi(aoi: DataFrame) -> DataFrame:
    """One row per AOI with srid, geom (valid rows only), valid flag and problem."""
    parsed = parse_aoi(aoi)
    valid = F.col("problem").isNull()
    return parsed.select(
        "aoi_id", "name", F.col("srid").cast("int").alias("srid"),
        F.when(valid, F.col("geom")).alias("geom"),
        valid.alias("valid"), "problem")
