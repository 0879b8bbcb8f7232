"""Demographic enrichment of arbitrary polygons by area apportionment.

Block groups carry the demographics. A target polygon receives each source's
values weighted by ``w = area(source ∩ target) / area(source)``, which assumes
people are spread evenly inside a block group. The variable catalog says how to
combine each variable: counts add up (Σ w·v), means are weighted by the
catalog's weight variable (Σ w·u·v / Σ w·u), and a category takes the value with
the largest Σ w·u (ties: lower value). Terms with a null value or weight are
skipped; a target with no term gets null.

The catalog is a handful of rows describing the variables (it does not grow
with the data), so it is read to the driver to build the aggregate expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.operators.overlay import overlap_area, region_pairs, with_region
from sitefeatures.plans import layers as L
from sitefeatures.plans.geography import assign_level
from sitefeatures.sources.aoi import aoi_regions
from sitefeatures.sources.tables import Tables


def load_catalog(t: Tables) -> list[dict]:
    return [r.asDict() for r in t.variable_catalog.collect()]


def sources_with_demographics(t: Tables) -> DataFrame:
    """Block groups as ``(src_id, src_region)`` with their demographics."""
    bg = with_region(L.geographies_of_level(t, L.BLOCK_GROUP), "geom", "src_region").select(
        F.col("geo_id").alias("src_id"), "src_region")
    demo = L.demographics(t).withColumnRenamed("geo_id", "src_id")
    return bg.join(demo, "src_id", "left")


def apportion(targets: DataFrame, target_key: str, sources: DataFrame, catalog: list[dict],
              variables: list[str], target_geom: str = "geom") -> DataFrame:
    """Apportion ``variables`` from ``sources`` onto ``targets``; one row per target key.

    ``sources`` needs ``src_id, src_region`` and the variable columns.
    """
    kinds = {c["variable"]: c for c in catalog}
    need = set(variables) | {kinds[v]["weight_variable"] for v in variables
                             if kinds[v]["kind"] != "count" and kinds[v]["weight_variable"]}
    src = sources.select("src_id", "src_region", *sorted(need))
    tgt = with_region(targets.select(target_key, target_geom), target_geom, "tgt_region").drop(target_geom)
    pairs = (region_pairs(tgt, src, "tgt_region", "src_region")
             .withColumn("_ov", F.explode(F.array(overlap_area("tgt_region", "src_region"))))
             .where(F.col("_ov") > 0).withColumn("w", F.expr("_ov / src_region.area"))
             .drop("tgt_region", "src_region")).persist()
    return combine(pairs, targets.select(target_key).distinct(), target_key, catalog, variables)


def combine(pairs: DataFrame, targets: DataFrame, target_key: str, catalog: list[dict],
            variables: list[str]) -> DataFrame:
    """Each target with its rows' ``variables`` combined as the catalog says, rows weighted by ``w``."""
    kinds = {c["variable"]: c for c in catalog}
    numeric = []
    cats = []
    for v in variables:
        kind = kinds[v]["kind"]
        if kind == "count":
            numeric.append(F.sum(F.col("w") * F.col(v)).cast("double").alias(v))
        elif kind == "mean":
            u = kinds[v]["weight_variable"]
            ok = F.col(v).isNotNull() & F.col(u).isNotNull()
            num = F.sum(F.when(ok, F.col("w") * F.col(u) * F.col(v)))
            den = F.sum(F.when(ok, F.col("w") * F.col(u)))
            numeric.append(F.try_divide(num, den).cast("double").alias(v))
        elif kind == "category":
            cats.append(v)
        else:
            raise ValueError(f"unknown variable kind {kind!r} for {v}")
    out = targets
    if numeric:
        out = out.join(pairs.groupBy(target_key).agg(*numeric), target_key, "left")
    for v in cats:
        u = kinds[v]["weight_variable"]
        weight = F.col("w") * F.col(u) if u else F.col("w")
        scored = (pairs.where(F.col(v).isNotNull() & (F.col(u).isNotNull() if u else F.lit(True)))
                  .groupBy(target_key, v).agg(F.sum(weight).alias("_score")))
        win = Window.partitionBy(target_key).orderBy(F.col("_score").desc(), F.col(v))
        best = (scored.withColumn("_r", F.row_number().over(win)).where(F.col("_r") == 1)
                .select(target_key, v))
        out = out.join(best, target_key, "left")
    return out


def match_template(columns: list[str], catalog: list[dict]) -> list[str]:
    """Catalog variables named by template columns (case-insensitive), in template order."""
    by_lower = {c["variable"].lower(): c["variable"] for c in catalog}
    matched = []
    for col in columns:
        v = by_lower.get(col.lower())
        if v and v not in matched:
            matched.append(v)
    if not matched:
        raise ValueError(f"no template column matches a catalog variable: {columns}")
    return matched


DEFAULT_TEMPLATE = ["OBJECTID", "TOTAL_POP", "Avg_HH_Income", "segment", "store_count"]


def enrich_from_template(spark: SparkSession, root: str,
                         template_columns: list[str] | None = None) -> DataFrame:
    """Give each AOI the variables named by an enriched template layer's columns."""
    t = Tables(spark, root)
    catalog = load_catalog(t)
    variables = match_template(template_columns or DEFAULT_TEMPLATE, catalog)
    aois = aoi_regions(t.aoi)
    out = apportion(aois, "aoi_id", sources_with_demographics(t), catalog, variables)
    return out.join(aois, "aoi_id").select("aoi_id", *variables, "geom")


def demographics_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Block-group demographics rolled up to every higher standard geography."""
    t = Tables(spark, root)
    catalog = load_catalog(t)
    variables = list(L.DEMOGRAPHIC_VARIABLES)
    targets = t.geographies.where(F.col("level") != L.BLOCK_GROUP).select("geo_id", "level", "geom")
    out = apportion(targets, "geo_id", sources_with_demographics(t), catalog, variables)
    return targets.select("geo_id", "level").join(out, "geo_id", "left").select("geo_id", "level", *variables)


def store_trade_area_demographics(spark: SparkSession, root: str, side_deg: float = 3 / 64) -> DataFrame:
    """Demographics inside the axis-aligned square of ``side_deg`` degrees around each store."""
    t = Tables(spark, root)
    catalog = load_catalog(t)
    variables = list(L.DEMOGRAPHIC_VARIABLES)
    h = side_deg / 2
    st = L.store_points(t).select(F.col("dest_id").alias("store_id"), "geom")
    sq = st.select("store_id", F.expr(
        f"array(array(named_struct('x', geom.x - {h!r}D, 'y', geom.y - {h!r}D), "
        f"named_struct('x', geom.x + {h!r}D, 'y', geom.y - {h!r}D), "
        f"named_struct('x', geom.x + {h!r}D, 'y', geom.y + {h!r}D), "
        f"named_struct('x', geom.x - {h!r}D, 'y', geom.y + {h!r}D), "
        f"named_struct('x', geom.x - {h!r}D, 'y', geom.y - {h!r}D)))").alias("geom"))
    return apportion(sq, "store_id", sources_with_demographics(t), catalog, variables).select(
        "store_id", *variables)


def aoi_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of AOIs whose regions share positive area, with the overlap area."""
    t = Tables(spark, root)
    aois = aoi_regions(t.aoi)
    shapes = with_region(aois).select("aoi_id", "region")
    a, b = (shapes.toDF(f"aoi_id_{side}", f"region_{side}") for side in "ab")
    # The order of ids goes into the areas, so that the costly part only runs for pairs in order.
    area = F.when(F.col("aoi_id_a") < F.col("aoi_id_b"), overlap_area("region_a", "region_b"))
    return (region_pairs(a, b, "region_a", "region_b").select("aoi_id_a", "aoi_id_b", area.alias("overlap_area_sq_deg"))
            .where(F.col("overlap_area_sq_deg") > 0))


def enrich_listing(spark: SparkSession, root: str, keep_input_fields: bool = True,
                   return_geometry: bool = True) -> DataFrame:
    """Each listed business with the demographics of the block group it stands in (nulls if none)."""
    t = Tables(spark, root)
    listed = L.businesses_once(t, with_geom_only=False)
    home = assign_level(listed.where(F.col("geom").isNotNull()).select("business_id", "geom"),
                        "business_id", t, L.BLOCK_GROUP, "geo_id")
    values = (home.join(L.demographics(t), "geo_id")
              .select("business_id", *L.DEMOGRAPHIC_VARIABLES))
    kept = [c for c in listed.columns
            if c == "business_id" or (return_geometry if c == "geom" else keep_input_fields)]
    return listed.select(*kept).join(values, "business_id", "left")
