"""Selection jobs: what lies in an area of interest, codes, competitors, levels.

Each job is one lazy plan: pruned scans, filters pushed into Parquet, and a
grid-cell equi join for every spatial predicate (see
:mod:`sitefeatures.operators.spatial_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.functions import text
from sitefeatures.operators.spatial_join import points_in_polygons
from sitefeatures.plans import layers as L
from sitefeatures.sources.aoi import aoi_regions
from sitefeatures.sources.tables import Tables

BUSINESS_COLUMNS = ["business_id", "coname", "naics", "sic", "employees", "sales_volume",
                    "street", "geom", "updated_at"]


def standard_geography(spark: SparkSession, root: str, level: str = "County") -> DataFrame:
    """The standard geographies of one named level, as stored."""
    t = Tables(spark, root)
    return L.geographies_of_level(t, level).select("geo_id", "name", "geom")


def geographies_in_aoi(spark: SparkSession, root: str, level: str = "Tract") -> DataFrame:
    """Geographies of ``level`` whose area centroid lies in each AOI, one row per pair."""
    t = Tables(spark, root)
    geo = L.geographies_of_level(t, level).select("geo_id", "name", "geom")
    centres = L.with_centroid(geo, "geom", "centre")
    aois = aoi_regions(t.aoi)
    pairs = points_in_polygons(centres, aois, ["aoi_id"], point_col="centre")
    return pairs.select("aoi_id", "geo_id", "name", "geom")


def filter_by_code(spark: SparkSession, root: str, code_type: str = "SIC",
                   code: str = "019101") -> DataFrame:
    """Listing rows of one industry code (argument checked before any read)."""
    cleaned = text.check_code(code_type, code)
    t = Tables(spark, root)
    column = text.CODE_COLUMNS[code_type]
    return (t.businesses.where(F.col(column) == F.lit(cleaned))
            .select("business_id", "coname", "naics", "sic", "geom")
            .dropDuplicates(["business_id"]))


def clip_points(spark: SparkSession, root: str) -> DataFrame:
    """Every listed business inside each AOI, with all its columns.

    The AOI cell table is small and is joined to the listing without
    shuffling the listing when the planner measures it below the broadcast
    threshold; repeats are removed after the join, on the few rows that matched.
    """
    t = Tables(spark, root)
    b = t.businesses.select(*BUSINESS_COLUMNS)
    pairs = points_in_polygons(b, aoi_regions(t.aoi), ["aoi_id"])
    return pairs.dropDuplicates(["aoi_id", "business_id"]).select("aoi_id", *BUSINESS_COLUMNS)


def businesses_by_code(spark: SparkSession, root: str, code_type: str = "NAICS",
                       code: str = " 44511003 ") -> DataFrame:
    """Businesses of one NAICS or SIC code inside each AOI."""
    cleaned = text.check_code(code_type, code)
    t = Tables(spark, root)
    column = text.CODE_COLUMNS[code_type]
    b = (t.businesses.where(F.col(column) == F.lit(cleaned))
         .select("business_id", "coname", "naics", "sic", "geom"))
    pairs = points_in_polygons(b, aoi_regions(t.aoi), ["aoi_id"])
    return (pairs.dropDuplicates(["aoi_id", "business_id"])
            .select("aoi_id", "business_id", "coname", "naics", "sic", "geom"))


def lookup_competitors(spark: SparkSession, root: str, brand: str = L.BRAND) -> DataFrame:
    """All competitors of the brand by shared industry codes (null locations kept)."""
    t = Tables(spark, root)
    comp = L.competitors(t.businesses, brand, with_geom_only=False)
    return comp.select(F.col("business_id").alias("comp_dest_id"),
                       F.col("coname").alias("comp_brand_name"), "naics", "sic",
                       "matched_on", "geom")


def _competitors_in_aoi(t: Tables, brand: str) -> DataFrame:
    comp = L.competitors(t.businesses.select("business_id", "coname", "naics", "sic", "geom"),
                         brand, dedupe=False)
    pairs = points_in_polygons(comp, aoi_regions(t.aoi), ["aoi_id"])
    return pairs.dropDuplicates(["aoi_id", "business_id"])


def competitors_in_aoi(spark: SparkSession, root: str, brand: str = L.BRAND) -> DataFrame:
    """The brand's competitors inside each AOI."""
    t = Tables(spark, root)
    return _competitors_in_aoi(t, brand).select(
        "aoi_id", "business_id", F.col("coname").alias("comp_brand_name"), "naics", "sic", "geom")


def competitor_brands_in_aoi(spark: SparkSession, root: str, brand: str = L.BRAND) -> DataFrame:
    """Per AOI, competitor outlets per normalised company name."""
    t = Tables(spark, root)
    stored = (_competitors_in_aoi(t, brand).groupBy("aoi_id", "coname")
              .agg(F.count(F.lit(1)).alias("competitors")))
    return (text.with_name_key(stored, "coname", "name_key").groupBy("aoi_id", "name_key")
            .agg(F.sum("competitors").alias("competitors")))


def aoi_summary(spark: SparkSession, root: str, brand: str = L.BRAND) -> DataFrame:
    """Per AOI: origins centred in it with their population and households,
    brand stores and competitors inside it."""
    t = Tables(spark, root)
    aois = aoi_regions(t.aoi).cache()
    ids = aois.select("aoi_id")
    orig = points_in_polygons(L.origins(t), aois, ["aoi_id"])
    demo = L.demographics(t).select(F.col("geo_id").alias("origin_id"), "total_pop", "households")
    people = (orig.join(demo, "origin_id", "left")
                  .groupBy("aoi_id")
                  .agg(F.count(F.lit(1)).alias("origins"),
                       F.sum("total_pop").alias("total_pop"),
                       F.sum("households").alias("households")))
    st = (points_in_polygons(L.store_points(t), aois, ["aoi_id"])
          .groupBy("aoi_id").agg(F.countDistinct("dest_id").alias("stores")))
    comp = (_competitors_in_aoi(t, brand)
            .groupBy("aoi_id").agg(F.count(F.lit(1)).alias("competitors")))
    out = ids.join(people, "aoi_id", "left").join(st, "aoi_id", "left").join(comp, "aoi_id", "left")
    return out.select(
        "aoi_id",
        F.coalesce("origins", F.lit(0)).cast("long").alias("origins"),
        F.col("total_pop").cast("long").alias("total_pop"),
        F.col("households").cast("long").alias("households"),
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"))
