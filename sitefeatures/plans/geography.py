"""Jobs relating points and areas to the standard geography hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.functions import text
from sitefeatures.operators.spatial_join import first_containing
from sitefeatures.plans import layers as L
from sitefeatures.sources.tables import Tables

# Output column for each higher level in the block group hierarchy.
HIERARCHY_COLUMNS = {
    "Tract": "tract_id", "Zip Code": "zip_code_id", "Place/City": "place_id", "County": "county_id",
    "CBSA": "cbsa_id", "DMA": "dma_id", "State": "state_id",
}


def origin_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area (square degrees) and area centroid of every standard geography."""
    t = Tables(spark, root)
    g = G.with_area_centroid(t.geographies.select("geo_id", "level", "geom"), "geom", "ac")
    return g.select("geo_id", "level", F.col("ac.area").alias("area_sq_deg"),
                    F.col("ac.cx").alias("cx"), F.col("ac.cy").alias("cy"))


def assign_level(points: DataFrame, point_key: str, t: Tables, level: str, out: str,
                 point_col: str = "geom") -> DataFrame:
    """``(point_key, out)``: the lowest geo_id of ``level`` containing each point."""
    polys = L.geographies_of_level(t, level).select("geo_id", "geom")
    return first_containing(points, point_key, polys, "geo_id", point_col=point_col, out=out)


def points_in_geographies(spark: SparkSession, root: str, level: str = "Block Group") -> DataFrame:
    """Each listed business (with a location) and the geography of ``level`` containing it."""
    t = Tables(spark, root)
    b = L.businesses_once(t).select("business_id", "geom")
    hit = assign_level(b, "business_id", t, level, "geo_id")
    return b.select("business_id").join(hit, "business_id", "left")


def block_group_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each block group and the geography of every higher level containing its centroid."""
    t = Tables(spark, root)
    orig = L.origins(t).cache()
    out = orig.select("origin_id")
    for level, col in HIERARCHY_COLUMNS.items():
        out = out.join(assign_level(orig, "origin_id", t, level, col), "origin_id", "left")
    return out.select("origin_id", *HIERARCHY_COLUMNS.values())


def business_counts_by_geography(spark: SparkSession, root: str, level: str = "Zip Code") -> DataFrame:
    """Listed businesses per (geography of ``level``, stored NAICS code)."""
    t = Tables(spark, root)
    b = L.businesses_once(t).select("business_id", "naics", "geom")
    hit = assign_level(b.select("business_id", "geom"), "business_id", t, level, "geo_id")
    return (b.join(hit, "business_id", "inner")
             .groupBy("geo_id", "naics").agg(F.count(F.lit(1)).alias("businesses")))


def _names_by_county(t: Tables) -> DataFrame:
    """Businesses per county and normalised name, counted by stored name before normalising."""
    b = L.businesses_once(t).select("business_id", "coname", "geom")
    hit = assign_level(b.select("business_id", "geom"), "business_id", t, "County", "county_id")
    stored = (b.join(hit, "business_id", "inner")
              .groupBy("county_id", "coname").agg(F.count(F.lit(1)).alias("businesses")))
    return text.with_name_key(stored, "coname", "name_key").where(F.col("name_key").isNotNull())


def business_names_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Businesses per normalised company name in each county (chain presence)."""
    return (_names_by_county(Tables(spark, root))
            .groupBy("county_id", "name_key").agg(F.sum("businesses").alias("businesses")))


def distinct_names_by_county_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per county, the exact number of businesses and an estimate of distinct names.

    ``approx_count_distinct`` (HyperLogLog++) merges fixed-size sketches across
    partitions instead of shuffling every distinct name to one task.
    """
    return (_names_by_county(Tables(spark, root)).groupBy("county_id")
            .agg(F.sum("businesses").alias("businesses"),
                 F.approx_count_distinct("name_key", rsd).alias("distinct_names")))


def competition_ratio_by_geography(spark: SparkSession, root: str, level: str = "County",
                                   brand: str = L.BRAND) -> DataFrame:
    """Per geography: brand stores, competitors and the brand's share of the outlets."""
    t = Tables(spark, root)
    st = assign_level(L.store_points(t), "dest_id", t, level, "geo_id")
    st_n = st.groupBy("geo_id").agg(F.count(F.lit(1)).alias("stores"))
    cp = assign_level(L.competitor_points(t, brand), "comp_dest_id", t, level, "geo_id")
    cp_n = cp.groupBy("geo_id").agg(F.count(F.lit(1)).alias("competitors"))
    geos = L.geographies_of_level(t, level).select("geo_id")
    out = geos.join(st_n, "geo_id", "left").join(cp_n, "geo_id", "left")
    stores = F.coalesce("stores", F.lit(0)).cast("long")
    comps = F.coalesce("competitors", F.lit(0)).cast("long")
    return out.select(
        F.col("geo_id").alias("county_id" if level == "County" else "geo_id"),
        stores.alias("stores"), comps.alias("competitors"),
        F.when(stores + comps > 0, stores / (stores + comps)).alias("brand_share"))
