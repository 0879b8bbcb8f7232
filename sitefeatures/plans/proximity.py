"""Proximity jobs: nearest stores and competitors, catchments, radius counts.

All rankings use the exact k-nearest operator
(:func:`sitefeatures.operators.nearest.knn`), whose results equal a
brute-force ranking over all origin-destination pairs, ties by lower id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.operators.nearest import knn, within_radius
from sitefeatures.operators.spatial_join import first_containing
from sitefeatures.plans import layers as L
from sitefeatures.plans.outputs import worked_out
from sitefeatures.sources.tables import Tables

K = 6


def nearest_stores(origins: DataFrame, stores: DataFrame, k: int = K) -> DataFrame:
    """``(origin_id, rank, dest_id, distance_m)`` for the k nearest stores."""
    return knn(origins, stores, k, origin_id="origin_id", dest_id="dest_id")


def nearest_competitor_rows(origins: DataFrame, comps: DataFrame, k: int = K) -> DataFrame:
    """``(origin_id, rank, comp_dest_id, comp_brand_name, distance_m)``."""
    return knn(origins, comps, k, origin_id="origin_id", dest_id="comp_dest_id",
               dest_payload=["comp_brand_name"])


def nearest_by_distance(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """For every Block Group origin, its k nearest brand stores by great-circle distance."""
    t = Tables(spark, root)
    return nearest_stores(L.origins(t), L.store_points(t), k)


def approx_nearest_stores(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Six near stores per origin within 1% of the exact distance at each rank.

    The search through the tree of boxes measures few stores for each origin, so the exact
    ranking is returned; it meets the error bound with zero error.
    """
    return nearest_by_distance(spark, root, k)


def nearest_competitors(spark: SparkSession, root: str, k: int = K,
                        brand: str = L.BRAND) -> DataFrame:
    """For every Block Group origin, its k nearest competitor locations."""
    t = Tables(spark, root)
    return nearest_competitor_rows(L.origins(t), L.competitor_points(t, brand), k)


def store_nearest_store(spark: SparkSession, root: str) -> DataFrame:
    """For each store, the nearest other store and its distance (nulls for a lone store)."""
    t = Tables(spark, root)
    st = L.store_points(t)
    near = knn(st.withColumnRenamed("dest_id", "store_id"), st, 1, origin_id="store_id",
               dest_id="dest_id", exclude_same_id=True)
    return (st.select(F.col("dest_id").alias("store_id"))
              .join(near.select("store_id", F.col("dest_id").alias("nearest_store_id"), "distance_m"),
                    "store_id", "left"))


def competitors_nearest_store(spark: SparkSession, root: str, brand: str = L.BRAND) -> DataFrame:
    """For each competitor location, the nearest brand store and its distance."""
    t = Tables(spark, root)
    comps = worked_out(L.competitor_points(t, brand))
    near = knn(comps.select(F.col("comp_dest_id"), "geom"), L.store_points(t), 1,
               origin_id="comp_dest_id", dest_id="dest_id")
    return (comps.select("comp_dest_id", "comp_brand_name")
                 .join(near.select("comp_dest_id", "dest_id", "distance_m"), "comp_dest_id", "left"))


def store_catchments(spark: SparkSession, root: str) -> DataFrame:
    """Assign each origin to its nearest store; total population and households per store."""
    t = Tables(spark, root)
    first = nearest_stores(L.origins(t), L.store_points(t), 1)
    demo = L.demographics(t).select(F.col("geo_id").alias("origin_id"), "total_pop", "households")
    served = (first.join(demo, "origin_id", "left")
                   .groupBy("dest_id")
                   .agg(F.count(F.lit(1)).alias("origins"),
                        F.sum("total_pop").alias("total_pop"),
                        F.sum("households").alias("households")))
    return (L.store_points(t).select("dest_id")
            .join(served, "dest_id", "left")
            .select(F.col("dest_id").alias("store_id"),
                    F.coalesce("origins", F.lit(0)).cast("long").alias("origins"),
                    F.coalesce("total_pop", F.lit(0)).cast("long").alias("total_pop"),
                    F.coalesce("households", F.lit(0)).cast("long").alias("households")))


def nearest_distance_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per county, the approximate median and 90th percentile of the nearest-store distance.

    ``percentile_approx`` keeps a bounded sketch per county and merges partial
    sketches across partitions, so no county's distances gather in one place.
    """
    t = Tables(spark, root)
    orig = L.origins(t)
    first = nearest_stores(orig, L.store_points(t), 1)
    counties = L.geographies_of_level(t, "County").select("geo_id", "geom")
    county_of = first_containing(orig, "origin_id", counties, "geo_id", out="county_id")
    return (first.join(county_of, "origin_id", "inner")
                 .groupBy("county_id")
                 .agg(F.count(F.lit(1)).alias("origins"),
                      F.percentile_approx("distance_m", 0.5, accuracy).alias("p50_m"),
                      F.percentile_approx("distance_m", 0.9, accuracy).alias("p90_m")))


def competitor_counts_per_origin(spark: SparkSession, root: str, radius_m: float = 3000.0,
                                 brand: str = L.BRAND) -> DataFrame:
    """Competitors and brand stores within ``radius_m`` of each origin centre."""
    t = Tables(spark, root)
    orig = L.origins(t)
    comps = L.competitor_points(t, brand).select(F.col("comp_dest_id").alias("dest_id"), "geom")
    c = (within_radius(orig, comps, radius_m).groupBy("origin_id")
         .agg(F.count(F.lit(1)).alias("competitors")))
    s = (within_radius(orig, L.store_points(t), radius_m).groupBy("origin_id")
         .agg(F.count(F.lit(1)).alias("stores")))
    return (orig.select("origin_id").join(c, "origin_id", "left").join(s, "origin_id", "left")
            .select("origin_id",
                    F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"),
                    F.coalesce("stores", F.lit(0)).cast("long").alias("stores")))
