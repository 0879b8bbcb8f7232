"""Where to open new stores so that they reach the most households no store is near."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.operators.nearest import within_radius
from sitefeatures.plans import layers as L
from sitefeatures.plans.outputs import worked_out
from sitefeatures.sources.tables import Tables


def choose_sites(origins: DataFrame, stores: DataFrame, sites: int, radius_m: float) -> DataFrame:
    """Greedy choice among the origins ``(origin_id, geom, households)`` as sites.

    Each step takes the site that newly covers the most households, ties by lower id, and stops
    early when none would add any. What every site would add is counted once; a step then only
    takes away what the chosen site covers from the sites around it.
    """
    origins = worked_out(origins)
    served = within_radius(origins, stores, radius_m).select("origin_id").distinct()
    covered = origins.join(served, "origin_id", "left_semi").agg(F.sum("households")).first()[0] or 0
    open_ground = origins.join(served, "origin_id", "left_anti").where(F.col("households") > 0)
    reach = worked_out(within_radius(open_ground, origins.withColumnRenamed("origin_id", "dest_id"), radius_m)
                       .join(open_ground.select("origin_id", "households"), "origin_id")
                       .select(F.col("dest_id").alias("site_id"), "origin_id", "households"))
    gains = worked_out(reach.groupBy("site_id").agg(F.sum("households").alias("gain")))
    chosen, taken = [], reach.select("origin_id").limit(0)
    for step in range(1, sites + 1):
        best = gains.where(F.col("gain") > 0).orderBy(F.desc("gain"), "site_id").first()
        if best is None:
            break
        covered += best["gain"]
        chosen.append((step, best["site_id"], best["gain"], covered))
        new = worked_out(reach.where(F.col("site_id") == best["site_id"]).select("origin_id")
                         .join(taken, "origin_id", "left_anti"))
        taken = taken.unionByName(new)
        lost = reach.join(new, "origin_id").groupBy("site_id").agg(F.sum("households").alias("lost"))
        gains = worked_out(gains.join(lost, "site_id", "left").select(
            "site_id", (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain")))
    return origins.sparkSession.createDataFrame(
        chosen, "step int, site_id string, households_added long, households_covered long")


def select_expansion_sites(spark: SparkSession, root: str, sites: int = 10, radius_m: float = 3000.0) -> DataFrame:
    """The block group centres at which new stores would reach the most households, best first."""
    t = Tables(spark, root)
    households = L.demographics(t).select(F.col("geo_id").alias("origin_id"), "households")
    origins = L.origins(t).join(households, "origin_id", "left").withColumn(
        "households", F.coalesce("households", F.lit(0)))
    return choose_sites(origins, L.store_points(t), sites, radius_m)
