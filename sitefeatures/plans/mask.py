"""Areas of interest as one map: the ground they share, and the globe outside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.operators.overlay import overlap_area, region_pairs, with_region
from sitefeatures.operators.subdivision import faces, ring, untouched
from sitefeatures.plans.enrich import sources_with_demographics
from sitefeatures.plans.outputs import worked_out
from sitefeatures.sources.aoi import aoi_regions
from sitefeatures.sources.tables import Tables

SIDES = ("x0", "x1", "low0", "low1", "high0", "high1")
LEAST_PART = 1e-9     # square degrees; smaller parts are slivers of borders that all but coincide


def mask_pieces(aois: DataFrame) -> DataFrame:
    """Polygons (``geom``) that fill the globe outside the regions ``(aoi_id, geom)``."""
    ground, size = faces(aois, "aoi_id")
    ground = worked_out(ground)
    open_ground = ground.where("size(owners) = 0").select(*SIDES).unionByName(untouched(ground, size))
    return open_ground.select(F.array(ring(*SIDES)).alias("geom"))


def aoi_mask(spark: SparkSession, root: str) -> DataFrame:
    """Polygons covering the globe except the areas of interest (their holes stay in the mask)."""
    return mask_pieces(aoi_regions(Tables(spark, root).aoi))


def shared_ground(aois: DataFrame) -> DataFrame:
    """``(aoi_ids, x0, x1, low0, low1, high0, high1, area)``: covered ground by who covers it."""
    ground, _ = faces(aois, "aoi_id")
    area = (F.col("x1") - F.col("x0")) * (F.col("high0") - F.col("low0") + F.col("high1") - F.col("low1")) / 2
    return ground.where("size(owners) > 0").select(F.col("owners").alias("aoi_ids"), *SIDES, area.alias("area"))


def aoi_overlap_mask(spark: SparkSession, root: str) -> DataFrame:
    """Each part of the ground that the same areas of interest share, with its people.

    Block groups are split by area, so the population counted once per area of interest
    beyond the first is what studies of these areas count double.
    """
    t = Tables(spark, root)
    ground = worked_out(shared_ground(aoi_regions(t.aoi)))
    parts = ground.groupBy("aoi_ids").agg(
        F.collect_list(ring(*SIDES)).alias("geom"), F.sum("area").alias("area_sq_deg")).where(F.col("area_sq_deg") > LEAST_PART)
    pieces = with_region(ground.select("aoi_ids", F.array(ring(*SIDES)).alias("geom"))).select("aoi_ids", "region")
    people = sources_with_demographics(t).select("src_region", "total_pop", "households")
    weighed = (region_pairs(people, pieces, "src_region", "region")
               .withColumn("w", F.explode(F.array(overlap_area("src_region", "region")))).where("w > 0")
               .withColumn("w", F.col("w") / F.col("src_region.area")))
    counts = weighed.groupBy("aoi_ids").agg(*[F.sum(F.col("w") * F.col(c)).alias(c) for c in ("total_pop", "households")])
    return parts.join(counts, "aoi_ids", "left").select(
        "aoi_ids", F.size("aoi_ids").alias("aoi_count"), "geom", "area_sq_deg", "total_pop", "households")
