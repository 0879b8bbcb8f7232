"""Loyalty-customer jobs: penetration, distance decay, store ranking, summaries.

``customer_origins`` counts a store's loyalty customers per home block group.
Counts below five are suppressed to null; suppressed values stay null and are
never treated as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.plans import layers as L
from sitefeatures.sources.tables import Tables


def customer_rows(t: Tables) -> DataFrame:
    """Customer-origin rows, exact repeats once."""
    return t.customer_origins.dropDuplicates(["store_id", "geo_id", "year"])


def customer_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty customers per household for each (store, home block group, year)."""
    t = Tables(spark, root)
    demo = L.demographics(t).select("geo_id", "households")
    rows = customer_rows(t).join(demo, "geo_id", "left")
    return rows.select(
        "store_id", "geo_id", "year", "customers", "households",
        F.when(F.col("households") != 0, F.col("customers") / F.col("households")).alias("penetration"))


def distance_decay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store and one-kilometre distance band: origins, customers and spend."""
    t = Tables(spark, root)
    orig = L.origins(t).withColumnRenamed("origin_id", "geo_id")
    st = L.store_points(t).select(F.col("dest_id").alias("store_id"), F.col("geom").alias("store_geom"))
    rows = customer_rows(t).join(orig, "geo_id", "inner").join(st, "store_id", "inner")
    rows = rows.withColumn("band_km", F.floor(G.haversine_m("store_geom", "geom") / 1000.0).cast("int"))
    return (rows.groupBy("store_id", "band_km")
                .agg(F.count(F.lit(1)).alias("origins"),
                     F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers"),
                     F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))


def rank_stores_by_customers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each home block group, the k stores drawing the most loyalty customers."""
    t = Tables(spark, root)
    rows = customer_rows(t).where(F.col("customers").isNotNull())
    w = Window.partitionBy("geo_id").orderBy(F.col("customers").desc(), F.col("store_id"))
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("geo_id", F.col("rank").cast("int").alias("rank"), "store_id", "customers"))


def store_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store: home block groups, suppressed rows, customers and spend."""
    t = Tables(spark, root)
    return (customer_rows(t).groupBy("store_id")
            .agg(F.countDistinct("geo_id").alias("origins"),
                 F.count_if(F.col("customers").isNull()).alias("suppressed_origins"),
                 F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers"),
                 F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))
