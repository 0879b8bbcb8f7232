"""Validation and data-quality reports.

Each report is a single aggregation over its input, computed in one pass with
partial aggregates on every partition; nothing row-level reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefeatures.functions import text
from sitefeatures.plans import layers as L
from sitefeatures.sources.tables import Tables


def id_report(df: DataFrame, id_col: str, layer: str) -> DataFrame:
    """One-row report on an id column: rows, null, malformed and duplicated ids.

    Rows are counted after exact repeated rows collapse. Integer ids must be
    non-negative; string ids must be one or more ASCII digits and are never cast,
    so '007' and '7' are distinct. ``valid`` is true when all three counts are 0.
    """
    field = df.schema[id_col]
    if isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        bad = F.col(id_col) < 0
        key = F.col(id_col).cast("string")
    elif isinstance(field.dataType, T.StringType):
        bad = ~text.ascii_digits(F.col(id_col))
        key = F.col(id_col)
    else:
        raise TypeError(f"{layer}.{id_col} must be an integer or string column, not {field.dataType}")
    rows = df.distinct()
    per_id = (rows.where(F.col(id_col).isNotNull())
              .groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("_n")))
    dup = per_id.agg(F.count_if(F.col("_n") > 1).alias("duplicate_ids"))
    base = rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col(id_col).isNull()).alias("null_ids"),
                    F.count_if(F.col(id_col).isNotNull() & bad).alias("bad_ids"))
    out = base.crossJoin(dup)
    return out.select(
        F.lit(layer).alias("layer"), "rows", "null_ids", "bad_ids",
        F.coalesce("duplicate_ids", F.lit(0)).cast("long").alias("duplicate_ids"),
        ((F.col("null_ids") == 0) & (F.col("bad_ids") == 0)
         & (F.coalesce("duplicate_ids", F.lit(0)) == 0)).alias("valid"))


def check_id_column(df: DataFrame, id_col: str, layer: str) -> None:
    """Fail unless the layer has ``id_col`` of integer or string type."""
    if id_col not in df.columns:
        raise ValueError(f"{layer} has no id column {id_col!r}")
    dtype = df.schema[id_col].dataType
    if not isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.StringType)):
        raise TypeError(f"{layer}.{id_col} must be an integer or string column, not {dtype}")


def validate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Id completeness, format and uniqueness for the three layers fed to the export."""
    t = Tables(spark, root)
    reports = [
        id_report(t.store_sites, "store_id", "store_sites"),
        id_report(t.businesses, "business_id", "businesses"),
        id_report(L.geographies_of_level(t, L.BLOCK_GROUP), "geo_id", "geographies"),
    ]
    return reduce(DataFrame.unionByName, reports)


def validate_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Ring counts and defects (unclosed or short rings) for every standard geography."""
    t = Tables(spark, root)
    g = t.geographies.select("geo_id", "level", "geom")
    rings = F.coalesce(F.size("geom"), F.lit(0))
    out = g.select(
        "geo_id", "level",
        F.when(F.col("geom").isNull(), 0).otherwise(rings).cast("int").alias("rings"),
        F.expr("coalesce(aggregate(geom, 0, (acc, r) -> acc + size(r)), 0)").cast("int").alias("points"),
        F.expr("coalesce(size(filter(geom, r -> size(r) > 0 AND (element_at(r, 1).x != element_at(r, -1).x "
               "OR element_at(r, 1).y != element_at(r, -1).y))), 0)").cast("int").alias("unclosed_rings"),
        F.expr("coalesce(size(filter(geom, r -> size(r) < 4)), 0)").cast("int").alias("short_rings"))
    return out.withColumn("valid", (F.col("rings") > 0) & (F.col("points") > 0)
                          & (F.col("unclosed_rings") == 0) & (F.col("short_rings") == 0))


def demographics_quality(spark: SparkSession, root: str) -> DataFrame:
    """One row summarising repeats, conflicts, orphans, gaps and nulls in the demographics."""
    t = Tables(spark, root)
    demo = t.demographics
    distinct = demo.distinct()
    bg = L.geographies_of_level(t, L.BLOCK_GROUP).select("geo_id")
    totals = demo.agg(F.count(F.lit(1)).alias("rows"))
    d_stats = distinct.agg(
        F.count(F.lit(1)).alias("_distinct"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in L.DEMOGRAPHIC_VARIABLES])
    per_geo = distinct.groupBy("geo_id").agg(F.count(F.lit(1)).alias("_n"))
    geo_stats = per_geo.agg(F.count(F.lit(1)).alias("geo_ids"),
                            F.count_if(F.col("_n") > 1).alias("conflicting_geo_ids"))
    orphans = (per_geo.select("geo_id").join(bg, "geo_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_geo_ids")))
    missing = (bg.join(per_geo.select("geo_id"), "geo_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("missing_block_groups")))
    out = totals.crossJoin(d_stats).crossJoin(geo_stats).crossJoin(orphans).crossJoin(missing)
    return out.select(
        "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "geo_ids",
        "conflicting_geo_ids", "orphan_geo_ids", "missing_block_groups",
        *[F.col(f"null_{c}") for c in L.DEMOGRAPHIC_VARIABLES])
