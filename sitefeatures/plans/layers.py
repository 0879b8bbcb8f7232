"""Canonical layers derived from the input tables.

Every job builds on these definitions, so the rules for repeats, projections and
competitor lookup live in one place:

* **origins** – Block Group geographies, ``origin_id = geo_id``, with the area
  centroid (planar, holes subtracted) as their point.
* **stores** – the brand's store register with a location, one row per
  ``store_id`` (repeats are exact copies), Web Mercator metres turned into
  degrees, ``dest_id = store_id``.
* **brand rows** – listing rows whose company name, trimmed and case-folded, is
  the brand.
* **competitors** – other listing rows sharing a non-null NAICS or SIC code
  with a brand row, compared as stored strings; one per ``business_id``.
* **demographics** – one record per ``geo_id`` (repeats are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.functions import text
from sitefeatures.sources.tables import Tables

BRAND = "Harborview Grocers"
BLOCK_GROUP = "Block Group"
LEVELS = ("Block Group", "Tract", "Zip Code", "Place/City", "County", "CBSA", "DMA", "State")
DEMOGRAPHIC_VARIABLES = ("total_pop", "households", "avg_hh_income", "median_age", "segment")


def check_level(level: str) -> str:
    if level not in LEVELS:
        raise ValueError(f"unknown geography level {level!r}; expected one of {LEVELS}")
    return level


def geographies_of_level(t: Tables, level: str) -> DataFrame:
    """Geographies of one level; the equality filter is pushed into the scan."""
    check_level(level)
    return t.geographies.where(F.col("level") == F.lit(level))


def with_centroid(df: DataFrame, geom: str = "geom", out: str = "centre") -> DataFrame:
    return G.with_centroid(df, geom, out)


def origins(t: Tables, with_polygon: bool = False) -> DataFrame:
    """Block Group origins as ``(origin_id, geom)`` where geom is the area centroid.

    Polygons are dealt out first, since finding centres takes long and the table may be a single file.
    """
    areas = geographies_of_level(t, BLOCK_GROUP).select("geo_id", "geom").repartition("geo_id")
    bg = G.with_centroid(areas, "geom", "centre")
    cols = [F.col("geo_id").alias("origin_id"), F.col("centre").alias("geom")]
    if with_polygon:
        cols.append(F.col("geom").alias("polygon"))
    return bg.select(*cols)


def register_to_wgs84(df: DataFrame, srid_col: str = "srid") -> DataFrame:
    """Reproject register points stored in EPSG:3857 (or already 4326) to degrees.

    A point in any other reference system, or without one, is an error.
    """
    if srid_col in df.columns:
        unknown = F.raise_error(F.concat(F.lit("unsupported spatial reference: "),
                                         F.coalesce(F.col(srid_col).cast("string"), F.lit("none"))))
        geom = (F.when(F.col("geom").isNull() | (F.col(srid_col) == 4326), F.col("geom"))
                 .when(F.col(srid_col) == 3857, G.mercator_to_wgs84("geom"))
                 .otherwise(unknown.cast("struct<x:double,y:double>")))
    else:
        geom = G.mercator_to_wgs84("geom")
    return df.withColumn("geom", geom)


def store_register(t: Tables) -> DataFrame:
    """The store register, one row per store_id, geometry in degrees (null kept)."""
    return register_to_wgs84(t.store_sites.dropDuplicates(["store_id"]))


def stores(t: Tables) -> DataFrame:
    """Stores with a location: ``(dest_id, geom)`` plus the register columns."""
    return (store_register(t).where(F.col("geom").isNotNull())
            .withColumn("dest_id", F.col("store_id")))


def store_points(t: Tables) -> DataFrame:
    return stores(t).select("dest_id", "geom")


def brand_rows(businesses: DataFrame, brand: str = BRAND) -> DataFrame:
    return businesses.where(text.brand_match(F.col("coname"), brand))


def competitors(businesses: DataFrame, brand: str = BRAND, with_geom_only: bool = True,
                dedupe: bool = True) -> DataFrame:
    """Businesses sharing a stored NAICS or SIC code with a brand row, brand rows excluded.

    Adds ``matched_on`` ('naics', 'sic' or 'both'). The brand's distinct codes are no more than the
    industry code lists hold, so they are sent to the listing. The other way round, the whole listing would be
    shuffled and sorted by code, with all outlets of a common code in one task.
    A business is a brand row exactly when its name matches, so brand rows are excluded by that predicate
    rather than by an id join.
    """
    brand_df = brand_rows(businesses, brand)
    naics_codes = F.broadcast(brand_df.where(F.col("naics").isNotNull())
                              .select(F.col("naics").alias("_bn")).distinct()
                              .withColumn("_n_hit", F.lit(True)))
    sic_codes = F.broadcast(brand_df.where(F.col("sic").isNotNull())
                            .select(F.col("sic").alias("_bs")).distinct()
                            .withColumn("_s_hit", F.lit(True)))
    b = businesses.where(~F.coalesce(text.brand_match(F.col("coname"), brand), F.lit(False)))
    if with_geom_only:
        b = b.where(F.col("geom").isNotNull())
    b = b.where(F.col("naics").isNotNull() | F.col("sic").isNotNull())
    joined = (b.join(naics_codes, b["naics"] == naics_codes["_bn"], "left")
               .join(sic_codes, F.col("sic") == sic_codes["_bs"], "left"))
    n_hit = F.coalesce(F.col("_n_hit"), F.lit(False))
    s_hit = F.coalesce(F.col("_s_hit"), F.lit(False))
    comp = (joined.where(n_hit | s_hit)
                  .withColumn("matched_on", F.when(n_hit & s_hit, "both")
                              .when(n_hit, "naics").otherwise("sic"))
                  .drop("_bn", "_bs", "_n_hit", "_s_hit"))
    if dedupe:
        comp = comp.dropDuplicates(["business_id"])
    return comp


def competitor_points(t: Tables, brand: str = BRAND) -> DataFrame:
    """Competitors as ``(comp_dest_id, comp_brand_name, geom)``."""
    return competitors(t.businesses, brand).select(
        F.col("business_id").alias("comp_dest_id"), F.col("coname").alias("comp_brand_name"), "geom")


def demographics(t: Tables) -> DataFrame:
    """One demographics record per geo_id (repeats are exact copies)."""
    return t.demographics.dropDuplicates(["geo_id"])


def businesses_once(t: Tables, with_geom_only: bool = True) -> DataFrame:
    b = t.businesses
    if with_geom_only:
        b = b.where(F.col("geom").isNotNull())
    return b.dropDuplicates(["business_id"])
