"""Export the three canonical machine-learning input layers.

Stores become ``location(dest_id, geom)``, competitors
``location_competition(comp_dest_id, comp_brand_name, geom)`` and Block Group
areas ``origin_geography(origin_id, geom)``, all in EPSG:4326. Every layer's id
column is validated before anything is written, so a failing layer leaves no
partial output behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.plans import layers as L
from sitefeatures.plans.outputs import output_dir, write_table
from sitefeatures.plans.quality import check_id_column, id_report
from sitefeatures.sources.tables import Tables


def export_layers(t: Tables, brand: str = L.BRAND) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """Each layer's rows with all their fields, its id column and the columns to write.

    Repeats are left in: the id check tells exact copies from different rows that share an id.
    """
    sites = L.register_to_wgs84(t.store_sites.where(F.col("geom").isNotNull()))
    rivals = L.competitors(t.businesses, brand, dedupe=False)
    areas = L.geographies_of_level(t, L.BLOCK_GROUP)
    return {
        "location": (sites.withColumnRenamed("store_id", "dest_id"), "dest_id", ["dest_id", "geom"]),
        "location_competition": (
            rivals.withColumnsRenamed({"business_id": "comp_dest_id", "coname": "comp_brand_name"}),
            "comp_dest_id", ["comp_dest_id", "comp_brand_name", "geom"]),
        "origin_geography": (areas.withColumnRenamed("geo_id", "origin_id"), "origin_id", ["origin_id", "geom"]),
    }


def write_layers(layers: dict[str, tuple[DataFrame, str, list[str]]], out: str) -> list[tuple[str, int]]:
    """Check the ids of all layers, then write each to a folder of its name; returns names and row counts.

    Raises ``ValueError`` before any write when a layer's ids are null, malformed
    or shared by different rows.
    """
    for name, (rows, id_col, _) in layers.items():
        check_id_column(rows, id_col, name)
    counts = []
    for name, (rows, id_col, _) in layers.items():
        report = id_report(rows, id_col, name).first()
        if not report["valid"]:
            raise ValueError(f"layer {name} failed id validation: {report.asDict()}")
        counts.append((name, int(report["rows"])))
    for name, (rows, id_col, columns) in layers.items():
        write_table(rows.dropDuplicates([id_col]).select(*columns), f"{out}/{name}")
    return counts


def export_for_ml(spark: SparkSession, root: str, out_dir: str | None = None,
                  brand: str = L.BRAND) -> DataFrame:
    """Validate all three layers, then write them; returns ``(table_name, rows)``."""
    counts = write_layers(export_layers(Tables(spark, root), brand),
                          output_dir(spark, root, "export_for_ml", out_dir))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
