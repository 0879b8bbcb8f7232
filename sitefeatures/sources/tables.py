"""Declared schemas of the input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a file whose columns
drift from the declared types fails at the scan instead of deep inside a job.
Only the columns a job selects are read, since Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(POINT))

SCHEMAS: dict[str, T.StructType] = {
    "geographies": T.StructType([
        T.StructField("geo_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geom", POLYGON),
    ]),
    "demographics": T.StructType([
        T.StructField("geo_id", T.StringType()),
        T.StructField("total_pop", T.LongType()),
        T.StructField("households", T.LongType()),
        T.StructField("avg_hh_income", T.DoubleType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("segment", T.StringType()),
        T.StructField("vintage", T.IntegerType()),
    ]),
    "variable_catalog": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight_variable", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "businesses": T.StructType([
        T.StructField("business_id", T.LongType()),
        T.StructField("coname", T.StringType()),
        T.StructField("naics", T.StringType()),
        T.StructField("sic", T.StringType()),
        T.StructField("employees", T.IntegerType()),
        T.StructField("sales_volume", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("geom", POINT),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "store_sites": T.StructType([
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("geom", POINT),
        T.StructField("srid", T.IntegerType()),
        T.StructField("sqft", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
    ]),
    "store_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("geom", POINT),
        T.StructField("srid", T.IntegerType()),
        T.StructField("effective_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "aoi": T.StructType([
        T.StructField("aoi_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("geom_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "road_nodes": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("geom", POINT),
    ]),
    "road_edges": T.StructType([
        T.StructField("edge_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("metres", T.LongType()),
        T.StructField("road_class", T.StringType()),
        T.StructField("street_name", T.StringType()),
    ]),
    "customer_origins": T.StructType([
        T.StructField("store_id", T.StringType()),
        T.StructField("geo_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("customers", T.LongType()),
        T.StructField("spend", T.DoubleType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
