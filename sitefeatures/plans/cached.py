"""The training table built in persisted, resumable stages.

Each stage (origins with demographics, nearest stores, nearest competitors) is
written to the interim folder under a name that carries a fingerprint of its
inputs and parameters. A stage counts as complete only when Spark's commit
marker ``_SUCCESS`` is present, which the output committer writes after every
task has finished. A rerun reuses complete stages whose fingerprint matches and
rebuilds the others, so a stopped run resumes where it stopped and a changed
input or parameter never reuses a stale stage.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.plans import layers as L
from sitefeatures.plans import training as TR
from sitefeatures.plans.outputs import output_dir
from sitefeatures.sources.tables import Tables, read_table


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, root: str, tables: list[str], params: dict) -> str:
    """Hash of the parameters and of every row of the input tables, in any order."""
    sums = {}
    for name in tables:
        df = read_table(spark, root, name)
        # The hash skips nulls, so their places are hashed too.
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        sums[name] = [str(v) for v in df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()]
    blob = json.dumps({"inputs": sums, "params": params}, sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    marker, fs = _hadoop_fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def cached_stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the stage at ``path`` when complete; else build, write and read it back."""
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cached_training_table(spark: SparkSession, root: str, interim_dir: str | None = None,
                          k: int = TR.K, comp_k: int = TR.K, brand: str = L.BRAND,
                          out_path: str | None = None) -> DataFrame:
    """The training table of :func:`training.build_training_table`, built in cached stages."""
    interim = output_dir(spark, root, "cached_training_table", interim_dir)
    t = Tables(spark, root)

    def fp(names: list[str], params: dict) -> str:
        return input_fingerprint(spark, root, names, params)

    f_demo = fp(["geographies", "demographics"], {"stage": "demographics"})
    f_st = fp(["geographies", "store_sites"], {"stage": "stores", "k": k})
    f_cp = fp(["geographies", "businesses"], {"stage": "competitors", "k": comp_k, "brand": brand})

    demo = cached_stage(spark, f"{interim}/origins_demographics-{f_demo}", lambda: TR.add_demographics_frame(
        L.geographies_of_level(t, L.BLOCK_GROUP).selectExpr("geo_id AS origin_id"), L.demographics(t)))
    st = cached_stage(spark, f"{interim}/nearest_stores-{f_st}",
                      lambda: TR.store_slots(L.origins(t), L.store_points(t), k))
    cp = cached_stage(spark, f"{interim}/nearest_competitors-{f_cp}",
                      lambda: TR.competitor_slots(L.origins(t), L.competitor_points(t, brand), comp_k))
    out = TR.assemble(demo, st, cp, k, comp_k)
    target = out_path or f"{interim}/master_train.csv"
    TR.write_training_csv(out, target)
    return out
