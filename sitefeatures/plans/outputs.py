"""Where jobs that persist tables write, and how.

Jobs that must leave tables behind (cleaned inputs, quarantines, exports, the
training CSV) take an output folder argument. When a caller has none, they
write under ``<spark.checkpoint.dir>/outputs``, in a folder for each job and
input: on a cluster that setting names a shared folder every executor can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sitefeatures.session import ensure_checkpoint_dir


def default_output_dir(spark: SparkSession, job: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/outputs/{job}"


def output_dir(spark: SparkSession, root: str, job: str, given: str | None = None) -> str:
    """The folder given, or the default one of this job for the tables in ``root``."""
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return given.rstrip("/") if given else default_output_dir(spark, f"{job}/{tag}")


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def worked_out(df: DataFrame) -> DataFrame:
    """The table held in the checkpoint folder, for jobs that both write and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
