"""Reading corpus tables, the word rule that the text operators share, and a join for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space and the ASCII controls 9 to 13.
GAP = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"

HOT_SHARE = 1000   # a key is hot when at least one row in this many has it


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def attach(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with ``values``, which has one row per key, without gathering a hot key's rows.

    Keys of at least one row in ``HOT_SHARE`` are at most that many, so their values are
    broadcast; only rows with other keys are shuffled. ``rows`` is read several times and
    should be a stored table. Null keys find nothing.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.filter(F.col("_rows") >= rows.count() / HOT_SHARE).select(*keys, F.lit(True).alias("_hot"))
    frequent = F.broadcast(values.join(F.broadcast(hot.drop("_hot")), keys, "left_semi"))
    marked = rows.join(F.broadcast(hot), keys, "left")
    stays = F.coalesce("_hot", F.lit(False)) | F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    return (marked.filter(stays).drop("_hot").join(frequent, keys, "left")
            .unionByName(marked.filter(~stays).drop("_hot").join(values, keys, "left")))
