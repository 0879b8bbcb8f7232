"""Token counts for every context limit from one exact length histogram.

Documents are encoded and counted by length. Suffix sums over that histogram then answer
for each length L at once: how many documents and tokens there are up to L, how many are
longer, and how many tokens remain if every text is cut at L.

The suffix sums run in two steps, over blocks of ``BLOCK`` lengths and then inside each
block, so no task holds the whole histogram. Null and empty texts count as length 0, an
empty table gives no rows, and repeated documents count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.llm.bpe import count_tokens
from sitefeatures.llm.corpus import read_table
from sitefeatures.session import ensure_checkpoint_dir

BLOCK = 1024


def histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """``(length, n_docs)``, exact."""
    return (lengths.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def limits(counted: DataFrame) -> DataFrame:
    """One row per length that occurs, seen as a context limit.

    ``docs_over`` and ``tokens_over`` describe longer documents, ``truncated_tokens`` is the
    corpus size when every text is cut at the limit, ``share_whole`` is the quantile rank:
    the share of documents that fit.
    """
    sized = counted.select(
        "length", "n_docs", (F.col("length") * F.col("n_docs")).alias("n_tokens"),
        F.floor(F.col("length") / BLOCK).alias("block"))
    blocks = sized.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("n_tokens").alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("total_docs"),
        F.sum("t").over(everything).alias("total_tokens"))
    longer = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = sized.join(blocks, "block").select(
        "length", "n_docs", "n_tokens", "total_docs", "total_tokens",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_over"),
        (F.col("later_tokens") + F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)))
        .alias("tokens_over"))
    return rows.select(
        F.col("length").alias("context_limit"), "n_docs", "docs_over", "tokens_over", "total_tokens",
        (F.col("total_tokens") - F.col("tokens_over") + F.col("context_limit") * F.col("docs_over"))
        .alias("truncated_tokens"),
        (1 - F.col("docs_over") / F.col("total_docs")).alias("share_whole"))


def context_limits(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """What every possible context limit would keep of the documents.

    The histogram is read twice, so it is checkpointed and every text is encoded once.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, folder, "documents")
    return limits(histogram(count_tokens(docs, tokenizer_dir=tokenizer_dir)).checkpoint())
