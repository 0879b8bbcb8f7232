"""Packing documents into batches of near-equal length with the least padding.

Documents longer than the context are cut into context-sized pieces, so lengths are bounded
and their global histogram has at most ``context`` rows. Over that histogram dynamic
programming finds the bucket boundaries with the least total padding. Inside each bucket
pieces fill batches up to a token budget.

Every document ends with one end mark, so null and empty texts are pieces of length 1.
Repeated documents are packed each time; an empty table gives no batches.

``pack_tokens`` measures texts in tokens of the byte-pair encoding. ``pack`` takes any length
column; without one it counts UTF-8 bytes, which suits models that read single bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.llm.bpe import count_tokens
from sitefeatures.llm.corpus import read_table
from sitefeatures.session import ensure_checkpoint_dir

CONTEXT = 8192
BUCKETS = 16
BATCH_TOKENS = 32 * CONTEXT
SHARD_ROWS = 50_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths that pad least: every piece is padded to the next boundary.

    ``cost[j]`` after b steps is the least padded total of the first j lengths in at most b
    buckets; the last bucket starts at any i < j and is as long as its longest member.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = np.zeros((buckets, n + 1), np.int32)
    for b in range(buckets):
        new = cost.copy()
        for j in range(1, n + 1):
            options = cost[:j] + float(lengths[j - 1]) * (before[j] - before[:j])
            starts[b, j] = i = int(options.argmin())
            new[j] = options[i]
        cost = new
    chosen, j = [], n
    for b in reversed(range(buckets)):
        if j == 0:
            break
        chosen.append(int(lengths[j - 1]))
        j = int(starts[b, j])
    return sorted(chosen)


def cut(docs: DataFrame, length: Column, context: int, key: str = "doc_id") -> DataFrame:
    """``(key, piece, start, length)``: context-sized pieces that cover each document."""
    sized = docs.select(key, F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long").alias("_n"))
    last = F.floor((F.col("_n") - 1) / context)
    return (sized.select(key, "_n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
            .select(key, "piece", (F.col("piece") * context).alias("start"),
                    F.least(F.lit(context), F.col("_n") - F.col("piece") * context).alias("length")))


def pack(docs: DataFrame, length: Column | None = None, key: str = "doc_id", context: int = CONTEXT,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``(key, piece, start, length, padded, batch_id, slot)``.

    Batches of one bucket are numbered inside shards of about ``SHARD_ROWS`` pieces, so no
    task orders a whole bucket; at most one batch per shard stays partly filled.
    """
    own = F.octet_length("text") + 1 if length is None else length
    pieces = cut(docs, own, context, key)
    found = np.array(sorted(tuple(r) for r in pieces.groupBy("length").count().collect()),
                     np.int64).reshape(-1, 2)
    edges = best_boundaries(found[:, 0], found[:, 1], buckets) or [context]
    sums = np.add.reduceat(found[:, 1], np.searchsorted(found[:, 0], [0, *[e + 1 for e in edges[:-1]]])
                           ) if len(found) else [0]
    padded = F.coalesce(*[F.when(F.col("length") <= e, F.lit(e)) for e in edges])
    shards = F.coalesce(*[F.when(F.col("padded") == e, F.lit(int(s) // SHARD_ROWS + 1))
                          for e, s in zip(edges, sums)])
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded")))
    placed = (pieces.withColumn("padded", padded)
              .withColumn("_shard", F.pmod(F.xxhash64(key, "piece"), shards)))
    order = Window.partitionBy("padded", "_shard").orderBy(key, "piece")
    return (placed.withColumn("_at", F.row_number().over(order) - 1)
            .select(key, "piece", "start", "length", "padded",
                    F.concat_ws("-", "padded", "_shard", F.floor(F.col("_at") / room)).alias("batch_id"),
                    F.pmod(F.col("_at"), room).cast("int").alias("slot")))


def pack_tokens(docs: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None,
                **limits: int) -> DataFrame:
    """``pack`` with lengths in tokens; a piece is that slice of the document's token ids.

    The counts are read twice, so they are checkpointed and every text is encoded once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = count_tokens(docs, key, tokenizer_dir=tokenizer_dir).checkpoint()
    return pack(counted, F.col("n_tokens") + 1, key, **limits)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batches for all documents."""
    return pack_tokens(read_table(spark, folder, "documents"))
