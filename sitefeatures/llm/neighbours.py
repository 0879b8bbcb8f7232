"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised on their own, so a few centroids per half span a
fine grid of cells. For each query a heap walks the centroid pairs from the best summed
score on until the cells visited hold enough vectors; those are then ranked by their exact
inner products. How many are enough is measured: on a sample, it is the share of vectors
that must be visited for the wanted recall.

Every vector is indexed; only codebooks and that share come from a bounded sample. Rows of
the grid with many vectors are split over several tasks, so a vector that is very frequent
does not end up in one. Vectors that are null, empty, zero, of another length than most, or
hold nulls or non-finite numbers take no part. Rows repeating an id count once. Equal scores
rank by id. Fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table

CENTROIDS = 32       # per half
SAMPLE = 20_000      # vectors that codebooks and visited share are fitted to at most
RECALL = 0.96        # wanted on the sample
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


@dataclass
class MultiIndex:
    """Codebooks of both halves, vectors per cell, and how many to visit per query."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    wanted: int = 0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], 1)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(nearest_centroid(half, book)
                     for half, book in zip(self.halves(vectors), (self.first, self.second)))

    def walk(self, query: np.ndarray) -> list[tuple[int, int]]:
        """Cells from the best summed score on, until ``wanted`` vectors are reached."""
        near, far = (half[0] @ book.T for half, book in
                     zip(self.halves(query[None]), (self.first, self.second)))
        rows, columns = np.argsort(-near, kind="stable"), np.argsort(-far, kind="stable")
        heap, visited, reached = [(-near[rows[0]] - far[columns[0]], 0, 0)], [], 0
        while heap and reached < self.wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i]), int(columns[j])
            if self.counts[cell]:
                visited.append(cell)
                reached += int(self.counts[cell])
            if j + 1 < len(columns):
                heapq.heappush(heap, (-near[rows[i]] - far[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (-near[rows[i + 1]] - far[columns[0]], i + 1, 0))
        return visited


def nearest_centroid(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (2 * vectors @ book.T - (book**2).sum(1)).argmax(1)


def centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means from evenly spaced starting rows."""
    book = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest_centroid(vectors, book)
        size = np.bincount(own, minlength=len(book))
        for c in np.flatnonzero(size):
            book[c] = vectors[own == c].mean(0)
    return book


def share_to_visit(index: MultiIndex, sample: np.ndarray, top: int, recall: float) -> float:
    """The share of the sample that 200 of its vectors must visit to meet their neighbours."""
    a, b = index.cells(sample)
    index.counts = np.zeros((len(index.first), len(index.second)), int)
    np.add.at(index.counts, (a, b), 1)
    index.wanted = len(sample)
    needed = []
    for q in np.linspace(0, len(sample) - 1, min(200, len(sample))).astype(int):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        best = np.argsort(-scores)[:min(top, len(sample) - 1)]
        order = index.walk(sample[q])
        reached = dict(zip(order, np.cumsum([index.counts[c] for c in order])))
        needed += [reached[int(a[i]), int(b[i])] for i in best]
    return float(np.quantile(needed, recall)) / len(sample) if needed else 1.0


def clean_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` in double precision, without rows that cannot be compared."""
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = (table.select(F.col(key).cast("long").alias("id"), v.alias("v"))
             .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad
                     & F.exists(v, lambda x: x != 0)))
    common = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("v") == (common.n if common else 0)).dropDuplicates(["id"])


def build_index(vectors: DataFrame, top: int, recall: float = RECALL) -> MultiIndex | None:
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return None
    rows = np.array(sample.v.tolist())
    half = max(1, rows.shape[1] // 2)
    index = MultiIndex(centroids(rows[:, :half], CENTROIDS), centroids(rows[:, half:], CENTROIDS),
                       np.zeros(0))
    share = share_to_visit(index, rows, top, recall)
    index.counts = np.zeros_like(index.counts)
    for row in place(vectors, index).groupBy("a", "b").count().toLocalIterator():
        index.counts[row.a, row.b] = row["count"]
    index.wanted = max(top + 1, int(np.ceil(share * index.counts.sum())))
    return index


def place(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Add each vector's cell ``(a, b)``."""
    @F.pandas_udf("struct<a:int,b:int>")
    def cell(batch: pd.Series) -> pd.DataFrame:
        if batch.empty:
            return pd.DataFrame({"a": [], "b": []})
        return pd.DataFrame(dict(zip("ab", index.cells(np.array(batch.tolist())))))
    return vectors.select("id", "v", cell("v").alias("_c")).select("id", "v", "_c.*")


def _matrix(table: pa.Table, dim: int) -> np.ndarray:
    return table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray,
          rough: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ids and exact scores; near-ties of the rough scores are all scored again."""
    rough = np.where(ids == query_id, -np.inf, rough)
    enough = min(top, len(rough)) - 1
    edge = np.partition(rough, len(rough) - 1 - enough)[len(rough) - 1 - enough]
    margin = 1e-9 * (1 + abs(edge)) if np.isfinite(edge) else 0
    at = np.flatnonzero((rough >= edge - margin) & (rough > -np.inf))
    scores = (vectors[at] * query).sum(1)
    order = np.lexsort((ids[at], -scores))[:top]
    return ids[at][order], scores[order]


def search(vectors: DataFrame, queries: DataFrame, index: MultiIndex, top: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the best of each query's visited cells."""
    dim = index.first.shape[1] + index.second.shape[1]
    splits = (index.counts.sum(1) // BLOCK_VECTORS + 1).tolist()
    query_blocks = int(queries.count()) // BLOCK_QUERIES + 1

    @F.pandas_udf("array<struct<a:int,bs:array<int>>>")
    def cells_to_visit(batch: pd.Series) -> pd.Series:
        out = []
        for query in batch:
            rows: dict[int, list[int]] = {}
            for a, b in index.walk(np.asarray(query)):
                rows.setdefault(a, []).append(b)
            out.append([{"a": a, "bs": bs} for a, bs in rows.items()])
        return pd.Series(out, dtype=object)

    def rank(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if entries.num_rows and asked.num_rows:
            ids, stored, columns = (entries.column("id").to_numpy(), _matrix(entries, dim),
                                    entries.column("b").to_numpy())
            query_ids, wanted = asked.column("id").to_numpy(), _matrix(asked, dim)
            visited = np.zeros((len(query_ids), len(index.second)), bool)
            for row, bs in enumerate(asked.column("bs").to_pylist()):
                visited[row, bs] = True
            for start in range(0, len(query_ids), 256):
                rough = wanted[start:start + 256] @ stored.T
                rough[~visited[start:start + 256][:, columns]] = -np.inf
                for i, scores in enumerate(rough, start):
                    best = _best(ids, stored, query_ids[i], wanted[i], scores, top)
                    found.append((np.full(len(best[0]), query_ids[i]), *best))
        merged = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(merged[0], pa.int64()), "id": pa.array(merged[1], pa.int64()),
                         "score": pa.array(merged[2], pa.float64())})

    split_of = F.array(*map(F.lit, splits))
    entries = (place(vectors, index)
               .withColumn("part", F.pmod(F.xxhash64("id"), F.get(split_of, F.col("a"))))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asked = (queries.select("id", "v", F.explode(cells_to_visit("v")).alias("_c")).select("id", "v", "_c.*")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.get(split_of, F.col("a")) - 1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")))
    keys = ["a", "part", "block"]
    found = (entries.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(rank, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, folder: str, top: int = 20, every: int = 20) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by ``every``."""
    vectors = clean_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    index = build_index(vectors, top)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return (search(vectors, vectors.filter(F.col("id") % every == 0), index, top)
            .withColumnRenamed("id", "vec_id"))
