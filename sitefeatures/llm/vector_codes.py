"""Vector codes by ball k-means, in exact integer arithmetic.

A vector is cut into equal parts and each part is replaced by the number of the nearest
entry in its position's codebook. From the second round on, the search uses balls: an entry's
radius reaches its farthest part, so only entries within twice that radius are neighbours.
A part at distance d from its entry can only move to neighbours within 2d, so parts in an
entry's stable core are not compared at all, and those in the rings around it only with the
neighbours their ring reaches. The triangle inequality makes this exact, ties included.

Every round reads the whole table and hands back one sum per codebook entry and task; only
the codebooks, whose size is fixed, reach the driver. The assigned table is checkpointed
between rounds.

Vectors that are null, hold nulls or non-finite numbers, are empty, have another length than
most, or are so large that errors would not fit in 64 bits take no part. Parts of a length
that does not divide evenly are padded with zeros. Repeated rows count each time, and an
empty table gives no codes.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import attach, read_table
from sitefeatures.session import ensure_checkpoint_dir

SCALE = 256       # a component x becomes floor(SCALE * x)
PARTS = 16
ENTRIES = 64      # per codebook; at most 256, so that an index takes one byte
ROUNDS = 2
SLICE = 2048      # vectors compared at a time


@dataclass
class Balls:
    """Codebooks ``(part, entry, component)`` and, per entry, its neighbours by distance."""

    book: np.ndarray
    near: list[np.ndarray]    # entry numbers, the entry itself among them
    gaps: list[np.ndarray]    # their squared distances, ascending


def make_balls(book: np.ndarray, reach: np.ndarray) -> Balls:
    """Neighbours of every entry whose farthest part is at most ``reach`` away."""
    near, gaps = [], []
    for entries, radii in zip(book, reach):
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        for gap, radius in zip(apart, radii.tolist()):
            order = np.argsort(gap, kind="stable")
            order = order[:np.searchsorted(gap[order], 4 * radius**2, "right")]
            near.append(order)
            gaps.append(gap[order])
    return Balls(book, near, gaps)


def search_all(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Nearest entry of every part by comparing with all entries; ties go to the lower index."""
    scores = (book**2).sum(2)[:, None] - 2 * np.matmul(parts.transpose(1, 0, 2), book.transpose(0, 2, 1))
    return scores.argmin(2).T.astype(np.uint8)


def distances(parts: np.ndarray, codes: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every part to the entry of its code."""
    return ((parts - book[np.arange(len(book)), codes]) ** 2).sum(2)


def search_rings(parts: np.ndarray, codes: np.ndarray, balls: Balls) -> np.ndarray:
    """Nearest entry of every part, starting from its present entry."""
    count, size = balls.book.shape[:2]
    entry = (codes + np.arange(count) * size).ravel()
    reached = 4 * distances(parts, codes, balls.book).ravel()
    by_entry = np.argsort(entry, kind="stable")
    rings = np.empty(len(entry), np.int64)
    bounds = np.searchsorted(entry[by_entry], np.arange(count * size + 1))
    for e in np.flatnonzero(np.diff(bounds)):
        members = by_entry[bounds[e]:bounds[e + 1]]
        rings[members] = np.searchsorted(balls.gaps[e], reached[members], "right")
    moving = by_entry[rings[by_entry] > 1]
    if not len(moving):
        return codes
    width = rings[moving]
    starts = np.cumsum(width) - width
    place = np.arange(width.sum()) - np.repeat(starts, width)
    first = np.cumsum([0, *map(len, balls.near)])
    candidates = np.concatenate(balls.near)[np.repeat(first[entry[moving]], width) + place]
    who = np.repeat(moving, width)
    entries = balls.book[who % count, candidates]
    apart = ((parts.reshape(len(entry), -1)[who] - entries) ** 2).sum(1)
    least = np.minimum.reduceat(apart, starts)
    candidates = np.where(apart == np.repeat(least, width), candidates, size)
    codes = codes.ravel().copy()
    codes[moving] = np.minimum.reduceat(candidates, starts)
    return codes.reshape(-1, count)


def _parts(column: pa.Array, count: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), count, -1).astype(np.int64)


def whole_vectors(table: DataFrame, key: str, vector: str, label: str, parts: int) -> DataFrame:
    """``(key, label, v array<int>)`` of the vectors that take part, scaled and padded."""
    v = F.col(vector).cast("array<double>")
    largest = F.lit(2.0**24)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * SCALE) < largest))
    rows = table.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(F.coalesce(sound, F.lit(False)))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else parts
    scaled = F.transform(v, lambda x: F.floor(x * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), -length % parts)
    return rows.filter(F.size(vector) == length).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.concat(scaled, padding).alias("v"))


def _assign(rows: DataFrame, search, book: np.ndarray) -> DataFrame:
    """Rows with new codes and errors; ``search(parts, codes)`` finds the codes."""
    kinds = rows.select("key", "label").schema

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                parts = _parts(part.column("v"), len(book))
                old = part.column("codes").to_pylist()
                old = np.frombuffer(b"".join(old), np.uint8).reshape(len(part), -1) if old[0] else None
                codes = search(parts, old)
                error = distances(parts, codes, book).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("label"), part.column("v"),
                     pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(error)],
                    ["key", "label", "v", "codes", "error"])

    return rows.select("key", "label", "v", "codes").mapInArrow(
        run, f"key {kinds[0].dataType.simpleString()}, label {kinds[1].dataType.simpleString()}, "
             "v array<int>, codes binary, error long")


def _moved(rows: DataFrame, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks moved to the mean of their parts, and a bound on every entry's new radius."""
    count, size, width = book.shape
    names = [f"s{i}" for i in range(width)]

    def run(batches):
        total = np.zeros((count * size, width), np.int64)
        members = np.zeros(count * size, np.int64)
        reach = np.zeros(count * size, np.int64)
        for batch in batches:
            parts = _parts(batch.column("v"), count)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, count)
            entry = (codes + np.arange(count) * size).ravel()
            np.add.at(total, entry, parts.reshape(len(entry), width))
            members += np.bincount(entry, minlength=len(members))
            np.maximum.at(reach, entry, distances(parts, codes, book).ravel())
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[used]) for a in (np.arange(len(members)), members, reach, *total.T)],
            ["entry", "members", "reach", *names])

    partial = rows.select("v", "codes").mapInArrow(
        run, "entry long, members long, reach long, " + ", ".join(f"{n} long" for n in names))
    sums = partial.groupBy("entry").agg(
        F.sum("members").alias("members"), F.max("reach").alias("reach"),
        *[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names]).collect()
    moved, reach = book.reshape(-1, width).copy(), np.zeros(count * size, np.int64)
    for row in sums:
        e = row["entry"]
        moved[e] = [int(row[n]) // row["members"] for n in names]
        shift = int(((moved[e] - book.reshape(-1, width)[e]) ** 2).sum())
        reach[e] = math.isqrt(row["reach"]) + math.isqrt(shift) + 2
    return moved.reshape(book.shape), reach.reshape(count, size)


def compress(table: DataFrame, key: str, vector: str, label: str, parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(key, label, codes binary, error long)`` of every vector, and the codebooks.

    Codebooks start from the vectors with the smallest keys.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    rows = whole_vectors(table, key, vector, label, parts).withColumn("codes", F.lit(None).cast("binary"))
    seeds = [r["v"] for r in rows.orderBy("key", "v").limit(entries).select("v").collect()]
    if not seeds:
        return rows.select("key", "label", "codes", F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0))
    book = np.array(seeds, np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    search = lambda vectors, _, book=book: search_all(vectors, book)
    for _ in range(rounds):
        rows = _assign(rows, search, book).checkpoint()
        book, reach = _moved(rows, book)
        balls = make_balls(book, reach)
        search = lambda vectors, codes, balls=balls: search_rings(vectors, codes, balls)
    return _assign(rows, search, book).select("key", "label", "codes", "error").checkpoint(), book


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, its label's total error, and a digest of the codebooks."""
    coded, book = compress(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    named = coded.select(F.col("key").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error",
                         F.coalesce(F.concat(F.lit("="), "label"), F.lit("")).alias("label"))
    totals = named.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach(named, totals, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
