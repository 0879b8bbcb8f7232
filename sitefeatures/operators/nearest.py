"""Exact k-nearest and radius joins by great-circle distance.

The k-nearest join searches a tree of boxes through equi joins instead of comparing all pairs;
so does the join whose radius differs by origin.

The tree
--------
Destinations are sorted along a space-filling curve without jumps, so neighbours in the table are
neighbours on the map. Every 16 consecutive ones share a bounding box, every 16 boxes share a
larger box, and so on up to a single box. A box therefore holds at most 16 children however
crowded a place is, even where many destinations stand on one point, and empty land costs nothing.

The search
----------
An origin first looks up the box that its own place on the curve falls into, one row per level.
The k-th nearest of the destinations there bounds the distance within which it must look. Then it
walks down the tree once more, into every box that reaches into that distance, or into the radius
of a radius join. For each box the least and the largest possible distance to the origin are known.
Where the curve leaps from one town to the next, a box can hold points of both, and the first bound
is as wide as the land between them; the boxes met on the way down then narrow it. Only points of
the last boxes left are measured, a few times k for each origin, whatever the number of
destinations and however many stand on one spot. Longitude wraps at ±180°.

Ties are broken by the lower destination id, so results equal a brute-force
ranking over all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitefeatures.functions import geometry as G
from sitefeatures.session import ensure_checkpoint_dir

R = G.EARTH_RADIUS_M
# 2 ** 4 neighbours share a box.
FAN_BITS = 4
# monotonically_increasing_id keeps the row number in the low 33 bits, the partition above them.
ROW_BITS = 33
# Row numbers shifted by this are all 0: the box around everything.
ROOT_BITS = 63
# Tables of up to so many rows are sent to every executor, and so are points in up to so many leaves.
SMALL = 100_000
FEW_LEAVES = 8_192
# A task ranks the destinations of about so many origins.
ORIGINS_PER_TASK = 20_000


@F.pandas_udf(T.LongType())
def _hilbert(x: pd.Series, y: pd.Series) -> pd.Series:
    """Position on Hilbert's curve through 2 ** 31 columns and rows."""
    top = 2**31 - 1
    col, row = (np.clip(np.nan_to_num(v.to_numpy("float64")) * top, 0, top).astype("int64") for v in (x, y))
    position = np.zeros(len(col), "int64")
    for bit in range(30, -1, -1):
        right, upper = (col >> bit) & 1, (row >> bit) & 1
        position = position << 2 | ((3 * right) ^ upper)
        turned = (upper == 0) & (right == 1)
        col, row = np.where(turned, top - col, col), np.where(turned, top - row, row)
        col, row = np.where(upper == 0, row, col), np.where(upper == 0, col, row)
    return pd.Series(position)


def curve_position(point: str) -> Column:
    """Position of a point column on a space-filling curve, along which neighbours always touch."""
    return _hilbert((F.col(point)["x"] + 180) / 360, (F.col(point)["y"] + 90) / 180)


def _usable(geom: str) -> Column:
    return F.col(geom).isNotNull() & ~F.isnan(F.col(geom)["x"]) & ~F.isnan(F.col(geom)["y"])


def _place_in_run(*columns: pa.Array) -> np.ndarray:
    """For each row, how many rows just before it are equal to it in all columns."""
    rows = np.arange(len(columns[0]))
    starts = np.ones(len(rows), bool)
    starts[1:] = False
    for column in columns:
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return rows - np.maximum.accumulate(np.where(starts, rows, 0))


def _into_leaves(copies: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn sorted points into rows of neighbours; of those on one spot only the first ``copies`` are kept."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if copies:
                x, y = (pc.struct_field(batch["_dg"], c) for c in ("x", "y"))
                batch = batch.filter(pa.array(_place_in_run(batch["_grp"], x, y) < copies))
            first = np.flatnonzero(_place_in_run(batch["_grp"]) % 2**FAN_BITS == 0)
            inner = [c for c in batch.schema.names if c not in ("_grp", "_z")]
            points = pa.StructArray.from_arrays([batch[c] for c in inner], inner)
            ends = pa.array(np.append(first, batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["_grp"].take(first), batch["_z"].take(first),
                                              pa.ListArray.from_arrays(ends, points)], ["_grp", "_z0", "_points"])
    return leaves


class _BoxTree:
    """Destinations ``(_grp, _did, _dg, ...)`` in boxes, level by level, up to one box for each group.

    A search for the k nearest never needs more than the k lowest ids of one spot, so ``copies`` can
    leave out the others.
    """

    def __init__(self, dests: DataFrame, copies: int | None = None):
        ensure_checkpoint_dir(dests.sparkSession)
        order = ["_grp", "_z", "_dg", "_did"]
        points = dests.where(F.col("_grp").isNotNull())
        kind = T.StructType([dests.schema["_grp"], T.StructField("_z0", T.LongType()),
                             T.StructField("_points", T.ArrayType(points.drop("_grp").schema))])
        # Box numbers must not change when a lost task runs again, so they are written once.
        self.leaves = (points.withColumn("_z", curve_position("_dg"))
                       .repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInArrow(_into_leaves(copies), kind)
                       .withColumn("_box", F.monotonically_increasing_id()).checkpoint())
        x, y = F.col("_points._dg.x"), F.col("_points._dg.y")
        level = self.leaves.select("_grp", "_box", F.size("_points").alias("_n"), F.array_min(x).alias("_x0"),
                                   F.array_max(x).alias("_x1"), F.array_min(y).alias("_y0"), F.array_max(y).alias("_y1"),
                                   "_z0").checkpoint()
        last = level.agg(
            F.max(F.col("_box").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("row"),
            F.max(F.shiftright("_box", ROW_BITS)).alias("partition"), F.count("_box").alias("leaves")).first()
        # Of a box's number on each level, so many low bits of its leaves' numbers are left out.
        self.shifts = [0]
        while (last["row"] or 0) >> self.shifts[-1] >= 1 << FAN_BITS:
            self.shifts.append(self.shifts[-1] + FAN_BITS)
        if last["partition"]:
            self.shifts.append(ROW_BITS)
            while last["partition"] >> (self.shifts[-1] - ROW_BITS) >= 1 << FAN_BITS:
                self.shifts.append(self.shifts[-1] + FAN_BITS)
        self.shifts.append(ROOT_BITS)
        if last["leaves"] <= FEW_LEAVES:
            self.leaves = F.broadcast(self.leaves)
        few = last["leaves"] <= SMALL
        self.levels = [F.broadcast(level) if few else level]
        edges = {"_x0": F.min, "_x1": F.max, "_y0": F.min, "_y1": F.max}
        for lower, upper in pairwise(self.shifts):
            level = level.groupBy("_grp", F.shiftright("_box", upper - lower).alias("_box")).agg(
                F.sum("_n").alias("_n"), *[f(c).alias(c) for c, f in edges.items()], F.min("_z0").alias("_z0"),
                F.array_sort(F.collect_list(F.struct("_z0", "_box"))).alias("_inner"))
            if not few:
                level = level.checkpoint()
                few = level.count() <= SMALL
            self.levels.append(F.broadcast(level) if few else level)

    def with_reach(self, origins: DataFrame, need: int) -> DataFrame:
        """Add ``_reach`` to origins ``(_grp, _oid, _og)``: the haversine of an angle within which each
        surely has ``need`` destinations; null where there are fewer."""
        # An origin stays in its task from here to its ranking, however few files the origins come from.
        tasks = max(origins.sparkSession.sparkContext.defaultParallelism, origins.count() // ORIGINS_PER_TASK)
        found = origins.withColumn("_z", curve_position("_og")).repartition(tasks, "_oid").withColumns(
            {"_box": F.lit(0).cast("long"), "_reach": F.lit(None).cast("double")})
        reach = F.when(F.col("_n") >= need, F.col("_hi")).otherwise(F.col("_reach"))
        for level in reversed(self.levels[1:]):
            before = F.filter("_inner", lambda box: box["_z0"] <= F.col("_z"))
            inner = F.coalesce(F.try_element_at(before, F.lit(-1)), F.get("_inner", F.lit(0)))["_box"]
            found = _with_bounds(found.join(level.drop("_z0"), ["_grp", "_box"])).select(
                *origins.columns, "_z", inner.alias("_box"), reach.alias("_reach"))
        metres = F.expr(f"sort_array(transform(_points, p -> {G.haversine_sql('_og', 'p._dg')}))")
        measured = F.pow(F.sin(F.get(metres, F.lit(need - 1)) / (2 * R)), 2) * (1 + 1e-9) + 1e-16
        return found.join(self.leaves.drop("_z0"), ["_grp", "_box"]).select(
            *origins.columns, F.coalesce(measured, "_reach").alias("_reach"))

    def search(self, origins: DataFrame, need: int | None = None) -> DataFrame:
        """Join origins ``(_grp, _oid, _og, _reach, ...)`` to the points within reach, all points where it is null.

        If only the ``need`` nearest are wanted, the reach shrinks on the way down to that of the nearest
        box with so many points.
        """
        found = origins.withColumn("_outer", F.lit(0).cast("long"))
        near = F.col("_reach").isNull() | (F.col("_lo") <= F.col("_reach"))
        for level, (lower, upper) in zip(reversed(self.levels[:-1]), reversed(list(pairwise(self.shifts)))):
            inner = level.withColumn("_outer", F.shiftright("_box", upper - lower))
            found = _with_bounds(found.join(inner, ["_grp", "_outer"])).where(near)
            if need and lower:
                enough = F.min(F.when(F.col("_n") >= need, F.col("_hi"))).over(Window.partitionBy("_grp", "_oid", "_og"))
                found = found.withColumn("_reach", F.least("_reach", enough)).where(near)
            found = found.select(*origins.columns, F.col("_box").alias("_outer"))
        found = found.withColumnRenamed("_outer", "_box").join(self.leaves.drop("_z0"), ["_grp", "_box"])
        # The small margin covers rounding.
        metres = 2 * R * F.asin(F.sqrt(F.least(F.col("_reach"), F.lit(1.0)))) * (1 + 1e-6) + 0.001
        return (found.select(*origins.columns, F.inline("_points")).withColumn("_dist", G.haversine_m("_og", "_dg"))
                .where(F.col("_reach").isNull() | (F.col("_dist") <= metres)))


def _with_bounds(pairs: DataFrame) -> DataFrame:
    """Add ``_lo`` and ``_hi``: bounds on the haversine of the angle from ``_og`` to points of the box."""
    def hav(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    px, py = F.col("_og")["x"], F.col("_og")["y"]
    x0, x1, y0, y1 = (F.col(c) for c in ("_x0", "_x1", "_y0", "_y1"))
    near_x, far_x = F.greatest(F.lit(0.0), x0 - px, px - x1), F.greatest(F.abs(px - x0), F.abs(px - x1))
    near_y, far_y = F.greatest(F.lit(0.0), y0 - py, py - y1), F.greatest(F.abs(py - y0), F.abs(py - y1))
    # A gap of more than 180 degrees is shorter the other way round, which hav() takes into account.
    least_x = F.least(hav(near_x), hav(far_x))
    most_x = F.when((near_x <= 180) & (far_x >= 180), F.lit(1.0)).otherwise(F.greatest(hav(near_x), hav(far_x)))
    least_cos = F.cos(F.radians(F.greatest(F.abs(y0), F.abs(y1))))
    most_cos = F.when((y0 <= 0) & (y1 >= 0), F.lit(1.0)).otherwise(
        F.cos(F.radians(F.least(F.abs(y0), F.abs(y1)))))
    own_cos = F.cos(F.radians(py))
    # The small margin covers rounding.
    lo = (hav(near_y) + own_cos * least_cos * least_x) * (1 - 1e-9) - 1e-16
    return pairs.withColumn("_lo", lo).withColumn("_hi", hav(far_y) + own_cos * most_cos * most_x)


def knn(origins: DataFrame, dests: DataFrame, k: int, origin_id: str = "origin_id",
        dest_id: str = "dest_id", origin_geom: str = "geom", dest_geom: str = "geom",
        dest_payload: list[str] | None = None, exclude_same_id: bool = False,
        group: str | None = None) -> DataFrame:
    """k nearest destinations per origin.

    Returns ``(origin_id, rank, dest_id, *dest_payload, distance_m)`` with rank
    1..min(k, #destinations). Origin ids must be unique (within their group).
    Origins or destinations without a point are ignored. ``exclude_same_id``
    drops pairs whose ids are equal (self-pairs when a layer is ranked against
    itself). With ``group``, both sides carry that column and an origin is ranked
    only against destinations of its own group (for example, per area of
    interest); the output then starts with ``group``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    payload = list(dest_payload or [])
    need = k + 1 if exclude_same_id else k
    grp = (F.col(group) if group else F.lit(0)).alias("_grp")
    tree = _BoxTree(dests.where(_usable(dest_geom)).select(
        grp, F.col(dest_id).alias("_did"), F.col(dest_geom).alias("_dg"), *payload), need)
    # Written once, as a point can take long to work out.
    o = origins.select(grp, F.col(origin_id).alias("_oid"), F.col(origin_geom).alias("_og")).checkpoint()
    found = tree.search(tree.with_reach(o.where(_usable("_og")), need), need)
    if exclude_same_id:
        found = found.where(F.col("_oid") != F.col("_did"))
    rank = F.row_number().over(Window.partitionBy("_grp", "_oid").orderBy("_dist", "_did"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= k).select(
        *([F.col("_grp").alias(group)] if group else []), F.col("_oid").alias(origin_id),
        F.col("_rank").alias("rank"), F.col("_did").alias(dest_id), *payload, F.col("_dist").alias("distance_m"))


def within_own_radius(origins: DataFrame, dests: DataFrame, radius: str, origin_id: str = "origin_id",
                      dest_id: str = "dest_id") -> DataFrame:
    """All (origin_id, dest_id, distance_m) pairs within the metres that each origin's ``radius`` gives."""
    tree = _BoxTree(dests.where(_usable("geom")).select(
        F.lit(0).alias("_grp"), F.col(dest_id).alias("_did"), F.col("geom").alias("_dg")))
    angle = F.least(F.col(radius) / (2 * R), F.lit(math.pi / 2))
    found = tree.search(origins.where(_usable("geom")).select(
        F.lit(0).alias("_grp"), F.col(origin_id).alias("_oid"), F.col("geom").alias("_og"),
        F.col(radius).alias("_radius"), F.pow(F.sin(angle), 2).alias("_reach")).where("_radius IS NOT NULL"))
    return found.where(F.col("_dist") <= F.col("_radius")).select(
        F.col("_oid").alias(origin_id), F.col("_did").alias(dest_id), F.col("_dist").alias("distance_m"))


def _columns(band: Column, side: float) -> Column:
    """How many cells share a band of latitude, so that none is wider than ``side`` degrees of a great circle."""
    south, north = F.radians(band * side - 90), F.radians((band + 1) * side - 90)
    widest = F.when((south <= 0) & (north >= 0), F.lit(1.0)).otherwise(F.greatest(F.cos(south), F.cos(north)))
    return F.greatest(F.lit(1), F.ceil(widest * 360 / side))


def map_cell(point: str, side: float) -> Column:
    """The cell ``(band, column)`` of a point on a grid whose cells keep their size up to the poles."""
    band = F.floor((F.col(point)["y"] + 90) / side)
    columns = _columns(band, side)
    return F.struct(band.alias("band"), F.pmod(F.floor((F.col(point)["x"] + 180) / 360 * columns), columns).alias("column"))


def map_cells_within(point: str, reach: float, side: float) -> Column:
    """All cells that may hold a point within ``reach`` degrees of a great circle."""
    x, y = F.col(point)["x"], F.col(point)["y"]
    reach = reach * (1 + 1e-6) + 1e-9
    # Near a pole every longitude is in reach.
    beside = F.when(F.abs(y) + reach >= 90, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(y)))) + 1e-9)

    def in_band(band: Column) -> Column:
        columns = _columns(band, side)
        first = F.floor((x - beside + 180) / 360 * columns)
        last = F.least(F.floor((x + beside + 180) / 360 * columns), first + columns - 1)
        return F.transform(F.sequence(first, last), lambda c: F.struct(
            band.alias("band"), F.pmod(c, columns).alias("column")))

    bands = F.sequence(F.floor((y - reach + 90) / side), F.floor((y + reach + 90) / side))
    return F.flatten(F.transform(bands, in_band))


def within_radius(origins: DataFrame, dests: DataFrame, radius_m: float) -> DataFrame:
    """All (origin_id, dest_id, distance_m) pairs within ``radius_m`` (inclusive).

    One radius for all origins needs no tree: grid cells are about as large as the radius at any
    latitude, so the few cells around an origin hold every destination in range.
    """
    reach = math.degrees(radius_m / R)
    side = max(reach, 1e-5)
    d = dests.where(_usable("geom")).select(F.col("dest_id").alias("_did"), F.col("geom").alias("_dg"))
    probe = (origins.where(_usable("geom")).select(F.col("origin_id").alias("_oid"), F.col("geom").alias("_og"))
             .withColumn("_cell", F.explode(map_cells_within("_og", reach, side))))
    found = (probe.join(d.withColumn("_cell", map_cell("_dg", side)), "_cell")
             .withColumn("_dist", G.haversine_m("_og", "_dg")))
    return found.where(F.col("_dist") <= radius_m).select(
        F.col("_oid").alias("origin_id"), F.col("_did").alias("dest_id"), F.col("_dist").alias("distance_m"))
