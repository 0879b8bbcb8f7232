"""Planar subdivision: ground cut into faces that know which regions cover them.

The map is cut into square tiles. An edge is cut at tile borders and goes to the tiles it
crosses; what a region covers below its edges is passed down as a level edge along the top
of each tile further below, so every tile can be worked out on its own. Inside a tile, cuts at
every vertex and crossing leave slabs in which edges keep their order. Walking down a slab, the
signs of the edges passed so far tell which regions cover the ground below: each gap between
two edges is a face, a trapezoid with two upright sides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefeatures.functions.regions import height_sql
from sitefeatures.operators.overlay import with_region
from sitefeatures.session import ensure_checkpoint_dir

WEST, SOUTH, EAST, NORTH = -180.0, -90.0, 180.0, 90.0
TILES_PER_REGION = 4     # along each side of a region of average size
MOST_TILES = 1_000_000   # around the globe, so tiles are never narrower than about 40 m
TILE = ["tx", "ty"]


def ring(x0: str, x1: str, low0: str, low1: str, high0: str, high1: str) -> Column:
    """Closed ring of a trapezoid between ``x0`` and ``x1``."""
    corners = [(x0, low0), (x1, low1), (x1, high1), (x0, high0), (x0, low0)]
    return F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in corners])


def tile_size(shapes: DataFrame) -> float:
    """A whole fraction of the globe, fitted to the average region."""
    side = shapes.agg(F.expr("avg(greatest(region.box.maxx - region.box.minx, region.box.maxy - region.box.miny))")).first()[0]
    wanted = TILES_PER_REGION * 360.0 / side if side else 1.0
    return 360.0 / min(max(math.ceil(wanted), 1), MOST_TILES)


def _with_borders(tiles: DataFrame, size: float) -> DataFrame:
    """The sides of each tile, clipped to the map."""
    return tiles.selectExpr(
        "*", f"{WEST}D + tx * {size!r}D AS west", f"least({WEST}D + (tx + 1) * {size!r}D, {EAST}D) AS east",
        f"{SOUTH}D + ty * {size!r}D AS south", f"least({SOUTH}D + (ty + 1) * {size!r}D, {NORTH}D) AS north")


def _tile_edges(shapes: DataFrame, size: float) -> DataFrame:
    """``(tx, ty, id, x0, y0, x1, y1, s)``: what the edges of every region mean to each tile."""
    place = lambda value, origin: f"CAST(floor(({value} - {origin}D) / {size!r}D) AS BIGINT)"
    spread = (shapes.selectExpr("id", "region.box.miny AS least_y", "explode(region.edges) AS e")
              .selectExpr("*", f"explode(sequence({place('e.x0', WEST)}, {place('e.x1', WEST)})) AS tx")
              .selectExpr("*", f"greatest(e.x0, {WEST}D + tx * {size!r}D) AS u0", f"least(e.x1, {WEST}D + (tx + 1) * {size!r}D) AS u1")
              .where("u0 < u1")
              .selectExpr("id", "least_y", "e.s AS s", "tx", f"named_struct('x0', u0, 'y0', {height_sql('e', 'u0')}, 'x1', u1, "
                          f"'y1', {height_sql('e', 'u1')}) AS e"))
    down = _with_borders(spread.selectExpr("*", f"explode(sequence({place('least_y', SOUTH)}, "
                                                f"{place('greatest(e.y0, e.y1)', SOUTH)})) AS ty"), size)
    meets = lambda level: (f"CASE WHEN (e.y0 - {level}) * (e.y1 - {level}) < 0 "
                           f"THEN e.x0 + (e.x1 - e.x0) * (({level} - e.y0) / (e.y1 - e.y0)) END")
    cuts = f"array_sort(array_distinct(array_compact(array(e.x0, {meets('south')}, {meets('north')}, e.x1))))"
    parts = (down.selectExpr("*", f"{cuts} AS cuts")
             .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (at, x0)")
             .selectExpr("*", "cuts[at + 1] AS x1").selectExpr("*", f"{height_sql('e', '((x0 + x1) / 2)')} AS middle")
             .where("middle > south"))
    inside = parts.where("middle < north").selectExpr(
        "tx", "ty", "id", "x0", f"least(greatest({height_sql('e', 'x0')}, south), north) AS y0", "x1",
        f"least(greatest({height_sql('e', 'x1')}, south), north) AS y1", "s")
    # Edges above a tile only matter by whether the region reaches its top border.
    turns = (parts.where("middle >= north").selectExpr(*TILE, "id", "north", "explode(array(struct(x0 AS x, s), struct(x1 AS x, -s AS s))) AS t")
             .groupBy(*TILE, "id", "north", "t.x").agg(F.sum("t.s").alias("turn")).where("turn != 0"))
    along = Window.partitionBy(*TILE, "id").orderBy("x")
    above = (turns.withColumn("x1", F.lead("x").over(along)).withColumn("covers", F.sum("turn").over(along))
             .where("covers > 0.5 AND x1 IS NOT NULL")
             .selectExpr(*TILE, "id", "x AS x0", "north AS y0", "x1", "north AS y1", "1.0D AS s"))
    return inside.unionByName(above)


def faces(regions: DataFrame, key: str, geom: str = "geom") -> tuple[DataFrame, float]:
    """Faces of all tiles that a region touches, and the tiles' size.

    Columns: ``tx, ty, owners`` (keys of the covering regions, ascending; empty for open
    ground), ``x0, x1`` and the heights ``low0, low1, high0, high1`` at both sides.
    """
    ensure_checkpoint_dir(regions.sparkSession)
    shapes = with_region(regions.select(F.col(key).alias("id"), F.col(geom).alias("geom"))).select("id", "region").checkpoint()
    size = tile_size(shapes)
    edges = _tile_edges(shapes, size).checkpoint()
    a, b = (edges.selectExpr(*TILE, f"struct(id, x0, y0, x1, y1) AS {side}") for side in "ab")
    lo, hi = "greatest(a.x0, b.x0)", "least(a.x1, b.x1)"
    gap = lambda x: f"({height_sql('b', x)}) - ({height_sql('a', x)})"
    crossings = (a.join(b, TILE).where(f"a.id < b.id AND {lo} < {hi} AND least(a.y0, a.y1) <= greatest(b.y0, b.y1) "
                                       "AND least(b.y0, b.y1) <= greatest(a.y0, a.y1)")
                 .selectExpr(*TILE, f"{lo} AS lo", f"{hi} AS hi", f"{gap(lo)} AS g0", f"{gap(hi)} AS g1")
                 .where("signum(g0) * signum(g1) < 0").selectExpr(*TILE, "lo + (hi - lo) * (g0 / (g0 - g1)) AS x"))
    tiles = _with_borders(edges.select(*TILE).distinct(), size)
    ends = edges.selectExpr(*TILE, "explode(array(x0, x1)) AS x").union(tiles.selectExpr(*TILE, "explode(array(west, east)) AS x"))
    along = Window.partitionBy(*TILE).orderBy("left")
    slabs = (ends.union(crossings).distinct().withColumnRenamed("x", "left").withColumn("right", F.lead("left").over(along))
             .where("right IS NOT NULL").join(tiles.select(*TILE, "south", "north"), TILE))
    passed = (slabs.join(edges.selectExpr(*TILE, "struct(id, s, x0, y0, x1, y1) AS e"), TILE, "left")
              .selectExpr(*TILE, "left", "right", "south", "north", "CASE WHEN e.x0 <= left AND e.x1 >= right THEN e END AS e"))
    # Every slab starts with its top border, which belongs to no region.
    passed = (passed.where("e IS NOT NULL").selectExpr(
        *TILE, "left", "right", "south", f"{height_sql('e', 'left')} AS high0", f"{height_sql('e', 'right')} AS high1", "e.id", "e.s")
        .union(slabs.selectExpr(*TILE, "left", "right", "south", "north", "north", "NULL", "0.0D")))
    downwards = Window.partitionBy(*TILE, "left").orderBy(
        F.desc(F.col("high0") + F.col("high1")), F.col("id").isNotNull(), F.desc("high0"), "id", "s")
    passed = (passed.withColumn("above", F.collect_list(F.struct("id", "s")).over(downwards.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("low0", F.coalesce(F.lead("high0").over(downwards), "south"))
              .withColumn("low1", F.coalesce(F.lead("high1").over(downwards), "south")))
    owners = F.expr("array_sort(filter(array_distinct(array_compact(above.id)), i -> "
                    "aggregate(filter(above, p -> p.id = i), 0.0D, (t, p) -> t + p.s) > 0.5))")
    return (passed.where("high0 > low0 OR high1 > low1")
            .select(*TILE, owners.alias("owners"), F.col("left").alias("x0"), F.col("right").alias("x1"),
                    "low0", "low1", "high0", "high1")), size


def untouched(tiles: DataFrame, size: float) -> DataFrame:
    """Rectangles, in the columns of :func:`faces`, that fill the map around some tiles.

    Columns of tiles are listed in one place; there are at most ``MOST_TILES``.
    """
    tiles = _with_borders(tiles.select(*TILE).distinct(), size)
    upwards = Window.partitionBy("tx").orderBy("ty")
    eastwards = Window.orderBy("tx")
    between = (tiles.withColumn("low", F.coalesce(F.lag("north").over(upwards), F.lit(SOUTH)))
               .selectExpr("west AS x0", "east AS x1", "low", "south AS high")
               .union(tiles.groupBy("tx", "west", "east").agg(F.max("north").alias("low")).selectExpr("west", "east", "low", f"{NORTH}D")))
    columns = tiles.select("tx", "west", "east").distinct()
    beside = (columns.withColumn("x0", F.coalesce(F.lag("east").over(eastwards), F.lit(WEST))).selectExpr("x0", "west AS x1")
              .union(tiles.agg(F.coalesce(F.max("east"), F.lit(WEST)).alias("x0")).selectExpr("x0", f"{EAST}D")))
    whole = between.union(beside.selectExpr("x0", "x1", f"{SOUTH}D", f"{NORTH}D"))
    return whole.where("x0 < x1 AND low < high").selectExpr("x0", "x1", "low AS low0", "low AS low1", "high AS high0", "high AS high1")
