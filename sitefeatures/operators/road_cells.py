"""Cheapest destinations by road, found cell by cell.

Spreading costs junction by junction takes a round for every segment of a route. Here the map is
cut into cells of equally many neighbouring junctions, however crowded a place is, and a round
spreads costs through whole cells:

1. Each cell is searched on its own. Costs of junctions just outside that have a segment into it
   are handed on to the cells there.
2. A cell that was handed something spreads only what is cheaper than the costs found in it before.
   So a later round costs little more than the few junctions it changes.
3. When nothing is handed on any more, the best of all costs found are final.

The number of rounds is that of cells which a cheapest route crosses. Destinations are usually
spread over the map, so few routes cross many. A cell is searched by one task, which holds no more
than the cell's segments and costs. A cell with more than ``most_edges`` segments would be too large; then
the searches of :mod:`sitefeatures.operators.network` take over, which hold no cell in one task.

A destination among the k cheapest of a junction is also among the k cheapest of every junction on
the way there, so keeping k of them everywhere loses nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefeatures.operators.nearest import ROW_BITS, curve_position
from sitefeatures.operators.network import k_cheapest, within_cost
from sitefeatures.session import ensure_checkpoint_dir


def _numbered(nodes: DataFrame) -> DataFrame:
    """``(node, place)``: junctions numbered from 0 along a space-filling curve."""
    order = ["_z", "node"]
    rows = (nodes.select(F.col("node_id").alias("node"), curve_position("geom").alias("_z")).dropDuplicates(["node"])
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("node", F.monotonically_increasing_id().alias("_id")).checkpoint())
    part = F.shiftright("_id", ROW_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = rows.groupBy(part).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        "node", (F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("place"))


def _search_cell(labels: pd.DataFrame, edges: pd.DataFrame, k: float, limit_s: float) -> pd.DataFrame:
    """Dijkstra's search backwards from all ``fresh`` labels of one cell at once, k destinations for each place.

    The other labels were found before. Returned are those that are new or cheaper now.
    """
    into = defaultdict(list)
    for src, dst, sec, met in zip(*(edges[c].tolist() for c in ("src", "dst", "sec", "met"))):
        into[dst].append((src, sec, met))
    # Numbers in the order of the destinations' ids are faster to compare.
    numbers, ids = pd.factorize(labels["dest"], sort=True)
    labels = labels.assign(dest=numbers)
    # Per place the best label of each destination, and the last of k labels once there are so many.
    known, last, found = defaultdict(dict), {}, []

    def add(place: int, label: tuple) -> bool:
        best = known[place]
        if place in last and label >= last[place] or label[2] in best and label >= best[label[2]]:
            return False
        best[label[2]] = label
        if len(best) > k:
            del best[last[place][2]]
        if len(best) == k:
            last[place] = max(best.values())
        return True

    def rows(part: pd.DataFrame) -> zip:
        return zip(*(part[c].tolist() for c in ("sec", "met", "dest", "place")))

    for *label, place in rows(labels[~labels["fresh"]]):
        add(place, tuple(label))
    queue = list(rows(labels[labels["fresh"]]))
    heapify(queue)
    while queue:
        sec, met, dest, place = heappop(queue)
        if add(place, (sec, met, dest)):
            found.append((sec, met, dest, place))
            for src, more_sec, more_met in into.get(place, ()):
                label = sec + more_sec, met + more_met, dest
                if label[0] <= limit_s and (src not in last or label < last[src]) and (
                        dest not in (there := known[src]) or label < there[dest]):
                    heappush(queue, (*label, src))
    out = pd.DataFrame(found, columns=["sec", "met", "dest", "place"])
    return out.assign(dest=ids.take(out["dest"].astype("int64")))[["place", "dest", "sec", "met"]]


def _search(labels: DataFrame, edges: DataFrame, bits: int, k: float, limit_s: float) -> DataFrame:
    """New labels ``(cell, place, dest, sec, met)`` that each cell finds for its places and those just outside."""
    kind = labels.schema["dest"].dataType.simpleString()

    def search(cell: tuple, seen: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        found = _search_cell(seen, ways, k, limit_s)
        found.insert(0, "cell", cell[0])
        return found

    return (labels.groupBy("cell").cogroup(edges.groupBy(F.shiftright("dst", bits).alias("cell")))
            .applyInPandas(search, f"cell long, place long, dest {kind}, sec long, met long"))


def _best(labels: DataFrame, k: float) -> DataFrame:
    """The cheapest cost of each place and destination, for the k cheapest destinations of a place."""
    best = (labels.repartition("place").groupBy("place", "dest").agg(F.min(F.struct("sec", "met")).alias("_b"))
            .select("place", "dest", "_b.*"))
    if k == math.inf:
        return best
    rank = F.row_number().over(Window.partitionBy("place").orderBy("sec", "met", "dest"))
    return best.withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")


def _largest_cell(edges: DataFrame, bits: int) -> int:
    return edges.groupBy(F.shiftright("dst", bits)).count().agg(F.max("count")).first()[0] or 0


def _spread(dest_nodes: DataFrame, edges: DataFrame, nodes: DataFrame, k: float, limit_s: float,
            cell_bits: int, most_edges: int) -> DataFrame:
    ensure_checkpoint_dir(nodes.sparkSession)
    places = _numbered(nodes).checkpoint()
    from_place, to_place = (places.select(F.col("node").alias(c), F.col("place").alias(f"_{c}")) for c in ("src", "dst"))
    graph = edges.join(from_place, "src").join(to_place, "dst").select(
        F.col("_src").alias("src"), F.col("_dst").alias("dst"), F.col("seconds").alias("sec"),
        F.col("metres").alias("met")).checkpoint()
    own = dest_nodes.join(places, "node").select(
        "place", "dest", F.lit(0).cast("long").alias("sec"), F.lit(0).cast("long").alias("met")).checkpoint()
    if _largest_cell(graph, cell_bits) > most_edges:
        start, roads = own.withColumnRenamed("place", "node"), graph.withColumnsRenamed({"sec": "seconds", "met": "metres"})
        labels = (k_cheapest(start, roads, k, hops=1) if limit_s == math.inf else
                  within_cost(start, roads, limit_s, hops=1).withColumn("met", F.lit(None).cast("long")))
        labels = labels.withColumnRenamed("node", "place")
        return labels.join(places, "place").select("node", "dest", "sec", "met")
    home = F.shiftright("place", cell_bits)
    fresh = own.select(home.alias("cell"), "*", F.lit(True).alias("fresh"))
    new = _search(fresh, graph, cell_bits, k, limit_s).checkpoint()
    found = new
    while not (handed_on := new.where(F.col("cell") != home)).isEmpty():
        fresh = handed_on.withColumn("cell", home).withColumn("fresh", F.lit(True))
        awake = F.broadcast(fresh.select("cell").distinct())
        before = found.join(awake, "cell", "left_semi").withColumn("fresh", F.lit(False))
        ways = graph.join(awake, F.shiftright("dst", cell_bits) == F.col("cell"), "left_semi")
        new = _search(before.unionByName(fresh), ways, cell_bits, k, limit_s).checkpoint()
        found = found.unionByName(new)
    labels = _best(found.where(F.col("cell") == home).drop("cell"), k)
    return labels.join(places, "place").select("node", "dest", "sec", "met")


def k_cheapest_by_cells(dest_nodes: DataFrame, edges: DataFrame, nodes: DataFrame, k: int,
                        cell_bits: int = 14, most_edges: int = 1_000_000) -> DataFrame:
    """Per node, the k cheapest destinations ``(node, dest, sec, met)``, ties by metres, then lower dest.

    ``dest_nodes``: ``(dest, node)``; ``edges``: ``(src, dst, seconds, metres)`` with positive
    seconds, travelled src to dst; ``nodes``: ``(node_id, geom)`` with every node of the other two.
    A cell holds ``2 ** cell_bits`` nodes.
    """
    return _spread(dest_nodes, edges, nodes, k, math.inf, cell_bits, most_edges)


def within_cost_by_cells(dest_nodes: DataFrame, edges: DataFrame, nodes: DataFrame, limit_s: int,
                         cell_bits: int = 12, most_edges: int = 1_000_000) -> DataFrame:
    """``(node, dest, sec)``: every node reaching a destination within ``limit_s`` seconds; see :func:`k_cheapest_by_cells`."""
    return _spread(dest_nodes, edges, nodes, math.inf, limit_s, cell_bits, most_edges).drop("met")


def reaching_nodes_by_cells(target_nodes: DataFrame, edges: DataFrame, nodes: DataFrame,
                            cell_bits: int = 14, most_edges: int = 1_000_000) -> DataFrame:
    """``(node)``: every node from which some target node can be reached along directed edges.

    All ways cost nothing here, so a node that was reached once is never visited again.
    """
    free = F.lit(0).cast("long")
    target = target_nodes.select("node").distinct().select(F.lit(0).alias("dest"), "node")
    ways = edges.select("src", "dst").distinct().select("*", free.alias("seconds"), free.alias("metres"))
    return _spread(target, ways, nodes, 1, math.inf, cell_bits, most_edges).select("node")


def with_next_node(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``nxt``, the smallest next node on a cheapest way to ``dest``; null at the destination."""
    ahead = (edges.select(F.col("src").alias("node"), F.col("dst").alias("nxt"), "seconds", "metres")
             .join(labels.withColumnRenamed("node", "nxt"), "nxt")
             .select("node", "dest", (F.col("sec") + F.col("seconds")).alias("sec"),
                     (F.col("met") + F.col("metres")).alias("met"), "nxt"))
    key = ["node", "dest", "sec", "met"]
    return labels.join(ahead.groupBy(*key).agg(F.min("nxt").alias("nxt")), key, "left")
