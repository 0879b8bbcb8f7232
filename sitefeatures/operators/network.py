"""Road-network operators as iterated DataFrame joins.

No origin-by-destination matrix is ever built. Costs spread backwards along
directed edges from the destinations, one hop per round, as a join of the
labels that changed in the last round with the edges, followed by a grouped
minimum. Every round the state is checkpointed to the session's reliable
checkpoint folder, which cuts the lineage and lets a lost executor resume from
the last round instead of the first.

k cheapest destinations
-----------------------
Each node keeps at most k labels ``(dest, seconds, metres, next)``, the k best
destinations by (seconds, metres, destination id). The pruning is exact: if a
destination is among an origin's k best, it is among the k best of every node
on its cheapest path, because anything better for such a node would also be
better for the origin. ``next`` is the smallest next node among cheapest paths,
so following it gives the lexicographically smallest node sequence.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefeatures.operators.nearest import knn
from sitefeatures.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint a round's state to the session's reliable checkpoint folder.

    Each round's plan refers to the previous state more than once, so without a
    cut the plan would double in size every round; the checkpoint also means a
    lost executor costs one round, not the whole search.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def snap(points: DataFrame, point_id: str, nodes: DataFrame, geom: str = "geom") -> DataFrame:
    """``(point_id, node_id, snap_m)``: the nearest road node of each point (ties lower node_id)."""
    near = knn(points.select(point_id, geom), nodes.select("node_id", "geom"), 1,
               origin_id=point_id, dest_id="node_id", origin_geom=geom)
    return near.select(point_id, "node_id", F.col("distance_m").alias("snap_m"))


def snap_layers(layers: list[tuple[DataFrame, str]], nodes: DataFrame) -> list[DataFrame]:
    """:func:`snap` for several layers ``(points, id column)`` in one search, so that junctions are sorted only once."""
    points = reduce(DataFrame.unionByName, [
        df.select(F.struct(F.lit(i).alias("layer"), F.col(key).cast("string").alias("id")).alias("point"), "geom")
        for i, (df, key) in enumerate(layers)])
    ensure_checkpoint_dir(nodes.sparkSession)
    near = snap(points, "point", nodes).checkpoint()
    return [near.where(F.col("point.layer") == i).select(
        F.col("point.id").cast(df.schema[key].dataType).alias(key), "node_id", "snap_m")
        for i, (df, key) in enumerate(layers)]


def _top_k(labels: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("node").orderBy("sec", "met", "dest")
    return labels.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def hop_edges(edges: DataFrame, hops: int = 4) -> DataFrame:
    """Cheapest paths of up to ``hops`` edges as shortcut edges ``(src, dst, seconds, metres, first)``.

    ``first`` is the path's first node after ``src``; among equally cheap paths
    the smallest first node is kept. Spreading labels over shortcuts instead of
    single edges divides the number of rounds by about ``hops`` while next-hop
    pointers still name real neighbours. Built by repeated squaring, with a
    grouped minimum per node pair after each join.
    """
    base = (edges.groupBy("src", "dst")
            .agg(F.min(F.struct("seconds", "metres")).alias("_c"))
            .select("src", "dst", F.col("_c.seconds").alias("seconds"), F.col("_c.metres").alias("metres"),
                    F.col("dst").alias("first")))
    cur, span = base, 1
    while span * 2 <= hops:
        a = cur.alias("a")
        b = cur.alias("b")
        two = (a.join(b, F.col("a.dst") == F.col("b.src"))
               .where(F.col("a.src") != F.col("b.dst"))
               .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"),
                       (F.col("a.seconds") + F.col("b.seconds")).alias("seconds"),
                       (F.col("a.metres") + F.col("b.metres")).alias("metres"),
                       F.col("a.first").alias("first")))
        cur = (cur.unionByName(two).groupBy("src", "dst")
               .agg(F.min(F.struct("seconds", "metres", "first")).alias("_c"))
               .select("src", "dst", "_c.seconds", "_c.metres", "_c.first"))
        cur = cur.checkpoint(eager=True)
        span *= 2
    return cur


def k_cheapest(dest_nodes: DataFrame, edges: DataFrame, k: int, max_rounds: int = 10000,
               hops: int = 4) -> DataFrame:
    """Per node, the k cheapest destinations: ``(node, dest, sec, met, nxt)``.

    ``dest_nodes``: ``(dest, node)``. ``edges``: ``(src, dst, seconds, metres)``
    with positive seconds, travelled src to dst. A destination at the node
    itself costs 0 with ``nxt`` null. When ``dest_nodes`` has columns ``sec`` and ``met``,
    the search starts from these costs. Labels spread over shortcut edges of up
    to ``hops`` edges (see :func:`hop_edges`).
    """
    short = hop_edges(edges, hops)
    rev = short.select(F.col("dst").alias("node"), F.col("src").alias("from"),
                       F.col("seconds").alias("e_sec"), F.col("metres").alias("e_met"),
                       F.col("first")).persist()
    start = [F.col(c) if c in dest_nodes.columns else F.lit(0).cast("long").alias(c) for c in ("sec", "met")]
    state = _top_k(dest_nodes.select("node", "dest", *start, F.lit(None).cast("long").alias("nxt")), k)
    state = _cut(state, 0)
    frontier = state
    for round_no in range(1, max_rounds + 1):
        cand = (frontier.join(rev, "node")
                .select(F.col("from").alias("node"), "dest", (F.col("sec") + F.col("e_sec")).alias("sec"),
                        (F.col("met") + F.col("e_met")).alias("met"), F.col("first").alias("nxt")))
        best = (cand.groupBy("node", "dest").agg(F.min(F.struct("sec", "met", "nxt")).alias("_b"))
                .select("node", "dest", "_b.sec", "_b.met", "_b.nxt"))
        merged = (state.unionByName(best).groupBy("node", "dest")
                  .agg(F.min(F.struct("sec", "met", "nxt")).alias("_b"))
                  .select("node", "dest", "_b.sec", "_b.met", "_b.nxt"))
        new_state = _cut(_top_k(merged, k), round_no)
        frontier = new_state.join(state.select("node", "dest", "sec", "met"),
                                  ["node", "dest", "sec", "met"], "left_anti").persist()
        state = new_state
        log.info("k_cheapest round %d", round_no)
        if frontier.isEmpty():
            return state
    raise RuntimeError(f"network search did not converge in {max_rounds} rounds")


def within_cost(dest_nodes: DataFrame, edges: DataFrame, limit_s: int, max_rounds: int = 10000,
                hops: int = 4) -> DataFrame:
    """``(node, dest, sec)``: every node reaching a destination within ``limit_s`` seconds."""
    rev = hop_edges(edges, hops).select(F.col("dst").alias("node"), F.col("src").alias("from"),
                       F.col("seconds").alias("e_sec")).persist()
    state = _cut(dest_nodes.select("node", "dest").distinct().withColumn("sec", F.lit(0).cast("long")), 0)
    frontier = state
    for round_no in range(1, max_rounds + 1):
        cand = (frontier.join(rev, "node")
                .select(F.col("from").alias("node"), "dest", (F.col("sec") + F.col("e_sec")).alias("sec"))
                .where(F.col("sec") <= limit_s))
        merged = state.unionByName(cand).groupBy("node", "dest").agg(F.min("sec").alias("sec"))
        new_state = _cut(merged, round_no)
        frontier = new_state.join(state, ["node", "dest", "sec"], "left_anti").persist()
        state = new_state
        if frontier.isEmpty():
            return state
    raise RuntimeError(f"network search did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(node_id, component_id)`` with component_id the smallest node id of its component.

    Direction is ignored. Uses the alternating large-star / small-star rounds of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
    which converge in a logarithmic number of rounds instead of one round per
    hop of the graph's diameter.
    """
    e = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
         .where(F.col("u") != F.col("v")))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = _cut(e, 1)

    def star(ed: DataFrame, large: bool) -> DataFrame:
        both = ed.unionByName(ed.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        if large:
            m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
            out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            small = both.where(F.col("v") <= F.col("u"))
            m = small.groupBy("u").agg(F.min("v").alias("m"))
            out = (small.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(m.select("u", F.col("m").alias("v"))))
        out = out.where(F.col("u") != F.col("v"))
        return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    cur = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    cur = _cut(cur, 1)
    for round_no in range(1, max_rounds + 1):
        nxt = star(star(cur, True), False)
        nxt = _cut(nxt, round_no + 1)
        changed = (nxt.join(cur, ["u", "v"], "left_anti").limit(1).count()
                   + cur.join(nxt, ["u", "v"], "left_anti").limit(1).count())
        cur = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = cur.groupBy("u").agg(F.min("v").alias("p"))
    ids = nodes.select("node_id")
    return (ids.join(parent, ids["node_id"] == parent["u"], "left")
            .select("node_id", F.least(F.coalesce("p", "node_id"), F.col("node_id")).alias("component_id")))


def follow_routes(chosen: DataFrame, labels: DataFrame) -> DataFrame:
    """Expand chosen paths into node sequences by following next-hop pointers.

    ``chosen``: ``(key..., dest, start, goal)`` where ``key`` columns identify a
    path; ``labels``: ``(node, dest, nxt)``. Returns ``(key..., step, node)``.
    Pointers are doubled: from those of one step come those of 2, 4, 8 steps and so on. Used
    from the longest to the shortest, each adds as many nodes to a route as are known already,
    so a route of n steps takes about 2 log n rounds. Pointers that go in a circle are an error.
    """
    keys = [c for c in chosen.columns if c not in ("dest", "start", "goal")]
    goals = chosen.select("dest", F.col("goal").alias("node")).distinct()
    hop = _cut(labels.where(F.col("nxt").isNotNull()).select("node", "dest", F.col("nxt").alias("to"))
               .join(goals, ["node", "dest"], "left_anti"), 0)
    most, hops = hop.count(), []
    while not hop.isEmpty():
        if 2 ** len(hops) > most:
            raise RuntimeError(f"routes did not reach their goals in {most} steps")
        hops.append(hop)
        further = hop.select("dest", F.col("node").alias("to"), F.col("to").alias("end"))
        hop = _cut(hop.join(further, ["dest", "to"]).select("node", "dest", F.col("end").alias("to")), len(hops))
    places = chosen.select(*keys, "dest", F.lit(0).alias("step"), F.col("start").alias("node"))
    for i, hop in reversed(list(enumerate(hops))):
        further = places.join(hop, ["node", "dest"]).select(*keys, "dest", (F.col("step") + 2**i).alias("step"),
                                                            F.col("to").alias("node"))
        places = _cut(places.unionByName(further), i)
    return places.select(*keys, "step", "node")


def sums_along_pointers(pointers: DataFrame, own: DataFrame) -> DataFrame:
    """Per node, the values of all nodes whose pointers lead through it, its own included.

    ``pointers``: ``(node, to)``, at most one per node, ``to`` null where a way ends; ``own``:
    ``(node, values...)``, one row per node, which may leave nodes out. Round i adds what lies 2**i to 2**(i+1) - 1
    steps behind a node, so ways of n steps take about log n rounds and no way is ever listed
    node by node. Pointers that go in a circle are an error.
    """
    values = [c for c in own.columns if c != "node"]
    hop = _cut(pointers.where(F.col("to").isNotNull()).select("node", "to"), 0)
    sums, most, rounds = own, hop.count(), 0
    while not hop.isEmpty():
        if 2 ** rounds > most:
            raise RuntimeError(f"pointers did not end within {most} steps")
        passed_on = hop.join(sums, "node").select(F.col("to").alias("node"), *values)
        sums = _cut(sums.unionByName(passed_on).groupBy("node").agg(*[F.sum(v).alias(v) for v in values]), rounds)
        further = hop.select(F.col("node").alias("to"), F.col("to").alias("end"))
        hop = _cut(hop.join(further, "to").select("node", F.col("end").alias("to")), rounds)
        rounds += 1
    return sums
