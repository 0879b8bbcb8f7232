import heapq
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitefeatures.operators import network as N
from sitefeatures.operators.road_cells import (
    _search_cell, k_cheapest_by_cells, reaching_nodes_by_cells, with_next_node, within_cost_by_cells)
from sitefeatures.plans import layers as L, routing
from sitefeatures.sources.tables import Tables


def dijkstra(edges, src):
    dist = {src: (0, 0)}
    heap = [(0, 0, src)]
    while heap:
        s, m, u = heapq.heappop(heap)
        if dist.get(u) != (s, m):
            continue
        for a, b, es, em in edges:
            if a == u and (b not in dist or (s + es, m + em) < dist[b]):
                dist[b] = (s + es, m + em)
                heapq.heappush(heap, (s + es, m + em, b))
    return dist


def test_k_cheapest_equals_dijkstra(spark):
    # A small grid with a one-way street, a node with no edges and two stores on one node.
    edges = []
    for i in range(5):
        for j in range(5):
            n = i * 5 + j
            if j < 4:
                edges.append((n, n + 1, 10 + (n * 7) % 13, 100 + n))
                if n != 7:
                    edges.append((n + 1, n, 10 + (n * 5) % 11, 100 + n))
            if i < 4:
                edges.append((n, n + 5, 10 + (n * 3) % 17, 120 + n))
                edges.append((n + 5, n, 10 + (n * 11) % 7, 120 + n))
    stores = [("s1", 0), ("s2", 12), ("s3", 12), ("s4", 24), ("s5", 99)]
    e = spark.createDataFrame(edges, "src long, dst long, seconds long, metres long")
    d = spark.createDataFrame(stores, "dest string, node long")
    labels = N.k_cheapest(d, e, 3)
    got = {}
    for r in labels.collect():
        got.setdefault(r["node"], []).append((r["sec"], r["met"], r["dest"]))
    for node in list(range(25)) + [99]:
        dist = dijkstra(edges, node)
        want = sorted((dist[sn][0], dist[sn][1], s) for s, sn in stores if sn in dist)[:3]
        assert sorted(got.get(node, [])) == want, node


@pytest.mark.parametrize("most_edges", [1_000_000, 40])
def test_search_by_cells_equals_dijkstra_at_every_level(spark, most_edges):
    rng, side = random.Random(3), 9
    places = [(n, (n % side / 100, n // side / 100)) for n in range(side * side)]
    # Few different costs, so that many ways are equally cheap; one-way streets; parallel segments.
    edges = [(a, b, rng.choice([1, 2]), rng.choice([5, 6])) for a, _ in places for b in (a + 1, a - 1, a + side, a - side)
             if 0 <= b < side * side and (abs(a - b) == side or a // side == b // side) and rng.random() < 0.85]
    edges += [(a, b, sec + 1, met) for a, b, sec, met in edges[:20]]
    stores = [(f"s{i}", rng.randrange(side * side)) for i in range(7)] + [("alone", 999), ("twin", 5), ("twin2", 5)]
    e = spark.createDataFrame(edges, "src long, dst long, seconds long, metres long")
    nodes = spark.createDataFrame([*places, (999, (9.0, 9.0))], "node_id long, geom struct<x:double,y:double>")
    labels = k_cheapest_by_cells(spark.createDataFrame(stores, "dest string, node long"), e, nodes, 3,
                                 cell_bits=2, most_edges=most_edges)
    got, following = {}, {}
    for r in with_next_node(labels, e).collect():
        got.setdefault(r.node, []).append((r.sec, r.met, r.dest))
        following[r.node, r.dest] = r.nxt
    home = dict(stores)
    costs = {n: dijkstra(edges, n) for n in [*range(side * side), 999]}
    for node, cost in costs.items():
        want = sorted((*cost[at], s) for s, at in stores if at in cost)[:3]
        assert sorted(got.get(node, [])) == want, node
        for sec, met, dest in want:
            ahead = [b for a, b, s, m in edges if a == node and home[dest] in costs[b]
                     and (costs[b][home[dest]][0] + s, costs[b][home[dest]][1] + m) == (sec, met)]
            assert following[node, dest] == min(ahead, default=None)


def test_components(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node_id long")
    edges = spark.createDataFrame([(2, 1), (3, 2), (5, 4), (6, 5), (4, 6), (8, 8)], "src long, dst long")
    got = {r["node_id"]: r["component_id"] for r in N.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8}


def test_routes_end_at_their_goal_or_fail(spark):
    chosen = spark.createDataFrame([(1, "s", 1, 4)], "origin_id long, dest string, start long, goal long")
    pointers = [(1, "s", 2), (2, "s", 3), (3, "s", 4)]
    labels = spark.createDataFrame(pointers, "node long, dest string, nxt long")
    route = N.follow_routes(chosen, labels).orderBy("step").collect()
    assert [r.node for r in route] == [1, 2, 3, 4]
    circle = spark.createDataFrame([*pointers[:2], (3, "s", 1)], labels.schema)
    with pytest.raises(RuntimeError):
        N.follow_routes(chosen, circle)


def test_sums_along_pointers_equal_walking_every_way(spark):
    rng = random.Random(4)
    to = {n: rng.randrange(max(0, n - 3), n) for n in range(1, 120)} | {0: None, 40: None}
    own = {n: rng.randrange(9) for n in range(120) if n % 5}
    want = Counter()
    for n, value in own.items():
        at = n
        while at is not None:
            want[at] += value
            at = to[at]
    pointers = spark.createDataFrame(list(to.items()), "node long, to long")
    values = spark.createDataFrame(list(own.items()), "node long, value long")
    got = {r.node: r.value for r in N.sums_along_pointers(pointers, values).collect()}
    assert {n: v for n, v in got.items() if v} == {n: v for n, v in want.items() if v}
    with pytest.raises(RuntimeError):
        N.sums_along_pointers(spark.createDataFrame([(1, 2), (2, 1)], pointers.schema), values)


def test_exposure_counts_the_segments_of_every_cheapest_route(spark, small):
    t = Tables(spark, small)
    at = {r.node_id: tuple(r.geom) for r in t.road_nodes.collect()}
    homes = {r.geo_id: r.households or 0 for r in L.demographics(t).collect()}
    origins, households = Counter(), Counter()
    for r in routing.nearest_routes(spark, small, k=1).collect():
        for pair in zip(r.route, r.route[1:]):
            segment = tuple(map(tuple, pair))
            origins[segment] += 1
            households[segment] += homes.get(r.origin_id, 0)
    rows = routing.road_exposure(spark, small).collect()
    assert rows and len(rows) == len(origins)
    assert {(at[r.src], at[r.dst]): (r.origins, r.households) for r in rows} == {
        s: (n, households[s]) for s, n in origins.items()}


def test_cells_stay_small_on_a_large_network(spark, monkeypatch):
    def whole_network(*args, **kwargs):
        raise AssertionError("a cell outgrew its limit")

    monkeypatch.setattr("sitefeatures.operators.road_cells.k_cheapest", whole_network)
    side = 24
    nodes = spark.createDataFrame([(n, (n % side / 100, n // side / 100)) for n in range(side * side)],
                                  "node_id long, geom struct<x:double,y:double>")
    edges = [(a, b, 1, 5) for a in range(side * side) for b in (a + 1, a - 1, a + side, a - side)
             if 0 <= b < side * side and (abs(a - b) == side or a // side == b // side)]
    e = spark.createDataFrame(edges, "src long, dst long, seconds long, metres long")
    stores = spark.createDataFrame([("corner", 0), ("middle", side * side // 2 + side // 2)], "dest string, node long")
    got = {(r.node, r.dest): r.sec for r in k_cheapest_by_cells(stores, e, nodes, 2, cell_bits=6, most_edges=300).collect()}
    assert got == {(n, dest): abs(n % side - at % side) + abs(n // side - at // side)
                   for n in range(side * side) for dest, at in (("corner", 0), ("middle", side * side // 2 + side // 2))}


@pytest.mark.parametrize("most_edges", [1_000_000, 1])
def test_service_areas_by_cells_equal_dijkstra(spark, most_edges):
    rng, side = random.Random(8), 8
    nodes = [(n, (n % side / 100, n // side / 100)) for n in range(side * side)]
    edges = [(a, b, rng.choice([1, 2, 3]), 5) for a, _ in nodes for b in (a + 1, a - 1, a + side, a - side)
             if 0 <= b < side * side and (abs(a - b) == side or a // side == b // side) and rng.random() < 0.9]
    stores = [("a", 0), ("b", 27), ("c", 27), ("d", 60)]
    got = within_cost_by_cells(
        spark.createDataFrame(stores, "dest string, node long"),
        spark.createDataFrame(edges, "src long, dst long, seconds long, metres long"),
        spark.createDataFrame(nodes, "node_id long, geom struct<x:double,y:double>"), 7, cell_bits=3, most_edges=most_edges)
    costs = {n: dijkstra(edges, n) for n, _ in nodes}
    assert sorted(map(tuple, got.select("node", "dest", "sec").collect())) == sorted(
        (n, dest, cost[at][0]) for n, cost in costs.items() for dest, at in stores if at in cost and cost[at][0] <= 7)


def test_cell_spreads_only_what_is_cheaper_than_before():
    # A road of 100 places towards place 0; everything on it is known but for a new, cheaper way in at place 98.
    edges = pd.DataFrame([(n + 1, n, 1, 1) for n in range(99)], columns=["src", "dst", "sec", "met"])
    columns = ["place", "dest", "sec", "met", "fresh"]
    known = pd.DataFrame([(n, "a", n, n, False) for n in range(100)], columns=columns)
    arrived = pd.DataFrame([(98, "b", 5, 5, True), (50, "c", 60, 60, True)], columns=columns)
    found = _search_cell(pd.concat([known, arrived]), edges, 1, float("inf"))
    assert sorted(found.itertuples(index=False, name=None)) == [(98, "b", 5, 5), (99, "b", 6, 6)]


@pytest.mark.parametrize("most_edges", [1_000_000, 3])
def test_reaching_nodes_by_cells_follow_one_way_streets(spark, most_edges):
    nodes = spark.createDataFrame([(n, (n / 100, 0.0)) for n in range(12)], "node_id long, geom struct<x:double,y:double>")
    # One way towards 0, but for the segment from 7 to 6, which is missing; 9 and 10 form a circle of their own.
    ways = [(n + 1, n, 1, 1) for n in range(11) if n != 6] + [(9, 10, 1, 1), (3, 2, 2, 2)]
    edges = spark.createDataFrame(ways, "src long, dst long, seconds long, metres long")
    found = reaching_nodes_by_cells(spark.createDataFrame([(0,), (0,)], "node long"), edges, nodes, 2, most_edges)
    assert sorted(r["node"] for r in found.collect()) == list(range(7))
