"""Road-network jobs: snapping, cheapest stores by road, routes, service areas.

Origins (Block Group centroids), stores and competitors snap to their nearest
road node; snap distance is reported, not added to travel cost. The graph is
the cleaned edge table (exact repeats once, no null or non-positive costs, no
edges to unknown nodes), travelled from src to dst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitefeatures.operators import network as N
from sitefeatures.operators.road_cells import (
    k_cheapest_by_cells, reaching_nodes_by_cells, with_next_node, within_cost_by_cells)
from sitefeatures.plans import layers as L
from sitefeatures.plans.enrich import combine, load_catalog
from sitefeatures.plans.outputs import output_dir, worked_out, write_table
from sitefeatures.plans.training import DEMO_COLUMNS, add_demographics_frame, slots, write_training_csv
from sitefeatures.sources.ingest import usable_edges
from sitefeatures.sources.tables import Tables

K = 6


def snap_to_network(spark: SparkSession, root: str) -> DataFrame:
    """Every origin centre and every store with its nearest road node and distance."""
    t = Tables(spark, root)
    nodes = t.road_nodes
    o = N.snap(L.origins(t).withColumnRenamed("origin_id", "feature_id"), "feature_id", nodes)
    s = N.snap(L.store_points(t).withColumnRenamed("dest_id", "feature_id"), "feature_id", nodes)
    return (o.select(F.lit("origin").alias("kind"), "*")
            .unionByName(s.select(F.lit("store").alias("kind"), "*")))


def _ranked_by_network(t: Tables, dests: DataFrame, dest_id: str, k: int, payload: list[str] | None = None,
                       snapped: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rank destinations per origin by road cost.

    Returns (ranked, labels, origin_nodes): ``ranked`` is ``(origin_id, rank,
    dest_id, seconds, metres, *payload)``. ``snapped`` holds the origins' and the destinations'
    nodes if they are known.
    """
    payload = payload or []
    nodes = t.road_nodes
    origin_nodes, dest_nodes = snapped or N.snap_layers([(L.origins(t), "origin_id"), (dests, dest_id)], nodes)
    labels = worked_out(k_cheapest_by_cells(
        dest_nodes.select(F.col(dest_id).alias("dest"), F.col("node_id").alias("node")), usable_edges(t), nodes, k))
    w = Window.partitionBy("origin_id").orderBy("sec", "met", "dest")
    ranked = (origin_nodes.select("origin_id", F.col("node_id").alias("node")).join(labels, "node")
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
              .select("origin_id", F.col("rank").cast("int").alias("rank"), F.col("dest").alias(dest_id),
                      F.col("sec").alias("seconds"), F.col("met").alias("metres")))
    if payload:
        ranked = ranked.join(dests.select(dest_id, *payload), dest_id, "left")
    return ranked, labels, origin_nodes


def nearest_by_network(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """For every origin, the k stores with the least road travel time, with time and length."""
    t = Tables(spark, root)
    ranked, _, _ = _ranked_by_network(t, L.store_points(t), "dest_id", k)
    return ranked


def nearest_routes(spark: SparkSession, root: str, k: int = K, out_path: str | None = None) -> DataFrame:
    """The k cheapest stores per origin with travel time, length and the route line.

    The route follows next-hop pointers from the origin's node; among paths of
    equal seconds and metres it is the one with the smaller node-id sequence.
    """
    t = Tables(spark, root)
    stores = L.store_points(t)
    ranked, labels, origin_nodes = _ranked_by_network(t, stores, "dest_id", k)
    store_nodes = N.snap(stores, "dest_id", t.road_nodes).select("dest_id", F.col("node_id").alias("goal"))
    chosen = (ranked.join(origin_nodes.select("origin_id", F.col("node_id").alias("start")), "origin_id")
              .join(store_nodes, "dest_id")
              .select("origin_id", "rank", F.col("dest_id").alias("dest"), "start", "goal"))
    steps = N.follow_routes(chosen, with_next_node(labels, usable_edges(t)))
    pts = t.road_nodes.select(F.col("node_id").alias("node"), "geom")
    routes = (steps.join(pts, "node")
              .groupBy("origin_id", "rank")
              .agg(F.array_sort(F.collect_list(F.struct("step", "geom"))).alias("_p"))
              .select("origin_id", "rank", F.transform("_p", lambda s: s["geom"]).alias("route")))
    out = worked_out(ranked.join(routes, ["origin_id", "rank"], "left").select(
        "origin_id", "rank", "dest_id", "seconds", "metres", "route"))
    write_table(out, f"{output_dir(spark, root, 'nearest_routes', out_path)}/nearest_routes")
    return out


def drive_time_service_areas(spark: SparkSession, root: str, limit_s: int = 600) -> DataFrame:
    """For each store, the origins that can reach it within ``limit_s`` seconds by road."""
    t = Tables(spark, root)
    nodes = t.road_nodes
    store_nodes = N.snap(L.store_points(t), "dest_id", nodes)
    reach = within_cost_by_cells(store_nodes.select(F.col("dest_id").alias("dest"), F.col("node_id").alias("node")),
                                 usable_edges(t), nodes, limit_s)
    origin_nodes = N.snap(L.origins(t), "origin_id", nodes).select("origin_id", F.col("node_id").alias("node"))
    return origin_nodes.join(reach, "node").select(
        F.col("dest").alias("store_id"), "origin_id", F.col("sec").alias("seconds"))


def unreachable_origins(spark: SparkSession, root: str) -> DataFrame:
    """Origins from whose road node no store's node can be reached."""
    t = Tables(spark, root)
    nodes = t.road_nodes
    origin_nodes, store_nodes = N.snap_layers([(L.origins(t), "origin_id"), (L.store_points(t), "dest_id")], nodes)
    reach = reaching_nodes_by_cells(store_nodes.select(F.col("node_id").alias("node")), usable_edges(t), nodes)
    return (origin_nodes.join(reach.select(F.col("node").alias("node_id")), "node_id", "left_anti")
            .select("origin_id", "node_id"))


def road_components(spark: SparkSession, root: str) -> DataFrame:
    """The connected piece of the road network (direction ignored) holding each node."""
    t = Tables(spark, root)
    return N.connected_components(t.road_nodes, usable_edges(t))


def training_table_by_network(spark: SparkSession, root: str, k: int = K, comp_k: int = K,
                              brand: str = L.BRAND, out_path: str | None = None) -> DataFrame:
    """The training table with stores and competitors ranked by road travel cost."""
    t = Tables(spark, root)
    stores, comps = L.store_points(t), worked_out(L.competitor_points(t, brand))
    origin_nodes, store_nodes, comp_nodes = N.snap_layers(
        [(L.origins(t), "origin_id"), (stores, "dest_id"), (comps, "comp_dest_id")], t.road_nodes)
    st, _, _ = _ranked_by_network(t, stores, "dest_id", k, snapped=[origin_nodes, store_nodes])
    cp, _, _ = _ranked_by_network(t, comps, "comp_dest_id", comp_k, payload=["comp_brand_name"],
                                  snapped=[origin_nodes, comp_nodes])
    st_slots = slots(st, ["origin_id"], {"dest_id": "dest_id", "seconds": "seconds", "metres": "metres"}, k)
    cp_slots = slots(cp, ["origin_id"], {"dest_id": "comp_dest_id", "brand_name": "comp_brand_name",
                                         "seconds": "seconds", "metres": "metres"}, comp_k, prefix="comp_")
    base = add_demographics_frame(L.origins(t).select("origin_id"), L.demographics(t))
    cols = ["origin_id", *DEMO_COLUMNS]
    for r in range(1, k + 1):
        cols += [f"dest_id_{r:02d}", f"seconds_{r:02d}", f"metres_{r:02d}"]
    for r in range(1, comp_k + 1):
        cols += [f"comp_dest_id_{r:02d}", f"comp_brand_name_{r:02d}", f"comp_seconds_{r:02d}",
                 f"comp_metres_{r:02d}"]
    out = base.join(st_slots, "origin_id", "left").join(cp_slots, "origin_id", "left").select(*cols)
    out = worked_out(out)
    write_training_csv(out, f"{output_dir(spark, root, 'training_table_by_network', out_path)}/master_train.csv")
    return out


def network_catchments(spark: SparkSession, root: str) -> DataFrame:
    """Each store with the origins that reach it most cheaply by road, and their demographics."""
    t = Tables(spark, root)
    stores = L.store_points(t)
    ranked, _, _ = _ranked_by_network(t, stores, "dest_id", 1)
    served = worked_out(ranked.select(F.col("dest_id").alias("store_id"), "origin_id")
                        .join(L.demographics(t).withColumnRenamed("geo_id", "origin_id"), "origin_id", "left")
                        .withColumn("w", F.lit(1.0)))
    every = stores.select(F.col("dest_id").alias("store_id"))
    catalog = load_catalog(t)
    totals = combine(served, every, "store_id", catalog, list(DEMO_COLUMNS))
    counts = {c["variable"] for c in catalog if c["kind"] == "count"}
    origins = served.groupBy("store_id").agg(F.count(F.lit(1)).alias("origins"))
    return totals.join(origins, "store_id", "left").select(
        "store_id", F.coalesce("origins", F.lit(0)).cast("long").alias("origins"),
        *[F.coalesce(F.col(v), F.lit(0.0)).cast("long").alias(v) if v in counts else F.col(v)
          for v in DEMO_COLUMNS])


def road_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per road segment, the origins and households that pass it on the way to their cheapest store.

    A junction on the way to an origin's cheapest store has the same cheapest store, so one pointer
    per junction describes all routes, and counts are added up along them.
    """
    t = Tables(spark, root)
    _, labels, origin_nodes = _ranked_by_network(t, L.store_points(t), "dest_id", 1)
    ahead = worked_out(with_next_node(labels, usable_edges(t)).select("node", F.col("nxt").alias("to")))
    homes = L.demographics(t).select(F.col("geo_id").alias("origin_id"), "households")
    starts = (origin_nodes.join(homes, "origin_id", "left").groupBy(F.col("node_id").alias("node"))
              .agg(F.count(F.lit(1)).alias("origins"), F.coalesce(F.sum("households"), F.lit(0)).alias("households")))
    passing = N.sums_along_pointers(ahead, starts)
    return (ahead.where(F.col("to").isNotNull()).join(passing, "node")
            .select(F.col("node").alias("src"), F.col("to").alias("dst"), "origins", "households"))
