import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitefeatures.functions.geometry import EARTH_RADIUS_M
from sitefeatures.operators.nearest import _BoxTree, knn, within_radius
from sitefeatures.plans import layers as L
from sitefeatures.sources.tables import Tables


def hav(a, b):
    la1, la2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def brute(origins, dests, k):
    rows = []
    for oid, og in origins:
        ranked = sorted(((hav(og, dg), did) for did, dg in dests), key=lambda t: (t[0], t[1]))[:k]
        rows += [(oid, i + 1, did, d) for i, (d, did) in enumerate(ranked)]
    return rows


def test_knn_equals_brute_force(spark, small):
    t = Tables(spark, small)
    o = [(r["origin_id"], (r["geom"]["x"], r["geom"]["y"])) for r in L.origins(t).collect()]
    d = [(r["dest_id"], (r["geom"]["x"], r["geom"]["y"])) for r in L.store_points(t).collect()]
    got = sorted((r["origin_id"], r["rank"], r["dest_id"], r["distance_m"])
                 for r in knn(L.origins(t), L.store_points(t), 6).collect())
    want = sorted(brute(o, d, 6))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(g[3] == pytest.approx(w[3]) for g, w in zip(got, want))


def test_knn_ties_few_dests_and_antimeridian(spark):
    o = spark.createDataFrame([("o1", (0.0, 0.0)), ("o2", (179.9, 0.0))], "origin_id string, geom struct<x:double,y:double>")
    d = spark.createDataFrame([("b", (1.0, 0.0)), ("a", (-1.0, 0.0)), ("z", (-179.9, 0.0))],
                              "dest_id string, geom struct<x:double,y:double>")
    rows = {(r["origin_id"], r["rank"]): r["dest_id"] for r in knn(o, d, 6).collect()}
    assert rows[("o1", 1)] == "a" and rows[("o1", 2)] == "b" and rows[("o1", 3)] == "z"
    assert ("o1", 4) not in rows
    assert rows[("o2", 1)] == "z"


def test_within_radius_matches_brute_force(spark, small):
    t = Tables(spark, small)
    orig = L.origins(t)
    comps = L.competitor_points(t).withColumnRenamed("comp_dest_id", "dest_id")
    got = within_radius(orig, comps, 3000).count()
    o = [(r["origin_id"], (r["geom"]["x"], r["geom"]["y"])) for r in orig.collect()]
    c = [(r["dest_id"], (r["geom"]["x"], r["geom"]["y"])) for r in comps.collect()]
    want = sum(1 for _, og in o for _, cg in c if hav(og, cg) <= 3000)
    assert got == want


def test_few_points_are_measured_for_each_origin(spark):
    rng = random.Random(5)
    # Half of all points crowd in one place.
    places = [(i, (rng.uniform(0, 9 if i % 2 else 0.01), rng.uniform(0, 9 if i % 2 else 0.01))) for i in range(6000)]
    points = spark.createDataFrame(places, "_did long, _dg struct<x:double,y:double>").withColumn("_grp", F.lit(0))
    origins = points.where("_did % 3 = 0").select("_grp", F.col("_did").alias("_oid"), F.col("_dg").alias("_og"))
    tree = _BoxTree(points)
    assert tree.search(tree.with_reach(origins, 6)).count() < 2000 * 6 * 6


def test_origins_at_the_edge_of_a_town_do_not_measure_whole_towns(spark):
    rng = random.Random(6)
    # Made-up towns with wide empty land between them, so that some boxes hold points of two towns.
    places = [(i, (rng.uniform(0, 4) + 25 * (i % 4), rng.uniform(30, 34))) for i in range(24_000)]
    points = spark.createDataFrame(places, "_did long, _dg struct<x:double,y:double>").withColumn("_grp", F.lit(0))
    origins = points.select("_grp", F.col("_did").alias("_oid"), F.col("_dg").alias("_og"))
    tree = _BoxTree(points)
    found = tree.search(tree.with_reach(origins, 6), 6).groupBy("_oid").count()
    assert found.agg(F.min("count")).first()[0] >= 6
    assert found.agg(F.max("count")).first()[0] < 3000


def test_copies_on_one_spot_are_not_all_measured(spark):
    point = "struct<x:double,y:double>"
    crowd = [(i, (1.0 + i % 2, 1.0)) for i in range(3000)]
    origins = [(i, (0.1 * i, 1.0)) for i in range(25)]
    d, o = spark.createDataFrame(crowd, f"dest_id long, geom {point}"), spark.createDataFrame(origins, f"origin_id long, geom {point}")
    tree = _BoxTree(d.selectExpr("0 AS _grp", "dest_id AS _did", "geom AS _dg"), copies=6)
    assert tree.search(tree.with_reach(o.selectExpr("0 AS _grp", "origin_id AS _oid", "geom AS _og"), 6)).count() < 25 * 50
    got = sorted((r["origin_id"], r["rank"], r["dest_id"]) for r in knn(o, d, 6).collect())
    assert got == sorted(row[:3] for row in brute(origins, crowd, 6))


def test_origins_of_one_file_are_ranked_by_several_tasks(spark):
    points = spark.range(200).selectExpr("id AS origin_id", "id AS dest_id", "named_struct('x', id / 10D, 'y', 1D) AS geom")
    ranked = knn(points.coalesce(1), points, 3)
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1


def test_centres_of_one_file_are_found_by_several_tasks(spark, small):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        centres = L.origins(Tables(spark, small))
        assert centres.select("geom", F.spark_partition_id().alias("task")).select("task").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
