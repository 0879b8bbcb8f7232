"""Jobs that write tables, revise rankings or rebuild history, checked against plain Python."""

import os
import random

import pytest
from sitefeatures.functions import geometry as G
from sitefeatures.operators.nearest import knn, within_own_radius
from sitefeatures.plans import enrich, export, geography, layers as L, mask
from sitefeatures.sources.tables import Tables
from test_nearest import brute, hav

POINT = "struct<x:double,y:double>"
POLYGON = f"array<array<{POINT}>>"


def square(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def test_nearest_with_a_dense_city_copies_of_one_point_and_empty_land(spark):
    rng = random.Random(5)
    city = [(f"c{i:04d}", (10 + rng.random() / 100, 50 + rng.random() / 100)) for i in range(900)]
    copies = [(f"s{i:03d}", (10.2, 50.0)) for i in range(100)]
    far = [(f"f{i:03d}", (rng.uniform(-180, 180), rng.uniform(-89, 89))) for i in range(40)]
    dests = city + copies + far
    origins = [(f"o{i:03d}", (rng.uniform(-180, 180), rng.uniform(-90, 90))) for i in range(40)]
    origins += [("edge", (10.05, 50.0)), ("city", (10.005, 50.005)), ("copy", (10.2, 50.0)), ("pole", (0.0, 90.0))]
    o = spark.createDataFrame(origins, f"origin_id string, geom {POINT}")
    d = spark.createDataFrame(dests, f"dest_id string, geom {POINT}").repartition(5)
    got = sorted(tuple(r) for r in knn(o, d, 4).collect())
    want = sorted(brute(origins, dests, 4))
    assert [r[:3] for r in got] == [r[:3] for r in want]

    radii = spark.createDataFrame([(i, g, 1000.0 * n * n) for n, (i, g) in enumerate(origins)],
                                  f"origin_id string, geom {POINT}, radius double")
    near = {(r["origin_id"], r["dest_id"]) for r in within_own_radius(radii, d, "radius").collect()}
    assert near == {(i, j) for n, (i, g) in enumerate(origins) for j, p in dests if hav(g, p) <= 1000.0 * n * n}


def test_hole_that_touches_its_outer_ring_is_subtracted(spark):
    shape = [square(0, 0, 4, 4), [(0.0, 0.0), (1.0, 1.0), (2.0, 1.0), (0.0, 0.0)]]
    df = spark.createDataFrame([(shape,)], f"geom {POLYGON}")
    assert G.with_area_centroid(df).first()["ac"]["area"] == pytest.approx(15.5)


@pytest.mark.parametrize("x", [-179.999, 178.999, 10.0])
def test_mask_and_areas_together_cover_the_map(spark, x):
    areas = spark.createDataFrame([(1, [square(x, 0, x + 1, 1)]), (2, [square(x, 5, x + 0.5, 7)])],
                                  f"aoi_id long, geom {POLYGON}")
    pieces = G.with_area_centroid(mask.mask_pieces(areas)).selectExpr("sum(ac.area)").first()[0]
    assert pieces == pytest.approx(360 * 180 - 2)


def test_listing_keeps_every_business_and_takes_its_block_group_values(spark, small):
    rows = {r["business_id"]: r for r in enrich.enrich_listing(spark, small).collect()}
    homes = {r["business_id"]: r["geo_id"] for r in geography.points_in_geographies(spark, small).collect()}
    people = {r["geo_id"]: r["total_pop"] for r in L.demographics(Tables(spark, small)).collect()}
    assert len(rows) == Tables(spark, small).businesses.select("business_id").distinct().count()
    assert all(r["total_pop"] == people.get(homes.get(i)) for i, r in rows.items())
    bare = enrich.enrich_listing(spark, small, keep_input_fields=False, return_geometry=False)
    assert bare.columns == ["business_id", *L.DEMOGRAPHIC_VARIABLES]


def test_export_writes_nothing_when_different_rows_share_an_id(spark, tmp_path):
    rows = spark.createDataFrame([("1", "a"), ("1", "b")], "dest_id string, name string")
    with pytest.raises(ValueError, match="location"):
        export.write_layers({"location": (rows, "dest_id", ["dest_id"])}, str(tmp_path))
    assert not os.listdir(tmp_path)
