"""Areas, overlaps and subdivisions of even-odd regions against plain measurement."""

import random

import pytest
from pyspark.sql import functions as F

from shapes import covered_area, square
from sitefeatures.functions import geometry as G
from sitefeatures.operators.overlay import overlap_area, region_pairs, with_region
from sitefeatures.plans import enrich, mask

POLYGON = "array<array<struct<x:double,y:double>>>"

# Rings that nest, touch at an edge or a point, overlap, cross themselves, or enclose nothing.
SHAPES = [
    [square(0, 0, 4, 4)], [square(0, 0, 4, 4), square(1, 1, 2, 2)], [square(0, 0, 4, 4), square(1, 0, 2, 2)],
    [square(0, 0, 4, 6), square(2, 2, 6, 4)], [square(0, 0, 4, 4)[::-1]], [square(0, 0, 4, 4), square(0, 0, 4, 4)],
    [[(0.0, 0.0), (4.0, 4.0), (4.0, 0.0), (0.0, 3.0), (0.0, 0.0)]],
    [[(0.0, 0.0), (2.0, 2.0), (4.0, 4.0), (4.0, 0.0), (2.0, 2.0), (0.0, 4.0), (0.0, 0.0)]],
    [square(1, 1, 1, 1)], [[(0.0, 0.0), (3.0, 1.0), (6.0, 2.0), (0.0, 0.0)]],
]


def random_shapes(count, seed):
    pick = random.Random(seed)
    shapes = []
    for _ in range(count):
        rings = [[(float(pick.randrange(8)), float(pick.randrange(8))) for _ in range(pick.randrange(3, 9))]
                 for _ in range(pick.randrange(1, 4))]
        shapes.append([r + r[:1] for r in rings])
    return shapes


@pytest.fixture(scope="module")
def shapes():
    return SHAPES + random_shapes(10, 1)


@pytest.fixture(scope="module")
def table(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), f"id long, geom {POLYGON}")


def test_areas_and_centres(table, shapes):
    for row in G.with_area_centroid(table).select("id", "ac.*").collect():
        shape = shapes[row.id]
        area = covered_area([shape], bool)
        assert row.area == pytest.approx(area, abs=1e-9)
        if not area:
            assert row.area == 0 and row.cx is None and row.cy is None


def test_centre_of_crossing_rings(spark):
    # Two squares that overlap leave out the ground they share.
    shape = [[square(0, 0, 4, 4), square(2, 0, 10, 4)]]
    row = G.with_area_centroid(spark.createDataFrame([(shape[0],)], f"geom {POLYGON}")).select("ac.*").first()
    assert (row.area, row.cx, row.cy) == pytest.approx((32.0, (8 * 1 + 24 * 7) / 32, 2.0))


def test_overlaps_of_all_pairs(table, shapes):
    region = with_region(table)
    pairs = region_pairs(region.selectExpr("id AS a", "region AS ra"), region.selectExpr("id AS b", "region AS rb"), "ra", "rb")
    found = {(r.a, r.b): r.area for r in pairs.select("a", "b", overlap_area("ra", "rb").alias("area")).collect()}
    for i, a in enumerate(shapes):
        for j, b in enumerate(shapes):
            assert found.get((i, j), 0.0) == pytest.approx(covered_area([a, b], lambda inside: len(inside) == 2), abs=1e-9)


@pytest.mark.parametrize("a,b,area", [
    ([square(0, 0, 2, 2)], [square(1, 1, 3, 3)], 1.0),
    ([square(0, 0, 2, 2)], [square(0, 0, 1, 2)], 2.0),
    ([square(0, 0, 2, 2)], [square(2, 0, 3, 2)], 0.0),
    ([square(0, 0, 4, 4), square(1, 1, 2, 2)], [square(0, 0, 4, 4)], 15.0),
    ([square(0, 0, 4, 4)[::-1]], [square(0, 0, 4, 4)], 16.0),
])
def test_intersection_area(spark, a, b, area):
    pair = spark.createDataFrame([(a, b)], f"a {POLYGON}, b {POLYGON}")
    both = with_region(with_region(pair, "a", "ra"), "b", "rb")
    assert both.select(overlap_area("ra", "rb")).first()[0] == pytest.approx(area)


def test_no_python_in_overlay_plans(spark, small):
    plan = enrich.demographics_by_level(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("chosen", [range(10), range(10, 16), [3], [8]])
def test_mask_and_shared_ground(spark, shapes, chosen):
    regions = [shapes[i] for i in chosen]
    table = spark.createDataFrame([(10 + i, s) for i, s in enumerate(regions)], f"aoi_id long, geom {POLYGON}")
    union = covered_area(regions, bool)
    outside = G.with_area_centroid(mask.mask_pieces(table)).agg(F.sum("ac.area")).first()[0]
    assert outside == pytest.approx(64800 - union, abs=1e-7)
    parts = mask.shared_ground(table).groupBy("aoi_ids").agg(F.sum("area").alias("area")).collect()
    for part in parts:
        owners = {i - 10 for i in part.aoi_ids}
        assert part.aoi_ids == sorted(part.aoi_ids)
        assert part.area == pytest.approx(covered_area(regions, lambda inside: inside == owners), abs=1e-9)
    assert sum(p.area for p in parts) == pytest.approx(union, abs=1e-9)


def test_mask_area_identity_with_hole_and_overlap(spark):
    aois = spark.createDataFrame([(1, [square(0, 0, 4, 4), square(1, 1, 2, 2)]), (2, [square(3, 3, 6, 5)])],
                                 f"aoi_id long, geom {POLYGON}")
    total = G.with_area_centroid(mask.mask_pieces(aois)).agg(F.sum("ac.area")).first()[0]
    assert total == pytest.approx(64800 - (16 - 1 + 6 - 1))


def test_mask_without_areas_and_at_the_edge_of_the_map(spark):
    none = spark.createDataFrame([], f"aoi_id long, geom {POLYGON}")
    assert G.with_area_centroid(mask.mask_pieces(none)).agg(F.sum("ac.area")).first()[0] == 64800
    corner = spark.createDataFrame([(1, [square(170, 80, 180, 90)]), (2, [square(-180, -90, -175, -85)])],
                                   f"aoi_id long, geom {POLYGON}")
    assert G.with_area_centroid(mask.mask_pieces(corner)).agg(F.sum("ac.area")).first()[0] == pytest.approx(64800 - 125)


def test_overlap_parts_add_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    parts = mask.aoi_overlap_mask(spark, folder).cache()
    drawn = {tuple(r.aoi_ids): r.ac.area for r in G.with_area_centroid(parts).collect()}
    pairs = {(r.aoi_id_a, r.aoi_id_b): r.overlap_area_sq_deg for r in enrich.aoi_overlaps(spark, folder).collect()}
    shared = dict.fromkeys(pairs, 0.0)
    for row in parts.collect():
        assert row.area_sq_deg == pytest.approx(drawn[tuple(row.aoi_ids)]) and row.aoi_count == len(row.aoi_ids)
        for pair in pairs:
            shared[pair] += row.area_sq_deg * set(pair).issubset(row.aoi_ids)
    assert shared == pytest.approx(pairs)
