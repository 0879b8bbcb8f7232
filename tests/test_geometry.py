import math

import pytest
from pyspark.sql import functions as F

from sitefeatures.functions import geometry as G
from sitefeatures.functions import text
from sitefeatures.operators.spatial_join import points_in_polygons

POLY = "array<array<struct<x:double,y:double>>>"


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_centroid_square_with_hole_and_c_shape(spark):
    rows = [
        (1, [square(0, 0, 4, 4)]),
        (2, [square(0, 0, 4, 4), square(1, 1, 2, 2)[::-1]]),
        # C shape: its centroid falls outside the polygon.
        (3, [[(0.0, 0.0), (3.0, 0.0), (3.0, 1.0), (1.0, 1.0), (1.0, 2.0), (3.0, 2.0), (3.0, 3.0), (0.0, 3.0), (0.0, 0.0)]]),
    ]
    df = spark.createDataFrame(rows, f"id int, geom {POLY}")
    out = {r["id"]: r for r in G.with_area_centroid(df, "geom", "ac").select("id", "ac.*").collect()}
    assert out[1]["area"] == pytest.approx(16) and out[1]["cx"] == pytest.approx(2)
    assert out[2]["area"] == pytest.approx(15)
    assert out[2]["cx"] == pytest.approx((16 * 2 - 1 * 1.5) / 15)
    assert out[3]["area"] == pytest.approx(7)
    assert out[3]["cx"] == pytest.approx((3 * 1.5 + 3 * 1.5 + 1 * 0.5) / 7)


def test_containment_boundary_and_hole(spark):
    aoi = spark.createDataFrame([(1, [square(0, 0, 4, 4), square(1, 1, 2, 2)]),
                                 (2, [square(3, 3, 6, 6)])], f"aoi_id long, geom {POLY}")
    pts = spark.createDataFrame([
        (1, (4.0, 2.0)),   # on an edge
        (2, (4.0, 4.0)),   # on a vertex, also inside AOI 2
        (3, (1.0, 1.5)),   # on the hole's edge
        (4, (1.5, 1.5)),   # strictly inside the hole
        (5, (3.5, 3.5)),   # in both AOIs
        (6, (9.0, 9.0)),   # outside
    ], "pid int, geom struct<x:double,y:double>")
    got = {(r["pid"], r["aoi_id"]) for r in points_in_polygons(pts, aoi, ["aoi_id"], cell=0.5).collect()}
    assert got == {(1, 1), (2, 1), (2, 2), (3, 1), (5, 1), (5, 2)}


def test_containment_independent_of_cell_size(spark, small):
    from sitefeatures.plans import layers as L
    from sitefeatures.sources.aoi import aoi_regions
    from sitefeatures.sources.tables import Tables
    t = Tables(spark, small)
    b = t.businesses.select("business_id", "geom")
    counts = {points_in_polygons(b, aoi_regions(t.aoi), ["aoi_id"], cell=c).count() for c in (0.003, 0.02, 0.5)}
    assert len(counts) == 1


def test_haversine_and_mercator(spark):
    df = spark.createDataFrame([((0.0, 0.0), (20037508.342789244, 0.0), (179.5, 0.0), (-179.5, 0.0))],
                               "o struct<x:double,y:double>, m struct<x:double,y:double>, "
                               "a struct<x:double,y:double>, b struct<x:double,y:double>")
    r = df.select(G.mercator_to_wgs84("o").alias("o"), G.mercator_to_wgs84("m").alias("m"),
                  G.haversine_m("a", "b").alias("d")).first()
    assert r["o"]["x"] == pytest.approx(0) and r["o"]["y"] == pytest.approx(0)
    assert r["m"]["x"] == pytest.approx(180) and r["m"]["y"] == pytest.approx(0)
    assert r["d"] == pytest.approx(math.radians(1.0) * G.EARTH_RADIUS_M)


@pytest.mark.parametrize("code_type,code,ok", [
    ("NAICS", " 44510076 ", "44510076"), ("SIC", "050001", "050001"),
    ("NAICS", "445110", None), ("SIC", "54a105", None), ("SIC", "٠٥٠٠٠١", None),
    ("naics", "44510076", None),
])
def test_code_argument(code_type, code, ok):
    if ok is None:
        with pytest.raises(ValueError):
            text.check_code(code_type, code)
    else:
        assert text.check_code(code_type, code) == ok


def test_name_key(spark):
    # Made-up company names for the test, including a decomposed accent.
    df = spark.createDataFrame([(1, "  Café   Luna "), (2, "CAFÉ LUNA"), (3, "   "), (4, None)],
                               "id int, coname string")
    out = {r["id"]: r["name_key"] for r in text.with_name_key(df).collect()}
    assert out[1] == out[2] == "café luna"
    assert out[3] is None and out[4] is None
