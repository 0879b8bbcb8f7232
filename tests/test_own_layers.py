"""Reference systems and the export of layers in them."""

import math
import os

import pytest

from sitefeatures.functions.projections import known_srid, point_degrees_sql
from sitefeatures.plans.own_layers import NAD27_TO_WGS84, OwnLayer, export_layers

POINT = "struct<x:double,y:double>"
WGS84, CLARKE = (6378137.0, 298.257223563), (6378206.4, 294.978698213898)


def to_utm(lon, lat, zone, ellipsoid, equator=0.0):
    """Forward projection by the meridian arc, summed numerically, and Redfearn's series."""
    a, f = ellipsoid[0], 1 / ellipsoid[1]
    e2 = f * (2 - f)
    phi, lam = math.radians(lat), math.radians(lon - (6 * zone - 183))
    steps = 2000
    arc = sum((1 if i in (0, steps) else 4 if i % 2 else 2) * a * (1 - e2) / (1 - e2 * math.sin(phi * i / steps) ** 2) ** 1.5
              for i in range(steps + 1)) * phi / steps / 3
    s, c, t = math.sin(phi), math.cos(phi), math.tan(phi)
    nu, rho = a / math.sqrt(1 - e2 * s * s), a * (1 - e2) / (1 - e2 * s * s) ** 1.5
    p, w = nu / rho, lam * c
    x = nu * w * (1 + w**2 / 6 * (p - t**2) + w**4 / 120 * (4 * p**3 * (1 - 6 * t**2) + p**2 * (1 + 8 * t**2) - 2 * p * t**2 + t**4)
                  + w**6 / 5040 * (61 - 479 * t**2 + 179 * t**4 - t**6))
    y = arc + nu * t * w**2 * (0.5 + w**2 / 24 * (4 * p**2 + p - t**2) + w**4 / 720 * (
        8 * p**4 * (11 - 24 * t**2) - 28 * p**3 * (1 - 6 * t**2) + p**2 * (1 - 32 * t**2) - 2 * p * t**2 + t**4)
        + w**6 / 40320 * (1385 - 3111 * t**2 + 543 * t**4 - t**6))
    return 500000 + 0.9996 * x, equator + 0.9996 * y


def test_utm_zones_return_within_a_millimetre(spark):
    rows, places = [], []
    for zone in range(1, 61):
        for lat in (0.0, 12.5, 47.0, 79.9):
            for off in (-3.0, -0.4, 0.0, 2.9):
                lon = 6 * zone - 183 + off
                rows += [(to_utm(lon, lat, zone, WGS84), 32600 + zone), (to_utm(lon, -lat, zone, WGS84, 1e7), 32700 + zone)]
                places += [(lon, lat), (lon, -lat)]
                if zone <= 22:
                    rows.append((to_utm(lon, lat, zone, CLARKE), 26700 + zone))
                    places.append((lon, lat))
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"id int, p {POINT}, srid int")
    for row in table.selectExpr("id", f"{point_degrees_sql('p', 'srid')} AS q").collect():
        lon, lat = places[row.id]
        east, north = (row.q.x - lon) * 111_320 * math.cos(math.radians(lat)), (row.q.y - lat) * 111_320
        assert math.hypot(east, north) < 0.001


def test_known_codes(spark):
    codes = [4326, 3857, 32601, 32760, 26722, 26923, 32600, 32661, 26723, 2154, None]
    table = spark.createDataFrame([(c,) for c in codes], "srid int")
    assert [r[0] for r in table.select(known_srid("srid")).collect()] == [True] * 6 + [False] * 5


SQUARE = [[(500000.0, 0.0), (500000.0, 1000.0), (501000.0, 1000.0), (501000.0, 0.0), (500000.0, 0.0)]]


@pytest.fixture
def stores(spark):
    rows = [("01", (500000.0, 4_000_000.0), 26710, "x"), ("01", (500000.0, 4_000_000.0), 26710, "x"), ("2", None, 26710, "x")]
    return spark.createDataFrame(rows, f"SITE string, geom {POINT}, code int, dest_id string")


@pytest.fixture
def areas(spark):
    return spark.createDataFrame([(7, SQUARE)], f"AREA long, geom array<array<{POINT}>>")


def test_one_two_or_three_layers(spark, stores, areas, tmp_path):
    sites = OwnLayer(stores, "SITE", srid="code", transformations=[NAD27_TO_WGS84])
    row, = export_layers(str(tmp_path / "one"), locations=sites).collect()
    assert (row.table_name, row.feature_id, row.source_srid, row.source_y) == ("location", "01", 26710, 4_000_000.0)
    # The datums lie about 90 m apart here, far less than a projection in the wrong zone would.
    assert row.x_min == row.x_max == pytest.approx(-123.0, abs=2e-3) and row.x_min != pytest.approx(-123.0, abs=5e-4)
    rivals = OwnLayer(stores.withColumnRenamed("dest_id", "brand"), "SITE", "brand", srid="code")
    found = export_layers(str(tmp_path / "all"), sites, rivals, OwnLayer(areas, "AREA", srid=32631)).collect()
    assert sorted(r.table_name for r in found) == ["location", "location_competition", "origin_geography"]
    written = spark.read.parquet(str(tmp_path / "all" / "location_competition"))
    assert written.columns == ["comp_dest_id", "comp_brand_name", "geom"] and written.first().comp_brand_name == "x"
    assert os.listdir(tmp_path / "one") == ["location"]


@pytest.mark.parametrize("fault", ["srid", "id", "column", "shape", "name"])
def test_faulty_layers_leave_nothing_behind(spark, stores, areas, tmp_path, fault):
    good = OwnLayer(stores, "SITE", srid="code")
    origins = {"srid": OwnLayer(areas, "AREA", srid=2154), "id": OwnLayer(areas.selectExpr("'x1' AS AREA", "geom"), "AREA", srid=32631),
               "column": OwnLayer(areas, "NUMBER"), "shape": OwnLayer(stores, "SITE")}.get(fault)
    rivals = good if fault == "name" else None
    with pytest.raises((ValueError, TypeError)):
        export_layers(str(tmp_path / "out"), good, rivals, origins)
    assert not os.path.exists(tmp_path / "out")
