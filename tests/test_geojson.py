"""GeoJSON layers made for the test, damaged in places on purpose."""

import json

import pytest
from pyspark.sql import types as T

from sitefeatures.sources.geojson import ingest_layer, read_features
from sitefeatures.sources.tables import POINT, POLYGON

SHOPS = T.StructType().add("shop", "long").add("name", "string").add("staff", "integer").add("seen", "timestamp").add("geom", POINT)


def shop(n, coordinates, kind="Point", **properties):
    return {"properties": {"shop": n, "other": [1, {"a": None}], **properties}, "type": "Feature",
            "geometry": coordinates if coordinates is None else {"coordinates": coordinates, "type": kind}}


FEATURES = [
    (shop(1, [1.5, -2.25, 7], name=" Café \"x\"\n  ", staff=3, seen="2025-01-02T03:04:05.123456Z"), None),
    (shop(2, [1, 2], name="", staff=None), None),
    (shop(3, None, staff="many"), "no geometry"),
    (shop(4, [1], staff="many"), "bad geometry"),
    (shop(5, [1, "2"]), "bad geometry"),
    (shop(6, [[1, 2], [3, 4]], "LineString"), "bad geometry"),
    (shop(7, [1, 2], staff="many", name="x"), "bad value"),
    (shop(8, [1, 2], staff="5"), "bad value"),
    (shop(9, [1, 2], staff=2.5), "bad value"),
    (shop(10, [1, 2], staff=2**40), "bad value"),
    (shop(11, [1, 2], seen="yesterday"), "bad value"),
    (shop("x", [1, 2]), "bad value"),
    (shop(13, [1, 2, "high"]), "bad geometry"),
    (shop(14, [float("inf"), 2]), "bad geometry"),
]


@pytest.mark.parametrize("layout", ["one line", "many lines", "escaped", "features on lines"])
def test_features_are_typed_or_reported_however_files_are_laid_out(spark, tmp_path, layout):
    features = [f for f, _ in FEATURES]
    lines = layout == "features on lines"
    for part in (0, 1):
        whole = {"crs": {"type": "name", "properties": {"name": "x"}}, "features": features[part::2], "type": "FeatureCollection"}
        text = json.dumps(whole, indent=2 if layout == "many lines" else None, ensure_ascii=layout == "escaped")
        text = "\n".join(map(json.dumps, features[part::2])) if lines else text
        (tmp_path / f"{part}.geojson").write_text(text.replace("Infinity", "1e999"), encoding="utf-8")
    rows = {r.shop: r for r in read_features(spark, str(tmp_path), SHOPS, "shop", lines=lines).collect()}
    assert {n: r.problem for n, r in rows.items()} == {
        None if f["properties"]["shop"] == "x" else f["properties"]["shop"]: problem for f, problem in FEATURES}
    assert (rows[1].name, rows[1].staff, tuple(rows[1].geom)) == (" Café \"x\"\n  ", 3, (1.5, -2.25))
    assert rows[1].seen.microsecond == 123456
    assert (rows[2].name, rows[2].staff, rows[2].seen) == ("", None, None)
    assert all(r[1:5] == (None,) * 4 for r in rows.values() if r.problem)


def test_polygon_layers_become_lists_of_rings(spark, tmp_path):
    ring = [[0, 0], [0, 1], [1, 1], [0, 0]]
    shapes = [("Polygon", [ring, ring]), ("MultiPolygon", [[ring], [ring, ring]]), ("Polygon", [ring[:3]]),
              ("Polygon", [[*ring[:3], [5, 5]]]), ("Polygon", []), ("Point", [1, 2]), ("Polygon", [[[0], *ring]])]
    whole = {"type": "FeatureCollection", "features": [shop(n, c, kind) for n, (kind, c) in enumerate(shapes)]}
    (tmp_path / "areas.json").write_text(json.dumps(whole))
    schema = T.StructType().add("geom", POLYGON).add("shop", "long")
    out = tmp_path / "out"
    rows = ingest_layer(spark, str(tmp_path / "areas.json"), schema, "shop", str(out)).orderBy("shop").collect()
    assert [r.problem for r in rows] == [None, None] + ["bad geometry"] * 5
    assert [[[list(p) for p in ring] for ring in r.geom] for r in rows[:2]] == [[ring] * 2, [ring] * 3]
    assert spark.read.parquet(f"{out}/layer").count() == 2
    assert spark.read.parquet(f"{out}/layer_quarantine").count() == 5


def test_a_file_that_is_not_json_is_an_error(spark, tmp_path):
    (tmp_path / "broken.json").write_text('{"type": "FeatureCollection", "features": [{"type"')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_features(spark, str(tmp_path), SHOPS, "shop").collect()


def test_a_byte_order_mark_and_a_list_of_features_are_read(spark, tmp_path):
    (tmp_path / "marked.json").write_text(json.dumps({"features": [shop(1, [1, 2])]}), encoding="utf-8-sig")
    (tmp_path / "list.json").write_text(json.dumps([shop(2, [1, 2]), shop(3, [1, 2])]))
    rows = read_features(spark, str(tmp_path), SHOPS, "shop").collect()
    assert sorted((r.shop, r.problem) for r in rows) == [(1, None), (2, None), (3, None)]
