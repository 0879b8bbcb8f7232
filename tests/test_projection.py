"""Reference systems, datum shifts and the training CSV."""

import pytest

from sitefeatures.plans import datum
from sitefeatures.plans.layers import register_to_wgs84

POINT = "struct<x:double,y:double>"


def test_unknown_reference_system_is_an_error(spark):
    known = spark.createDataFrame([((1.0, 2.0), 4326), ((0.0, 0.0), 3857), (None, None)], f"geom {POINT}, srid int")
    assert [r.geom and tuple(r.geom) for r in register_to_wgs84(known).collect()] == [(1.0, 2.0), (0.0, 0.0), None]
    for srid in (32633, None):
        with pytest.raises(Exception, match="unsupported spatial reference"):
            register_to_wgs84(spark.createDataFrame([((1.0, 2.0), srid)], f"geom {POINT}, srid int")).collect()


def test_negative_rotation_shifts_the_other_way(spark):
    def moved(ry):
        shift = datum.Helmert("test", 0.0, 0.0, 0.0, 0.0, ry, 0.0, 0.0)
        row = spark.sql("SELECT named_struct('x', 0.0D, 'y', 10.0D) AS p")
        return row.selectExpr(datum.shift_point("p", shift) + " AS q").first().q.y - 10.0

    assert moved(-1.0) == pytest.approx(-moved(1.0), rel=1e-3) and abs(moved(1.0)) > 1e-5
