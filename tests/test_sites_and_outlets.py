"""Site choice, repeated listing entries, radius joins near the poles and folds by county, against plain Python."""

import random
from collections import Counter
from sitefeatures.operators.nearest import within_radius
from sitefeatures.plans.expansion import choose_sites
from test_nearest import hav

POINT = "struct<x:double,y:double>"


def test_radius_join_near_poles_and_the_date_line(spark):
    rng = random.Random(8)
    places = [(f"p{i:03d}", (rng.uniform(-180, 180), sign * rng.uniform(89.9, 90))) for i in range(60) for sign in (1, -1)]
    places += [(f"d{i:03d}", (rng.choice([-180, 180]) + rng.uniform(-0.05, 0.05), rng.uniform(60, 60.1))) for i in range(60)]
    places = [(i, ((x + 180) % 360 - 180, y)) for i, (x, y) in dict(places).items()] + [("pole", (0.0, 90.0))]
    o = spark.createDataFrame(places, f"origin_id string, geom {POINT}")
    for radius in (0.0, 3000.0, 2.0e7):
        got = [(r.origin_id, r.dest_id) for r in
               within_radius(o, o.withColumnRenamed("origin_id", "dest_id"), radius).collect()]
        want = [(i, j) for i, a in places for j, b in places if hav(a, b) <= radius]
        assert sorted(got) == sorted(want)


def test_sites_equal_a_plain_greedy_choice(spark):
    rng = random.Random(4)
    origins = [(f"o{i:03d}", (rng.uniform(0, 0.2), rng.uniform(0, 0.2)), rng.choice([0, 5, 10, 20])) for i in range(90)]
    stores = [("s1", (0.05, 0.05)), ("s2", (0.15, 0.1))]
    near = {i: {j for j, b, _ in origins if hav(a, b) <= 3000} for i, a, _ in origins}
    homes = {i: n for i, _, n in origins}
    covered = {i for i, a, _ in origins if any(hav(a, b) <= 3000 for _, b in stores)}
    want = []
    for step in range(1, 6):
        gain, site = min((-sum(homes[j] for j in near[i] - covered), i) for i in near)
        covered |= near[site]
        want.append((step, site, -gain, sum(homes[j] for j in covered)))
    o = spark.createDataFrame(origins, f"origin_id string, geom {POINT}, households long")
    s = spark.createDataFrame(stores, f"dest_id string, geom {POINT}")
    assert [tuple(r) for r in choose_sites(o, s, 5, 3000.0).collect()] == want
    assert choose_sites(o.limit(0), s, 5, 3000.0).count() == 0
