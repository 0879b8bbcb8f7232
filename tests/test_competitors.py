from sitefeatures.plans import layers as L


def test_listing_is_not_shuffled_by_code(spark):
    rows = [(1, "Harborview Grocers", "11", "22", (0.0, 0.0)), (2, "Corner Shop", "11", None, (1.0, 0.0)),
            (3, "Cafe", "33", "22", (2.0, 0.0)), (4, "Bank", "44", "55", (3.0, 0.0)), (2, "Corner Shop", "11", None, (1.0, 0.0))]
    listing = spark.createDataFrame(rows, "business_id long, coname string, naics string, sic string, geom struct<x:double,y:double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # No table is small enough to be sent around unasked, as with a large listing.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = L.competitors(listing, dedupe=False)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["business_id"], r["matched_on"]) for r in found.collect()) == [(2, "naics"), (2, "naics"), (3, "sic")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
