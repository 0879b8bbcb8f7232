"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views named after them and computes
the same rows as the Spark job of the same name, by brute force and without
any grid or pruning logic, so it can serve as an independent check.
"""

from __future__ import annotations

STANDARD_GEOGRAPHY_COUNTY = """
SELECT geo_id, name, geom FROM geographies WHERE level = 'County'
"""

FILTER_BY_CODE_SIC_019101 = """
SELECT DISTINCT business_id, coname, naics, sic, geom FROM businesses WHERE sic = '019101'
"""

BRAND_COMPETITORS = """
WITH brand AS (
  SELECT * FROM businesses WHERE lower(trim(coname)) = 'harborview grocers'
), comp AS (
  SELECT DISTINCT b.business_id, b.coname, b.naics, b.sic, b.geom,
         b.naics IN (SELECT naics FROM brand WHERE naics IS NOT NULL) AS n_hit,
         b.sic IN (SELECT sic FROM brand WHERE sic IS NOT NULL) AS s_hit
  FROM businesses b
  WHERE NOT coalesce(lower(trim(b.coname)) = 'harborview grocers', false)
)
SELECT business_id AS comp_dest_id, coname AS comp_brand_name, naics, sic,
       CASE WHEN coalesce(n_hit, false) AND coalesce(s_hit, false) THEN 'both'
            WHEN coalesce(n_hit, false) THEN 'naics' ELSE 'sic' END AS matched_on,
       geom
FROM comp WHERE coalesce(n_hit, false) OR coalesce(s_hit, false)
"""

ADD_DEMOGRAPHICS = """
WITH d AS (SELECT DISTINCT * FROM demographics)
SELECT g.geo_id AS origin_id, d.total_pop, d.households, d.avg_hh_income, d.median_age, d.segment
FROM geographies g LEFT JOIN d ON d.geo_id = g.geo_id
WHERE g.level = 'Block Group'
"""

CUSTOMER_PENETRATION = """
WITH c AS (SELECT DISTINCT * FROM customer_origins),
     d AS (SELECT DISTINCT geo_id, households FROM (SELECT DISTINCT * FROM demographics))
SELECT c.store_id, c.geo_id, c.year, c.customers, d.households,
       CASE WHEN d.households <> 0 THEN c.customers / d.households END AS penetration
FROM c LEFT JOIN d ON d.geo_id = c.geo_id
"""

RANK_STORES_BY_CUSTOMERS = """
WITH c AS (SELECT DISTINCT * FROM customer_origins WHERE customers IS NOT NULL),
     r AS (SELECT geo_id, store_id, customers,
                  CAST(row_number() OVER (PARTITION BY geo_id ORDER BY customers DESC, store_id) AS INTEGER) AS rank
           FROM c)
SELECT geo_id, rank, store_id, customers FROM r WHERE rank <= 3
"""

STORE_CUSTOMER_SUMMARY = """
WITH c AS (SELECT DISTINCT * FROM customer_origins)
SELECT store_id, count(DISTINCT geo_id) AS origins,
       count(*) FILTER (WHERE customers IS NULL) AS suppressed_origins,
       CAST(coalesce(sum(customers), 0) AS BIGINT) AS customers,
       coalesce(sum(spend), 0.0) AS spend
FROM c GROUP BY store_id
"""

VALIDATE_GEOMETRY = """
SELECT geo_id, level,
       CAST(coalesce(len(geom), 0) AS INTEGER) AS rings,
       CAST(coalesce(list_sum(list_transform(geom, lambda r: len(r))), 0) AS INTEGER) AS points,
       CAST(coalesce(len(list_filter(geom, lambda r: len(r) > 0 AND (r[1].x <> r[-1].x OR r[1].y <> r[-1].y))), 0)
            AS INTEGER) AS unclosed_rings,
       CAST(coalesce(len(list_filter(geom, lambda r: len(r) < 4)), 0) AS INTEGER) AS short_rings,
       coalesce(len(geom), 0) > 0
         AND coalesce(list_sum(list_transform(geom, lambda r: len(r))), 0) > 0
         AND coalesce(len(list_filter(geom, lambda r: len(r) > 0 AND (r[1].x <> r[-1].x OR r[1].y <> r[-1].y))), 0) = 0
         AND coalesce(len(list_filter(geom, lambda r: len(r) < 4)), 0) = 0 AS valid
FROM geographies
"""

DEMOGRAPHICS_QUALITY = """
WITH d AS (SELECT DISTINCT * FROM demographics),
     per AS (SELECT geo_id, count(*) AS n FROM d GROUP BY geo_id),
     bg AS (SELECT geo_id FROM geographies WHERE level = 'Block Group')
SELECT (SELECT count(*) FROM demographics) AS rows,
       (SELECT count(*) FROM demographics) - (SELECT count(*) FROM d) AS repeated_rows,
       (SELECT count(*) FROM per) AS geo_ids,
       (SELECT count(*) FROM per WHERE n > 1) AS conflicting_geo_ids,
       (SELECT count(*) FROM per WHERE geo_id NOT IN (SELECT geo_id FROM bg)) AS orphan_geo_ids,
       (SELECT count(*) FROM bg WHERE geo_id NOT IN (SELECT geo_id FROM per)) AS missing_block_groups,
       (SELECT count(*) FILTER (WHERE total_pop IS NULL) FROM d) AS null_total_pop,
       (SELECT count(*) FILTER (WHERE households IS NULL) FROM d) AS null_households,
       (SELECT count(*) FILTER (WHERE avg_hh_income IS NULL) FROM d) AS null_avg_hh_income,
       (SELECT count(*) FILTER (WHERE median_age IS NULL) FROM d) AS null_median_age,
       (SELECT count(*) FILTER (WHERE segment IS NULL) FROM d) AS null_segment
"""

ORACLES = {
    "standard_geography": STANDARD_GEOGRAPHY_COUNTY,
    "filter_by_code": FILTER_BY_CODE_SIC_019101,
    "lookup_competitors": BRAND_COMPETITORS,
    "customer_penetration": CUSTOMER_PENETRATION,
    "rank_stores_by_customers": RANK_STORES_BY_CUSTOMERS,
    "store_customer_summary": STORE_CUSTOMER_SUMMARY,
    "validate_geometry": VALIDATE_GEOMETRY,
    "demographics_quality": DEMOGRAPHICS_QUALITY,
}
