-- Pearson correlations across the session-built country summary.
WITH visitors AS (SELECT geoNetwork.country AS country, CAST(count(DISTINCT fullvisitorid) AS BIGINT) AS visitors
             FROM ga_sessions GROUP BY 1),
hits AS (SELECT geoNetwork.country AS country, unnest(hits) AS h FROM ga_sessions),
tx AS (
  SELECT h.transaction.transactionId AS tid, min(country) AS country,
         coalesce(max(h.transaction.transactionRevenue / 1000000.0), 0.0) AS revenue,
         max(list_sum(list_transform(h.product, lambda x: x.productQuantity))) AS items
  FROM hits WHERE h.transaction.transactionId IS NOT NULL GROUP BY 1
),
per_country AS (SELECT country, sum(items) AS items, sum(revenue) AS revenue FROM tx GROUP BY 1),
summary AS (
  SELECT v.country, v.visitors, CAST(coalesce(p.items, 0) AS BIGINT) AS products_baught, coalesce(p.revenue, 0.0) AS CA
  FROM visitors v LEFT JOIN per_country p ON v.country = p.country
)
SELECT 'visitors' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'visitors' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'visitors' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'products_baught' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'products_baught' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'products_baught' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'CA' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'CA' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM summary)
UNION ALL
SELECT 'CA' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM summary)
