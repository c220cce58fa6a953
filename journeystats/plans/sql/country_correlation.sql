-- Pearson correlations across the country table.
SELECT 'visitors' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'visitors' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'visitors' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'products_baught' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'products_baught' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'products_baught' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'CA' AS x, 'visitors' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(visitors AS DOUBLE)) THEN NULL ELSE CAST(visitors AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'CA' AS x, 'products_baught' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(products_baught AS DOUBLE)) THEN NULL ELSE CAST(products_baught AS DOUBLE) END AS y FROM country_stats)
UNION ALL
SELECT 'CA' AS x, 'CA' AS y, CAST(regr_count(y, x) AS BIGINT) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN 1.0 END AS r
FROM (SELECT CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS x, CASE WHEN isnan(CAST(CA AS DOUBLE)) THEN NULL ELSE CAST(CA AS DOUBLE) END AS y FROM country_stats)
