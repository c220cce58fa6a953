-- Per-country visitors, products bought and revenue from sessions.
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
SELECT * FROM summary
