-- Rows and columns of the feature table.
WITH appearances AS (
  SELECT fullvisitorid, visits, p.v2ProductName AS Product, p.v2ProductCategory AS Product_Category
  FROM (SELECT fullvisitorid, visits, unnest(h.product) AS p
        FROM (SELECT fullvisitorid, totals.visits AS visits, unnest(hits) AS h FROM ga_sessions))
),
lines AS (
  SELECT DISTINCT ID_Transaction, deviceCategory, operatingSystem, campaign, medium, country, fullvisitorid,
         p.v2ProductName AS Product, p.v2ProductCategory AS Product_Category, CA
  FROM (
    SELECT h.transaction.transactionId AS ID_Transaction, device.deviceCategory AS deviceCategory,
           device.operatingSystem AS operatingSystem, trafficSource.campaign AS campaign,
           trafficSource.medium AS medium, geoNetwork.country AS country, fullvisitorid,
           coalesce(h.transaction.transactionRevenue / 1000000.0, 0.0) AS CA, unnest(h.product) AS p
    FROM (SELECT *, unnest(hits) AS h FROM ga_sessions)
    WHERE h.transaction.transactionId IS NOT NULL
  )
),
pt AS (SELECT fullvisitorid, Product, CAST(sum(visits) AS BIGINT) AS v FROM appearances GROUP BY ALL),
ct AS (SELECT fullvisitorid, Product_Category, CAST(sum(visits) AS BIGINT) AS v FROM appearances GROUP BY ALL),
features AS (
  SELECT l.ID_Transaction, l.deviceCategory, l.operatingSystem, l.campaign, l.medium, l.country, l.Product,
         l.Product_Category, pt.v AS Totals_Product_Visits, ct.v AS Totals_Product_Category_Visits, l.CA
  FROM lines l
  LEFT JOIN pt ON l.fullvisitorid = pt.fullvisitorid AND l.Product = pt.Product
  LEFT JOIN ct ON l.fullvisitorid = ct.fullvisitorid AND l.Product_Category = ct.Product_Category
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, 11 AS n_columns FROM features
