-- Sum of session visits over product appearances, per visitor and category.
WITH appearances AS (
  SELECT fullvisitorid, visits, p.v2ProductName AS Product, p.v2ProductCategory AS Product_Category
  FROM (SELECT fullvisitorid, visits, unnest(h.product) AS p
        FROM (SELECT fullvisitorid, totals.visits AS visits, unnest(hits) AS h FROM ga_sessions))
)
SELECT fullvisitorid, Product_Category, CAST(sum(visits) AS BIGINT) AS visits FROM appearances
GROUP BY fullvisitorid, Product_Category
