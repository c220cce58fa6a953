-- One row per product per hit.
SELECT fullvisitorid, visitId, hitNumber, transactionId, p.productSKU AS productSKU, p.v2ProductName AS v2ProductName,
       p.v2ProductCategory AS v2ProductCategory, p.productPrice AS productPrice, p.productQuantity AS productQuantity
FROM (
  SELECT fullvisitorid, visitId, h.hitNumber AS hitNumber, h.transaction.transactionId AS transactionId, unnest(h.product) AS p
  FROM (SELECT fullvisitorid, visitId, unnest(hits) AS h FROM ga_sessions)
)
