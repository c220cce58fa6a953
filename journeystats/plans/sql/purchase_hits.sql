-- Purchase hits with revenue in currency units.
SELECT fullvisitorid, visitId, date, h.hitNumber AS hitNumber, h.transaction.transactionId AS transactionId,
       h.transaction.transactionRevenue / 1000000.0 AS revenue
FROM (SELECT fullvisitorid, visitId, date, unnest(hits) AS h FROM ga_sessions)
WHERE h.transaction.transactionId IS NOT NULL
