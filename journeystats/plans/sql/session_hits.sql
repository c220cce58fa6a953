-- One row per hit.
SELECT fullvisitorid, visitId, date, table_suffix, h.hitNumber AS hitNumber, h.type AS type,
       h.page.pagePath AS pagePath, h.transaction.transactionId AS transactionId,
       h.transaction.transactionRevenue AS transactionRevenue
FROM (SELECT fullvisitorid, visitId, date, table_suffix, unnest(hits) AS h FROM ga_sessions)
