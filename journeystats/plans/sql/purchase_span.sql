-- First and last purchase date and distinct transactions per buyer.
SELECT fullvisitorid, min(day) AS first_purchase, max(day) AS last_purchase,
       CAST(count(DISTINCT h.transaction.transactionId) AS BIGINT) AS transactions
FROM (SELECT fullvisitorid, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, unnest(hits) AS h FROM ga_sessions WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
WHERE h.transaction.transactionId IS NOT NULL
GROUP BY fullvisitorid
