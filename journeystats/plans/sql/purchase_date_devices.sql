-- Devices of the purchasing sessions on the first purchase date.
WITH s AS (
  SELECT fullvisitorid, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, device.deviceCategory AS device, coalesce(len(list_filter(hits, lambda h: h.transaction.transactionId IS NOT NULL)) > 0, false) AS bought
  FROM ga_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
),
p AS (SELECT fullvisitorid, min(day) AS first_purchase FROM s WHERE bought GROUP BY fullvisitorid)
SELECT DISTINCT s.fullvisitorid, p.first_purchase, s.device
FROM s JOIN p ON s.fullvisitorid = p.fullvisitorid AND s.day = p.first_purchase
WHERE s.bought
