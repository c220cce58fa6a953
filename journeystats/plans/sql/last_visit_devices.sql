-- Devices used on the last valid session date.
WITH s AS (
  SELECT fullvisitorid, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, device.deviceCategory AS device, coalesce(len(list_filter(hits, lambda h: h.transaction.transactionId IS NOT NULL)) > 0, false) AS bought
  FROM ga_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
),
visit AS (SELECT fullvisitorid, max(day) AS last_visit FROM s GROUP BY fullvisitorid)
SELECT DISTINCT s.fullvisitorid, v.last_visit, s.device
FROM s JOIN visit v ON s.fullvisitorid = v.fullvisitorid AND s.day = v.last_visit
