-- Days from first visit to first purchase, censored at the last visit; every device pair of the end dates.
WITH s AS (
  SELECT fullvisitorid, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, device.deviceCategory AS device, coalesce(len(list_filter(hits, lambda h: h.transaction.transactionId IS NOT NULL)) > 0, false) AS bought
  FROM ga_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
),
visit AS (SELECT fullvisitorid, min(day) AS first_visit, max(day) AS last_visit FROM s GROUP BY fullvisitorid),
purchase AS (SELECT fullvisitorid, min(day) AS event_day FROM s WHERE bought GROUP BY fullvisitorid),
last_device AS (
  SELECT DISTINCT s.fullvisitorid, s.device FROM s JOIN visit v ON s.fullvisitorid = v.fullvisitorid AND s.day = v.last_visit
),
event_device AS (
  SELECT DISTINCT s.fullvisitorid, s.device FROM s JOIN purchase p ON s.fullvisitorid = p.fullvisitorid AND s.day = p.event_day
  WHERE s.bought
),
durations AS (
SELECT v.fullvisitorid AS fullvisitorid,
       CAST(date_diff('day', v.first_visit, coalesce(p.event_day, v.last_visit)) AS BIGINT) AS time,
       CAST(p.event_day IS NOT NULL AS INTEGER) AS transaction,
       coalesce(e.device, l.device) AS device
FROM visit v
LEFT JOIN purchase p ON v.fullvisitorid = p.fullvisitorid
LEFT JOIN last_device l ON v.fullvisitorid = l.fullvisitorid
LEFT JOIN event_device e ON v.fullvisitorid = e.fullvisitorid
)
SELECT * FROM durations
