-- 95% log-log Greenwood band around the conversion curve.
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
),
cells AS (SELECT time, count(*) AS removed, sum(transaction) AS observed FROM durations  GROUP BY ALL),
t0 AS (SELECT time, sum(removed) AS removed, sum(observed) AS observed
       FROM (SELECT * FROM cells UNION ALL SELECT CAST(0 AS BIGINT), 0, 0 WHERE EXISTS (SELECT 1 FROM cells)) GROUP BY ALL),
r AS (SELECT time, CAST(removed AS BIGINT) AS removed, CAST(observed AS BIGINT) AS observed,
             CAST(sum(removed) OVER (ORDER BY time DESC) AS BIGINT) AS at_risk FROM t0),
curve AS (
  SELECT *, removed - observed AS censored,
         product(1.0 - CAST(observed AS DOUBLE) / at_risk) OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS survival,
         sum(CASE WHEN at_risk > observed THEN CAST(observed AS DOUBLE) / (at_risk * (at_risk - observed)) END)
           OVER (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS greenwood
  FROM r
)
SELECT time, survival,
       CASE WHEN survival <= 0 OR survival >= 1 OR greenwood IS NULL OR at_risk = observed THEN survival
            ELSE pow(survival, exp(1.959964 * sqrt(greenwood) / abs(ln(survival)))) END AS ci_lower,
       CASE WHEN survival <= 0 OR survival >= 1 OR greenwood IS NULL OR at_risk = observed THEN survival
            ELSE pow(survival, exp(-1.959964 * sqrt(greenwood) / abs(ln(survival)))) END AS ci_upper FROM curve
