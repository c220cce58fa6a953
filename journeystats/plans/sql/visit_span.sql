-- First and last valid session date and valid-dated rows per visitor.
SELECT fullvisitorid, min(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS first_visit, max(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS last_visit, CAST(count(*) AS BIGINT) AS sessions
FROM ga_sessions WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY fullvisitorid
